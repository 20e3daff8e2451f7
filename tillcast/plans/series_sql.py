"""DuckDB reference queries for the ridge regression results of `series`."""

from tillcast.functions.metrics_sql import wmae
from tillcast.models.linear_sql import prediction, ridge_models, cv_training_rows
from tillcast.plans.preparation import SERIES_PREDICTORS
from tillcast.plans.preparation_sql import SERIES_TRAINING_ROWS
from tillcast.plans.splits_sql import series_folds_sql

RIDGE_FOLD_SCORES = f"""
WITH folded AS MATERIALIZED ({series_folds_sql(f"({SERIES_TRAINING_ROWS})")}), scores AS (
    SELECT fold, train_rows, count(*) AS holdout_rows, {wmae(prediction(SERIES_PREDICTORS))} AS wmae
    FROM folded
    JOIN ({ridge_models(cv_training_rows("folded", 5), SERIES_PREDICTORS, "holdout")})
        ON model = fold
    GROUP BY fold, train_rows
)
SELECT *, avg(wmae) OVER () AS mean_wmae, row_number() OVER (ORDER BY wmae, fold) = 1 AS is_best
FROM scores
"""
