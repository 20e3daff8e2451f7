"""DuckDB reference queries for the ridge regression results of `selection`."""

from tillcast.functions.metrics_sql import rmse, wmae
from tillcast.models.linear_sql import prediction, ridge_models, cv_training_rows
from tillcast.plans.preparation import SERIES_PREDICTORS, SUITE_PREDICTORS
from tillcast.plans.preparation_sql import SERIES_TRAINING_ROWS, SUITE_TRAINING_ROWS
from tillcast.plans.splits_sql import global_folds_sql


def _penalty_scores_sql(candidate: int, alpha: str) -> str:
    models_sql = ridge_models(
        cv_training_rows("folded", 20), SUITE_PREDICTORS, "holdout", alpha
    )
    return f"""
    SELECT {candidate} AS candidate, {alpha}::DOUBLE AS alpha, model,
        {rmse(prediction(SUITE_PREDICTORS))} AS rmse
    FROM (SELECT *, unnest([-1, fold]) AS model FROM folded) JOIN ({models_sql}) USING (model)
    GROUP BY model"""


_PENALTIES = ("0.001", "0.01", "0.05", "0.1", "0.5", "1")

RIDGE_PENALTY_SCORES = f"""
WITH folded AS MATERIALIZED ({global_folds_sql(f"({SUITE_TRAINING_ROWS})", "is_holiday_x")}),
scores AS ({" UNION ALL ".join(_penalty_scores_sql(*pair) for pair in enumerate(_PENALTIES, 1))})
SELECT candidate, alpha, min(rmse) FILTER (model < 0) AS train_rmse,
    avg(rmse) FILTER (model >= 0) AS cv_mean, stddev_pop(rmse) FILTER (model >= 0) AS cv_std,
    min(rmse) FILTER (model >= 0) AS cv_min, max(rmse) FILTER (model >= 0) AS cv_max,
    row_number() OVER (ORDER BY cv_mean, candidate) = 1 AS is_best
FROM scores GROUP BY candidate, alpha
"""

BACKTEST_SCORES = f"""
WITH by_cutoff AS (
    SELECT *, DATE '2012-09-25' - unnest([0, 91, 182, 273]) AS cutoff FROM ({SERIES_TRAINING_ROWS})
)
SELECT cutoff, ceil((week_date - cutoff) / 7)::INT AS horizon, train_rows, count(*) AS holdout_rows,
    {rmse(prediction(SERIES_PREDICTORS))} AS rmse, {wmae(prediction(SERIES_PREDICTORS))} AS wmae
FROM by_cutoff
JOIN ({ridge_models("by_cutoff WHERE week_date <= cutoff", SERIES_PREDICTORS, "cutoff")})
    ON model = cutoff
WHERE week_date - cutoff BETWEEN 1 AND 91 GROUP BY ALL
"""
