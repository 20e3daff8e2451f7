"""DuckDB SQL equivalents of the `features` plans."""

from itertools import combinations

from tillcast.plans.preparation import MEAN_FILLED, NEURAL_PREDICTORS, SUITE_PREDICTORS
from tillcast.plans.preparation_sql import (
    NEURAL_PREPARED_ROWS,
    SUITE_PREPARED_ROWS,
    SUITE_TRAINING_ROWS,
)
from tillcast.plans.quality_sql import ranked_null_counts_sql
from tillcast.schemas import LABEL

MEAN_FILLED_CONDITIONS = f"""
SELECT * REPLACE ({", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in MEAN_FILLED)}),
    {" + ".join(f"({c} IS NULL AND count({c}) OVER () > 0)::INT" for c in MEAN_FILLED)} AS n_filled
FROM (SELECT DISTINCT * FROM store_weeks)
"""

CATEGORY_LEVELS = """
WITH levels(column_name, level_text) AS (
    SELECT 'store_type', store_type FROM sales_history JOIN stores USING (store)
    UNION ALL SELECT 'is_holiday', if(is_holiday, 'True', 'False') FROM sales_history
    UNION ALL SELECT 'dept', dept::VARCHAR FROM sales_history
)
SELECT column_name, level_text,
    row_number() OVER (PARTITION BY column_name ORDER BY level_text) - 1 AS code, count(*) AS n_rows
FROM levels GROUP BY column_name, level_text
"""

REQUEST_TYPE_INDICATORS = """
WITH typed AS (
    SELECT *, (SELECT list(DISTINCT store_type ORDER BY store_type)
               FROM stores SEMI JOIN sales_history USING (store)) AS levels
    FROM forecast_requests LEFT JOIN stores USING (store)
)
SELECT store, dept, week_date, 'Type_' || unnest(levels) AS indicator,
    (generate_subscripts(levels, 1) - 1)::INT AS indicator_pos,
    if(store_type = unnest(levels), 1, 0) AS is_set
FROM typed
"""


def _min_max_scale_sql(column: str) -> str:
    over_train_rows = f"({column}::DOUBLE) FILTER (dataset = 'train') OVER ()"
    train_min = f"min{over_train_rows}"
    train_max = f"max{over_train_rows}"
    return f"({column} - {train_min}) / if({train_max} = {train_min}, 1, {train_max} - {train_min}) AS scaled_{column}"


SCALED_NEURAL_ROWS = f"""
SELECT dataset, store, dept, week_date, {", ".join(map(_min_max_scale_sql, [*NEURAL_PREDICTORS, LABEL]))}
FROM ({NEURAL_PREPARED_ROWS})
"""

PREPARED_NULL_COUNTS = f"""
WITH prepared AS ({SUITE_PREPARED_ROWS})
SELECT 'history' AS dataset, *
FROM ({ranked_null_counts_sql("prepared WHERE dataset = 'history'", [*SUITE_PREDICTORS, LABEL])})
UNION ALL
SELECT 'request', *
FROM ({ranked_null_counts_sql("prepared WHERE dataset = 'request'", SUITE_PREDICTORS)})
"""


def _range_drift_sql(dataset: str, column: str) -> str:
    train_min, train_max, train_mean = (
        f"(SELECT {agg_func}({column}::DOUBLE) FROM prepared WHERE dataset = 'train')"
        for agg_func in ("min", "max", "avg")
    )
    return f"""
    SELECT '{dataset}' AS dataset, '{column}' AS predictor,
        {train_min} AS train_min, {train_max} AS train_max, {train_mean} AS train_mean,
        count({column}) AS n_values, avg({column}) AS mean_value,
        count(*) FILTER ({column} < {train_min}) AS n_below,
        count(*) FILTER ({column} > {train_max}) AS n_above
    FROM prepared WHERE dataset = '{dataset}'"""


RANGE_DRIFT = f"WITH prepared AS ({NEURAL_PREPARED_ROWS})" + " UNION ALL ".join(
    _range_drift_sql(dataset, column)
    for dataset in ("validation", "request")
    for column in NEURAL_PREDICTORS
)

PREDICTOR_CORRELATIONS = f"WITH training AS ({SUITE_TRAINING_ROWS})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM training""" for a, b in combinations(sorted([*SUITE_PREDICTORS, LABEL]), 2)
)
