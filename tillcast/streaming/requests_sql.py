"""Batch DuckDB SQL that computes the final results of the streaming jobs in `requests`."""

from tillcast.functions.metrics_sql import FORECAST_ID
from tillcast.models.linear_sql import prediction, ridge_models
from tillcast.plans.preparation import SERIES_PREDICTORS
from tillcast.plans.preparation_sql import SERIES_PREPARED_ROWS, SERIES_TRAINING_ROWS
from tillcast.sources.raw_csv_sql import (
    FILES_AND_LINES,
    parse_date_sql,
    parse_boolean_sql,
    parse_integer_sql,
)

DISTINCT_REQUESTS = f"""
WITH {FILES_AND_LINES}, typed AS (
    SELECT file_id, {parse_integer_sql("f[1]")} AS store, {parse_integer_sql("f[2]")} AS dept,
        {parse_date_sql("f[3]")} AS week_date, {parse_boolean_sql("f[4]")} AS is_holiday
    FROM lines WHERE kind = 'requests' AND len(f) = 4
)
SELECT {FORECAST_ID} AS id, store, dept, week_date, bool_or(is_holiday) AS is_holiday,
    count(*) AS n_lines, min(file_id) AS first_file_id
FROM typed WHERE COLUMNS(*) IS NOT NULL GROUP BY store, dept, week_date
"""

SCORED_REQUESTS = f"""
SELECT {FORECAST_ID} AS id, {prediction(SERIES_PREDICTORS)} AS weekly_sales
FROM (SELECT *, 0 AS model FROM ({SERIES_PREPARED_ROWS}) WHERE dataset = 'request')
JOIN ({ridge_models(f"({SERIES_TRAINING_ROWS})", SERIES_PREDICTORS)}) USING (model)
"""
