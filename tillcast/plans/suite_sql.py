"""DuckDB reference queries for the ridge regression results of `suite`."""

from tillcast.functions.metrics_sql import FORECAST_ID
from tillcast.models.linear_sql import prediction, ridge_models
from tillcast.plans.preparation import SUITE_PREDICTORS
from tillcast.plans.preparation_sql import (
    SUITE_PREPARED_ROWS,
    SUITE_TRAINING_ROWS,
    suite_rows_sql,
)

_RIDGE = ridge_models(f"({SUITE_TRAINING_ROWS})", SUITE_PREDICTORS)

RIDGE_COEFFICIENTS = f"""
WITH ridge AS ({_RIDGE}), terms AS (
    SELECT unnest({list(SUITE_PREDICTORS)}) AS term, unnest(slopes) AS coefficient FROM ridge
)
SELECT *, row_number() OVER (ORDER BY coefficient, term)::INT AS rank_no FROM terms
UNION ALL SELECT 'intercept', intercept, NULL FROM ridge
"""

RIDGE_FORECAST = f"""
SELECT {FORECAST_ID} AS id, {prediction(SUITE_PREDICTORS)} AS weekly_sales
FROM (SELECT *, 0 AS model FROM ({SUITE_PREPARED_ROWS}) WHERE dataset = 'request')
JOIN ({_RIDGE}) USING (model)
"""

_REPORTED_WEEKS = """(
    SELECT DISTINCT 'history' AS dataset, store, dept, week_date, is_holiday, 0 AS weekly_sales
    FROM sales_reports)"""

REPORT_PREDICTIONS = f"""
WITH predicted AS (
    SELECT store, dept, week_date, is_holiday_x = 1 AS is_holiday,
        {prediction(SUITE_PREDICTORS)} AS predicted_sales
    FROM (SELECT *, 0 AS model FROM ({suite_rows_sql(_REPORTED_WEEKS)})) JOIN ({_RIDGE}) USING (model)
)
SELECT DISTINCT report_id, store, dept, week_date, weekly_sales, predicted_sales
FROM sales_reports JOIN predicted USING (store, dept, week_date, is_holiday)
"""
