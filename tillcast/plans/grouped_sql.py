"""DuckDB SQL equivalents of the ridge regression plans in `grouped`."""

from tillcast.models.linear_sql import prediction, ridge_models
from tillcast.plans.grouped import WITHIN_SERIES_PREDICTORS
from tillcast.plans.history_sql import MERGED_HISTORY
from tillcast.plans.preparation_sql import series_rows_sql


def _per_series_forecast_sql(history_relation: str) -> str:
    train_relation = "prepared WHERE dataset = 'history' AND complete"
    return f"""
    WITH prepared AS ({series_rows_sql(history_relation)})
    SELECT store, dept, week_date, coalesce(train_rows, 0) AS train_rows,
        if(train_rows > 5, {prediction(WITHIN_SERIES_PREDICTORS)}, NULL) AS weekly_sales
    FROM prepared
    LEFT JOIN ({ridge_models(train_relation, WITHIN_SERIES_PREDICTORS, "[store, dept]")})
        ON model = [store, dept]
    WHERE dataset = 'request'
    """


PER_SERIES_FORECAST = _per_series_forecast_sql("sales_history")

REFRESHED_FORECASTS = f"""
SELECT store, dept, week_date, earlier.weekly_sales AS previous_sales, later.weekly_sales,
    (store, dept) IN (SELECT (r.store, r.dept) FROM sales_reports r
                      WHERE r.weekly_sales IS NOT NULL) AS refreshed
FROM ({PER_SERIES_FORECAST}) earlier
JOIN ({_per_series_forecast_sql(f"({MERGED_HISTORY})")}) later USING (store, dept, week_date)
"""
