"""DuckDB reference queries for the `baselines` jobs."""

from tillcast.functions.metrics_sql import FORECAST_ID, rmse, wmae
from tillcast.plans.splits_sql import series_folds_sql

SERIES_MEAN_FOLD_SCORES = f"""
WITH predicted AS (
    SELECT *, avg(weekly_sales) OVER (PARTITION BY store, dept ORDER BY fold
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP) AS series_mean
    FROM ({series_folds_sql("sales_history WHERE weekly_sales IS NOT NULL")})
), scores AS (
    SELECT fold, count(*) AS holdout_rows, {rmse("series_mean")} AS rmse,
        {wmae("series_mean")} AS wmae
    FROM predicted GROUP BY fold
)
SELECT *, avg(wmae) OVER () AS mean_wmae, stddev_pop(wmae) OVER () AS std_wmae,
    min(wmae) OVER () AS min_wmae, max(wmae) OVER () AS max_wmae,
    row_number() OVER (ORDER BY wmae, fold) = 1 AS is_best
FROM scores
"""

_MEAN = "avg(weekly_sales) AS mean, count(*) AS n FROM sales_history WHERE weekly_sales IS NOT NULL"

SEASONAL_ESTIMATES = f"""
SELECT {FORECAST_ID} AS id,
    coalesce(w.mean, s.mean, d.mean, (SELECT avg(weekly_sales) FROM sales_history)) AS weekly_sales,
    CASE WHEN w.n > 0 THEN 'last_year' WHEN s.n > 0 THEN 'series' WHEN d.n > 0 THEN 'dept'
        ELSE 'overall' END AS basis,
    coalesce(w.n, s.n, d.n, (SELECT count(weekly_sales) FROM sales_history)) AS n_rows
FROM forecast_requests
LEFT JOIN (SELECT store, dept, week_date + 364 AS week_date, {_MEAN} GROUP BY ALL) w
    USING (store, dept, week_date)
LEFT JOIN (SELECT store, dept, {_MEAN} GROUP BY ALL) s USING (store, dept)
LEFT JOIN (SELECT dept, {_MEAN} GROUP BY ALL) d USING (dept)
"""
