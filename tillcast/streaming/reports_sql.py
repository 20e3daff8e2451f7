"""Batch DuckDB SQL that computes the final results of the streaming jobs in `reports`."""

from tillcast.plans.history_sql import LATEST_REPORTS
from tillcast.plans.planners_sql import PAIR_SCORES

LATEST_SALES = f"""
WITH counted AS (
    SELECT store, dept, week_date, count(DISTINCT report_id) AS n_reports,
        first(weekly_sales ORDER BY reported_at, report_id) AS first_sales
    FROM sales_reports WHERE weekly_sales IS NOT NULL GROUP BY ALL
)
SELECT store, dept, week_date, report_id, weekly_sales, is_holiday, n_reports, first_sales
FROM ({LATEST_REPORTS}) JOIN counted USING (store, dept, week_date)
"""

PREPARED_REPORTS = """
SELECT DISTINCT report_id, store, dept, week_date, weekly_sales, r.is_holiday::INT AS is_holiday,
    store_size, temperature, coalesce(COLUMNS('markdown[1245]'), 0),
    if(store_type = 'A', 1, 0) AS type_a, if(store_type = 'B', 1, 0) AS type_b,
    if(store_type = 'C', 1, 0) AS type_c, month(week_date)::INT AS month,
    weekly_sales + store_size + temperature IS NOT NULL AS complete
FROM sales_reports r LEFT JOIN stores USING (store) LEFT JOIN store_weeks USING (store, week_date)
"""

WEEKLY_PLAN_ERROR = f"""
SELECT planner, week_date, {PAIR_SCORES}
FROM ({LATEST_REPORTS}) JOIN (SELECT DISTINCT * FROM sales_plans) USING (store, dept, week_date)
WHERE planned_sales IS NOT NULL GROUP BY planner, week_date
"""
