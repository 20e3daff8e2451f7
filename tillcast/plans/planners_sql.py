"""DuckDB reference queries for the exact results of `planners`."""

from tillcast.functions.metrics_sql import FORECAST_ID, WEIGHT, rmse, wmae

PLAN_PAIRS = """
SELECT * FROM sales_history JOIN (SELECT DISTINCT * FROM sales_plans) USING (store, dept, week_date)
WHERE weekly_sales IS NOT NULL AND planned_sales IS NOT NULL
"""

PAIR_SCORES = f"""
count(*) AS n_pairs, sum(weekly_sales) AS actual_total, sum(planned_sales) AS planned_total,
{rmse("planned_sales")} AS rmse, {wmae("planned_sales")} AS wmae
"""

EXPORTED_PLANS = f"""
SELECT DISTINCT planner, {FORECAST_ID} AS id, planned_sales AS weekly_sales FROM sales_plans
"""

PLANNER_SCORES = f"""
WITH planned AS (
    SELECT planner, count(*) AS n_plans FROM (SELECT DISTINCT * FROM sales_plans) GROUP BY planner
)
SELECT planner, n_plans, count(weekly_sales) AS n_pairs,
    avg(pow(planned_sales - weekly_sales, 2)) AS mse, {rmse("planned_sales")} AS rmse,
    avg(abs(planned_sales - weekly_sales)) AS mae, {wmae("planned_sales")} AS wmae
FROM planned LEFT JOIN ({PLAN_PAIRS}) USING (planner) GROUP BY planner, n_plans
"""

_SEGMENTS = {
    "store_type": "coalesce(store_type, 'unlisted')",
    "store": "store::VARCHAR",
    "dept": "dept::VARCHAR",
    "month": "strftime(week_date, '%Y-%m')",
    "holiday": "is_holiday::VARCHAR",
}

SEGMENT_SCORES = " UNION ALL ".join(
    f"""SELECT planner, '{dimension}' AS dimension, {segment} AS segment, {PAIR_SCORES}
    FROM ({PLAN_PAIRS}) LEFT JOIN stores USING (store) GROUP BY ALL"""
    for dimension, segment in _SEGMENTS.items()
)

WORST_PLANNED_SERIES = f"""
WITH costs AS (
    SELECT planner, store, dept, count(*) AS n_pairs,
        sum({WEIGHT} * abs(planned_sales - weekly_sales)) AS weighted_error
    FROM ({PLAN_PAIRS}) GROUP BY ALL
)
SELECT planner,
    row_number() OVER (
        PARTITION BY planner ORDER BY round(weighted_error, 2) DESC, store, dept)::INT AS rank_no,
    store, dept, n_pairs, weighted_error,
    weighted_error / nullif(sum(weighted_error) OVER (PARTITION BY planner), 0) AS error_share
FROM costs QUALIFY rank_no <= 20
"""

BEST_PLANNERS = f"""
WITH scores AS (
    SELECT store, dept, planner, {wmae("planned_sales")} AS wmae, count(*) AS n_pairs
    FROM ({PLAN_PAIRS}) GROUP BY ALL
), tied AS (
    SELECT *, count(*) OVER (PARTITION BY store, dept)::INT AS n_planners FROM scores
    QUALIFY wmae <= min(wmae) OVER (PARTITION BY store, dept) + 0.000001
)
SELECT *, (SELECT min(wmae) FROM scores s
           WHERE s.store = t.store AND s.dept = t.dept AND s.planner <> t.planner) AS runner_up_wmae
FROM tied t QUALIFY row_number() OVER (PARTITION BY store, dept ORDER BY planner) = 1
"""
