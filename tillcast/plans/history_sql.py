"""DuckDB SQL equivalents of the `history` plans."""

from tillcast.schemas import MEASURES

ENRICHED_SALES = f"""
SELECT store, dept, week_date, weekly_sales, h.is_holiday AS is_holiday_x, store_type, store_size,
    {", ".join(MEASURES)}, w.is_holiday AS is_holiday_y,
    strftime(week_date, '%Y-%m') AS sales_month
FROM sales_history h
LEFT JOIN stores USING (store)
LEFT JOIN (SELECT DISTINCT * FROM store_weeks) w USING (store, week_date)
"""

LATEST_REPORTS = """
SELECT * FROM sales_reports WHERE weekly_sales IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, dept, week_date ORDER BY reported_at DESC, report_id DESC) = 1
"""

MERGED_HISTORY = f"""
WITH latest AS ({LATEST_REPORTS})
SELECT store, dept, week_date, weekly_sales, is_holiday, report_id,
    (store, dept, week_date) NOT IN (SELECT (store, dept, week_date) FROM sales_history) AS is_new
FROM latest
UNION ALL
SELECT *, NULL, false FROM sales_history ANTI JOIN latest USING (store, dept, week_date)
"""
