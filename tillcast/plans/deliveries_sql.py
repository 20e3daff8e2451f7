"""DuckDB reference queries for the `deliveries` jobs."""

from tillcast.functions.metrics_sql import rmse, wmae
from tillcast.plans.ingest_sql import PARSED_HISTORY_LINES
from tillcast.sources.raw_csv_sql import FILES_AND_LINES, parse_date_sql, number

FORECAST_FILE_CHECKS = f"""
WITH {FILES_AND_LINES}, parsed AS (
    SELECT file_id, f[1] AS id, {number("f[2]")} AS amount,
        CASE WHEN len(f) <> 2 THEN 'shape'
             WHEN NOT regexp_full_match(id, '[0-9]+_[0-9]+_[^_]*')
                OR {parse_date_sql("split_part(id, '_', 3)")} IS NULL THEN 'id'
             WHEN amount IS NULL THEN 'value' ELSE 'good' END AS outcome
    FROM lines
)
SELECT file_id,
    coalesce(header IN (['ID', 'Weekly_Sales'], ['Id', 'Weekly_Sales']), false) AS header_ok,
    count(outcome) AS n_lines,
    count(*) FILTER (outcome = 'shape') AS n_bad_shape,
    count(*) FILTER (outcome = 'id') AS n_bad_id,
    count(*) FILTER (outcome = 'value') AS n_bad_value,
    count(*) FILTER (outcome = 'good') AS n_good,
    n_good - count(DISTINCT id) FILTER (outcome = 'good') AS n_repeated,
    count(*) FILTER (outcome = 'good' AND amount < 0) AS n_negative,
    header_ok AND n_lines > 0 AND n_good = n_lines AND n_repeated = 0 AS accepted
FROM files LEFT JOIN parsed USING (file_id)
WHERE kind = 'forecast' GROUP BY file_id, header
"""

FORECAST_FILE_SCORES = f"""{PARSED_HISTORY_LINES}, actuals AS (
    SELECT store::TEXT AS store, dept::TEXT AS dept, week_date, weekly_sales, is_holiday
    FROM parsed WHERE reason IS NULL AND weekly_sales IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store, dept, week_date ORDER BY file_id DESC, line_no DESC) = 1
), named AS (
    SELECT file_id, line_no, list_transform(header, lambda h: lower(h)) AS names,
        f[list_position(names, 'id')] AS id, f[list_position(names, 'weekly_sales')] AS amount
    FROM lines WHERE kind = 'forecast' AND len(f) = len(header)
), forecasts AS (
    SELECT file_id, regexp_extract(id, '^0*([0-9]+)_', 1) AS store,
        regexp_extract(id, '_0*([0-9]+)_', 1) AS dept,
        {parse_date_sql("split_part(id, '_', 3)")} AS week_date, {number("amount")} AS forecast
    FROM named
    WHERE regexp_full_match(id, '[0-9]+_[0-9]+_[^_]*')
        AND week_date IS NOT NULL AND forecast IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, store, dept, week_date ORDER BY line_no DESC) = 1
), scored AS (
    SELECT file_id, count(*) AS n, {rmse("forecast")} AS rmse, {wmae("forecast")} AS wmae
    FROM forecasts JOIN actuals USING (store, dept, week_date) GROUP BY file_id
), unmatched AS (
    SELECT file_id, count(*) AS n
    FROM forecasts ANTI JOIN actuals USING (store, dept, week_date) GROUP BY file_id
), omitted AS (
    SELECT file_id, count(*) AS n
    FROM (SELECT DISTINCT file_id, store, week_date FROM forecasts)
    JOIN actuals USING (store, week_date)
    ANTI JOIN forecasts USING (file_id, store, dept, week_date) GROUP BY file_id
)
SELECT file_id, accepted, coalesce(scored.n, 0) AS n_scored,
    coalesce(unmatched.n, 0) AS n_unmatched, coalesce(omitted.n, 0) AS n_omitted, rmse, wmae
FROM ({FORECAST_FILE_CHECKS})
LEFT JOIN scored USING (file_id) LEFT JOIN unmatched USING (file_id)
LEFT JOIN omitted USING (file_id)
"""
