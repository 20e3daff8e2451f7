"""DuckDB reference queries for the exact results of `quality`."""

from tillcast.schemas import MEASURES, MODEL_INPUTS, STORE_WEEKS_SCHEMA, TABLE_SCHEMAS

_STORE_WEEK_SUBQUERY = (
    "FROM store_weeks w WHERE w.store = t.store AND w.week_date = t.week_date"
)
_UNKNOWN_STORE_CHECK = {"unknown_store": "store NOT IN (SELECT store FROM stores)"}
_WEEK_CHECKS = {
    "no_store_week": f"NOT EXISTS ({_STORE_WEEK_SUBQUERY})",
    "holiday_mismatch": f"EXISTS ({_STORE_WEEK_SUBQUERY} AND w.is_holiday <> t.is_holiday)",
}
_FAILURE_CONDITIONS = {
    "sales_history": {
        **_UNKNOWN_STORE_CHECK,
        **_WEEK_CHECKS,
        "null_sales": "weekly_sales IS NULL",
        "negative_sales": "weekly_sales < 0",
    },
    "forecast_requests": {
        **_UNKNOWN_STORE_CHECK,
        **_WEEK_CHECKS,
        "no_history": "(store, dept) NOT IN (SELECT (store, dept) FROM sales_history)",
        "unseen_type": """store IN (SELECT store FROM stores WHERE store_type NOT IN (
            SELECT store_type FROM stores JOIN sales_history USING (store)))""",
    },
    "store_weeks": _UNKNOWN_STORE_CHECK,
}
_TABLE_KEYS = {
    "sales_history": "store, dept, week_date",
    "forecast_requests": "store, dept, week_date",
    "store_weeks": "store, week_date",
}

INPUT_CHECK_COUNTS = " UNION ALL ".join(
    [
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name,
            (SELECT count(*) FROM {table}) AS n_rows, count(*) AS n_failed
        FROM {table} t WHERE {failure_condition}"""
        for table, checks in _FAILURE_CONDITIONS.items()
        for check, failure_condition in checks.items()
    ]
    + [
        f"SELECT '{table}', 'repeated_key', count(*), count(*) - count(DISTINCT ({key})) FROM {table}"
        for table, key in _TABLE_KEYS.items()
    ]
)

COLUMN_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS column_pos,
        '{column.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
        count(*) - count({column.name}) AS n_missing
    FROM {table}"""
    for table in MODEL_INPUTS
    for position, column in enumerate(TABLE_SCHEMAS[table])
)

FIRST_STORES = "SELECT * FROM stores ORDER BY store LIMIT 5"


def ranked_null_counts_sql(source: str, columns) -> str:
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
            count(*) - count({name}) AS n_missing FROM {source}""" for name in columns
    )
    rank_expr = "row_number() OVER (ORDER BY n_missing DESC, column_name)"
    return f"SELECT *, {rank_expr}::INT AS rank_no FROM ({counts_sql})"


CONDITION_NULL_COUNTS = ranked_null_counts_sql("store_weeks", STORE_WEEKS_SCHEMA.names)

MEASURE_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count({m}) AS n_values, count(*) - count({m}) AS n_missing,
        count(*) FILTER ({m} < 0) AS n_negative, avg({m}) AS mean_value,
        min({m}) AS min_value, max({m}) AS max_value
    FROM (SELECT DISTINCT * FROM store_weeks)"""
    for m in MEASURES
)

SERIES_PROFILE = """
WITH gaps AS (
    SELECT *, week_date - lag(week_date) OVER (PARTITION BY store, dept ORDER BY week_date) AS gap
    FROM sales_history
), traded AS (
    SELECT store, dept, count(*) AS n, count(DISTINCT week_date) AS weeks,
        count(*) - count(weekly_sales) AS missing, min(week_date) AS first_week,
        max(week_date) AS last_week, nullif(max(gap), 0)::INT AS longest_gap_days,
        avg(weekly_sales) AS mean_sales
    FROM gaps GROUP BY ALL
), requested AS (
    SELECT store, dept, count(*) AS requests FROM forecast_requests GROUP BY ALL
)
SELECT store, dept, coalesce(n, 0) AS n_rows, coalesce(weeks, 0) AS n_weeks,
    coalesce(missing, 0) AS n_missing, first_week, last_week, longest_gap_days, mean_sales,
    coalesce(requests, 0) AS n_requests, n_rows <= 5 AS is_short
FROM traded FULL JOIN requested USING (store, dept)
"""
