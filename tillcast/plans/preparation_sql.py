"""DuckDB reference queries for the three feature tables of `preparation`."""

from tillcast.plans.splits_sql import DATASET_BY_DATE


def _union_history_and_requests_sql(history: str) -> str:
    return f"""(
        SELECT 'history' AS dataset, store, dept, week_date, weekly_sales, is_holiday FROM {history}
        UNION ALL BY NAME SELECT 'request' AS dataset, * FROM forecast_requests)"""


def _clip_negative_sql(column: str, condition: str = "true") -> str:
    return f"if({condition} AND {column} < 0, 0, {column})"


_CLIPPED_MARKDOWNS = f"""
    {_clip_negative_sql("markdown1", "dataset = 'request'")} AS markdown1,
    {_clip_negative_sql("markdown2")} AS markdown2, {_clip_negative_sql("markdown3")} AS markdown3, markdown4,
    {_clip_negative_sql("markdown5", "dataset = 'request'")} AS markdown5"""


def suite_rows_sql(source: str) -> str:
    return f"""
    WITH filled AS (
        SELECT store, week_date, is_holiday, temperature, fuel_price,
            coalesce(COLUMNS('markdown|cpi|unemployment'),
                     avg(COLUMNS('markdown|cpi|unemployment')) OVER ())
        FROM (SELECT DISTINCT * FROM store_weeks)
    ), codes AS (
        SELECT store_type, (row_number() OVER (ORDER BY store_type) - 1)::INT AS type_code
        FROM (SELECT DISTINCT store_type FROM sales_history JOIN stores USING (store))
    )
    SELECT dataset, store, dept, week_date, {_clip_negative_sql("weekly_sales")} AS weekly_sales,
        r.is_holiday::INT AS is_holiday_x, type_code, store_size, temperature, fuel_price,
        {_CLIPPED_MARKDOWNS}, cpi, unemployment, filled.is_holiday::INT AS is_holiday_y,
        (dataset = 'request' OR weekly_sales IS NOT NULL)
            AND type_code + temperature + fuel_price + markdown1 + markdown2 + markdown3 + markdown4
                + markdown5 + cpi + unemployment IS NOT NULL AS complete
    FROM {source} r
    LEFT JOIN stores USING (store)
    LEFT JOIN codes USING (store_type)
    LEFT JOIN filled USING (store, week_date)
    """


SUITE_PREPARED_ROWS = suite_rows_sql(_union_history_and_requests_sql("sales_history"))


def series_rows_sql(history: str) -> str:
    return f"""
    SELECT dataset, store, dept, week_date, weekly_sales, r.is_holiday::INT AS is_holiday,
        if(dataset = 'request', coalesce(store_size, 0), store_size) AS store_size,
        if(dataset = 'request', coalesce(temperature, 0), temperature) AS temperature,
        coalesce(COLUMNS('markdown[1245]'), 0),
        if(store_type = 'A', 1, 0) AS type_a, if(store_type = 'B', 1, 0) AS type_b,
        if(store_type = 'C', 1, 0) AS type_c, month(week_date)::INT AS month,
        dataset = 'request' OR weekly_sales + store_size + temperature IS NOT NULL AS complete
    FROM {_union_history_and_requests_sql(history)} r
    LEFT JOIN stores USING (store)
    LEFT JOIN (SELECT DISTINCT * FROM store_weeks) USING (store, week_date)
    """


SERIES_PREPARED_ROWS = series_rows_sql("sales_history")

NEURAL_PREPARED_ROWS = f"""
WITH filled AS (
    SELECT if(dataset = 'request', dataset, {DATASET_BY_DATE}) AS dataset, store, dept, week_date,
        coalesce(if(dataset = 'request', w.is_holiday, r.is_holiday)::INT, 0) AS is_holiday,
        coalesce(store_type, '0') AS store_type,
        coalesce(COLUMNS('size|temperature|fuel|markdown|cpi|unemployment|sales'), 0)
    FROM {_union_history_and_requests_sql("sales_history")} r
    LEFT JOIN stores USING (store)
    LEFT JOIN (SELECT DISTINCT * FROM store_weeks) w USING (store, week_date)
), codes AS (
    SELECT store_type, (row_number() OVER (ORDER BY store_type) - 1)::INT AS type_code
    FROM (SELECT DISTINCT store_type FROM filled WHERE dataset <> 'request')
)
SELECT dataset, store, dept, week_date, unemployment, is_holiday, type_code, store_size,
    temperature, fuel_price, {_CLIPPED_MARKDOWNS}, cpi,
    if(dataset = 'request', NULL, {_clip_negative_sql("weekly_sales")}) AS weekly_sales
FROM filled LEFT JOIN codes USING (store_type)
"""

SUITE_TRAINING_ROWS = (
    f"FROM ({SUITE_PREPARED_ROWS}) WHERE dataset = 'history' AND complete"
)
SERIES_TRAINING_ROWS = (
    f"FROM ({SERIES_PREPARED_ROWS}) WHERE dataset = 'history' AND complete"
)
