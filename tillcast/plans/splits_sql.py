"""DuckDB reference queries for the exact results of `splits`."""


def series_folds_sql(source: str) -> str:
    return f"""
    SELECT *, row_number() OVER weeks - 1 AS series_pos, (ntile(5) OVER weeks - 1)::INT AS fold
    FROM {source}
    WINDOW weeks AS (
        PARTITION BY store, dept ORDER BY week_date, weekly_sales NULLS FIRST, is_holiday)
    QUALIFY count(*) OVER (PARTITION BY store, dept) > 5
    """


def global_folds_sql(source: str, holiday_col: str = "is_holiday") -> str:
    return f"""
    SELECT row_number() OVER whole - 1 AS row_pos, *, (ntile(20) OVER whole - 1)::INT AS fold
    FROM {source}
    WINDOW whole AS (ORDER BY store, dept, week_date, weekly_sales NULLS FIRST, {holiday_col})
    """


DATASET_BY_DATE = "if(week_date <= DATE '2012-09-25', 'train', 'validation')"
TIME_SPLIT = f"SELECT {DATASET_BY_DATE} AS dataset, * FROM sales_history"
SERIES_FOLDS = series_folds_sql("sales_history")
GLOBAL_FOLDS = global_folds_sql("sales_history")

FOLD_SPLIT_SIZES = f"""
WITH assigned AS (
    SELECT 'series' AS scheme, * FROM ({SERIES_FOLDS})
    UNION ALL BY NAME SELECT 'global' AS scheme, * FROM ({GLOBAL_FOLDS})
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY scheme) AS in_scheme,
        count(*) OVER (PARTITION BY scheme, store, dept)
            = count(*) OVER (PARTITION BY scheme, store, dept, fold) AS unseen
    FROM assigned
)
SELECT scheme, fold, min(in_scheme) - count(*) AS train_rows, count(*) AS holdout_rows,
    count(*) FILTER (is_holiday) AS holiday_rows, count(DISTINCT (store, dept)) AS holdout_series,
    count(DISTINCT (store, dept)) FILTER (unseen) AS unseen_series,
    min(week_date) AS first_week, max(week_date) AS last_week
FROM counted GROUP BY scheme, fold
"""
