"""Validation of delivered forecast files and scoring against actual sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from tillcast.functions import parsing
from tillcast.functions.metrics import rmse, wmae
from tillcast.plans.ingest import read_file_lines, parse_file_lines
from tillcast.schemas import LABEL, SERIES_KEY, SERIES_WEEK_KEY, STORE_WEEK_KEY
from tillcast.session import run_concurrently
from tillcast.sources import raw_csv
from tillcast.sources.forecast_files import SERIES_LAYOUT, STANDARD_LAYOUT
from tillcast.sources.scratch import materialize_to_parquet
from tillcast.sources.tables import Tables

# Captures an ID's store and department, without leading zeros, and its unvalidated date string.
_FORECAST_ID_PATTERN = r"\A0*([0-9]+)_0*([0-9]+)_(.*)\z"


def _read_header(fields: Column) -> Column:
    """Parse a header into a validity flag, field count and the ID and value field indices."""
    valid_headers = (
        lit(list(layout.values())) for layout in (STANDARD_LAYOUT, SERIES_LAYOUT)
    )
    names = transform(fields, lambda field: lower(field))
    return struct(
        coalesce(fields.isin(*valid_headers), lit(False)).alias("ok"),
        size(fields).alias("width"),
        *(
            (array_position(names, name) - 1).cast("int").alias(name)
            for name in STANDARD_LAYOUT
        ),
    )


def _read_delivered_lines(
    tables: Tables, csv_folder: str | None, one_forecast: bool
) -> DataFrame:
    """Read forecast lines and split them into `fields`.

    `part` retains the source file ID, since `one_forecast` sets every `file_id` to 0.
    """
    lines = read_file_lines(tables, "forecast", csv_folder, _read_header)
    return lines.select(
        (lit(0).cast("long") if one_forecast else col("file_id")).alias("file_id"),
        col("file_id").alias("part"),
        "line_no",
        "header",
        parsing.split_fields(col("raw_line")).alias("fields"),
    )


def _parse_week_date(raw_id: Column) -> Column:
    return parsing.as_date(regexp_extract(raw_id, _FORECAST_ID_PATTERN, 3))


def _validate_files(lines: DataFrame) -> DataFrame:
    fields = col("fields")
    outcome = col("outcome")
    raw_id = get(fields, 0)
    value = parsing.as_double(get(fields, 1))
    outcome_expr = (
        when(coalesce("line_no", lit(1)) == 1, None)
        .when(size(fields) != 2, "bad_shape")
        .when(_parse_week_date(raw_id).isNull(), "bad_id")
        .when(value.isNull(), "bad_value")
        .otherwise("good")
    )
    is_valid = outcome == "good"
    counts = (
        lines.withColumn("outcome", outcome_expr)
        .groupBy("file_id")
        .agg(
            bool_and("header.ok").alias("header_ok"),
            count(outcome).alias("n_lines"),
            *(
                count_if(outcome == name).alias(f"n_{name}")
                for name in ("bad_shape", "bad_id", "bad_value", "good")
            ),
            (count_if(is_valid) - count_distinct(when(is_valid, raw_id))).alias(
                "n_repeated"
            ),
            count_if(is_valid & (value < 0)).alias("n_negative"),
        )
    )
    is_accepted = expr(
        "header_ok AND n_lines > 0 AND n_good = n_lines AND n_repeated = 0"
    )
    return counts.withColumn("accepted", is_accepted)


def check_forecast_files(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    one_forecast: bool = False,
) -> DataFrame:
    """Validate each delivered forecast file, counting invalid lines by their first failed check.

    A file is accepted if it has a valid header, at least one data line, no invalid lines and no
    duplicate IDs. With `one_forecast`, all files are treated as one delivery with `file_id` 0.
    """
    return _validate_files(
        _read_delivered_lines(Tables(spark, data_dir), csv_folder, one_forecast)
    )


def _latest_forecasts(lines: DataFrame) -> DataFrame:
    """Return the last valid `forecast` for each file and key.

    Store and department IDs remain strings because they may be arbitrarily large.
    """
    raw_id, value = (get("fields", col("header")[name]) for name in STANDARD_LAYOUT)
    key_exprs = {
        name: regexp_extract(raw_id, _FORECAST_ID_PATTERN, i)
        for i, name in enumerate(SERIES_KEY, 1)
    }
    return (
        lines.filter("line_no > 1 AND size(fields) = header.width")
        .withColumns(
            key_exprs
            | {"week_date": _parse_week_date(raw_id), "value": parsing.as_double(value)}
        )
        .dropna(subset=["week_date", "value"])
        .groupBy("file_id", *SERIES_WEEK_KEY)
        .agg(max_by("value", struct("part", "line_no")).alias("forecast"))
    )


def _actual_sales(tables: Tables, path: str | None) -> DataFrame:
    """Load actual sales, deduplicated to one amount and holiday flag per key.

    Keeps the highest amount when reading a table at `path`, and the latest archived line otherwise.
    """
    if path:
        sales = Tables(tables.spark, "", {"sales_history": path}).history
        precedence = struct(LABEL, "is_holiday")
    else:
        sales = raw_csv.filter_valid_lines(
            parse_file_lines(tables, raw_csv.HISTORY_LAYOUT, None)
        )
        precedence = struct("file_id", "line_no")
    return (
        sales.filter(isnotnull(LABEL))
        .groupBy(
            *(col(name).cast("string").alias(name) for name in SERIES_KEY), "week_date"
        )
        .agg(max_by(struct(LABEL, "is_holiday"), precedence).alias("actual"))
        .select(*SERIES_WEEK_KEY, "actual.*")
    )


def score_forecast_files(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    actuals: str | None = None,
    one_forecast: bool = False,
) -> DataFrame:
    """Compute coverage and error metrics for each delivered forecast file, even rejected ones.

    `n_scored` counts keys with actual sales and `n_unmatched` counts keys without. `n_omitted`
    counts actuals with no forecast within the store-weeks the file covers. `actuals` is an optional
    path to a table with the sales history schema, used instead of the archived sales files. To
    score a recipe's output, pass its directory as `csv_folder` and set `one_forecast`.
    """
    tables = Tables(spark, data_dir)
    lines, sales = run_concurrently(
        spark,
        [
            lambda: materialize_to_parquet(
                _read_delivered_lines(tables, csv_folder, one_forecast)
            ),
            lambda: materialize_to_parquet(_actual_sales(tables, actuals)),
        ],
    )
    forecasts = materialize_to_parquet(_latest_forecasts(lines))
    scores = (
        forecasts.join(sales, list(SERIES_WEEK_KEY), "left")
        .groupBy("file_id")
        .agg(
            count(LABEL).alias("n_scored"),
            count_if(isnull(LABEL)).alias("n_unmatched"),
            rmse(LABEL, "forecast").alias("rmse"),
            wmae(LABEL, "forecast").alias("wmae"),
        )
    )
    expected_counts = (
        forecasts.select("file_id", *STORE_WEEK_KEY)
        .distinct()
        .join(sales.groupBy(*STORE_WEEK_KEY).count(), list(STORE_WEEK_KEY))
        .groupBy("file_id")
        .agg(F.sum("count").alias("n_expected"))
    )
    return (
        _validate_files(lines)
        .join(scores, "file_id", "left")
        .join(expected_counts, "file_id", "left")
        .fillna(0, ["n_scored", "n_unmatched", "n_expected"])
        .withColumn("n_omitted", col("n_expected") - col("n_scored"))
        .select(
            "file_id",
            "accepted",
            "n_scored",
            "n_unmatched",
            "n_omitted",
            "rmse",
            "wmae",
        )
    )
