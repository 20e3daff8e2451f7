"""Data quality checks and profiling for the input tables, to run before model training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    xxhash64,
)

from tillcast.operators.folds import SERIES_FOLDS
from tillcast.operators.joins import distinct_conditions, enrich, left_join
from tillcast.operators.profiling import (
    describe_columns,
    null_counts,
    per_column,
    preview,
    stack,
)
from tillcast.schemas import (
    LABEL,
    MEASURES,
    MODEL_INPUTS,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    STORE_WEEK_KEY,
)
from tillcast.session import rebalance_if_underpartitioned
from tillcast.sources.tables import Tables

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Distinct-count sketches keep the 2**14 smallest hashes, for a standard error below 1%.
SKETCH_BITS = 14

# SQL expressions for the number of failing rows per key, where `n` is the key's row count.
_KEY_CHECKS = {"unknown_store": "if(store_type IS NULL, n, 0)", "repeated_key": "n - 1"}
_WEEK_CHECKS = {
    **_KEY_CHECKS,
    "no_store_week": "if(is_holiday IS NULL, n, 0)",
    "holiday_mismatch": "abs(int(is_holiday) * n - n_holiday)",
}
_HISTORY_CHECKS = {
    **_WEEK_CHECKS,
    "null_sales": "n_null",
    "negative_sales": "n_negative",
}
_REQUEST_CHECKS = {
    **_WEEK_CHECKS,
    "no_history": "if(has_history, 0, n)",
    "unseen_type": "if(store_type IS NULL OR type_has_history, 0, n)",
}


def _count_check_failures(
    key_counts_df: DataFrame, checks: Mapping[str, str]
) -> DataFrame:
    def build_aggregates(check: str) -> dict[str, str]:
        return {
            "n_rows": "coalesce(sum(n), 0)",
            "n_failed": f"coalesce(sum({checks[check]}), 0)",
        }

    return key_counts_df.agg(per_column(checks, "check_name", build_aggregates))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows with a duplicate key, an invalid label or no match in another table.

    Raises `SchemaError` if a declared column is missing or has the wrong type.
    """
    tables = Tables(spark, data_dir)
    stores_df = tables.stores.select("store", "store_type")
    holiday_flags_df = distinct_conditions(tables.conditions, ["is_holiday"])
    row_count = count("*").alias("n")
    holiday_count = count_if("is_holiday").alias("n_holiday")

    history_df = tables.history.groupBy(*SERIES_WEEK_KEY).agg(
        row_count,
        holiday_count,
        count_if(isnull(LABEL)).alias("n_null"),
        count_if(col(LABEL) < 0).alias("n_negative"),
    )
    seen_series_df = (
        tables.history.select(*SERIES_KEY)
        .distinct()
        .withColumn("has_history", lit(True))
    )
    seen_types_df = (
        stores_df.join(tables.history.select("store").distinct(), "store")
        .select("store_type", lit(True).alias("type_has_history"))
        .distinct()
    )
    requests_df = tables.requests.groupBy(*SERIES_WEEK_KEY).agg(
        row_count, holiday_count
    )
    requests_df = left_join(
        enrich(requests_df, left_join(stores_df, seen_types_df), holiday_flags_df),
        seen_series_df,
    )
    conditions_df = left_join(
        tables.conditions.groupBy(*STORE_WEEK_KEY).agg(row_count), stores_df
    )
    check_results = {
        "sales_history": _count_check_failures(
            enrich(history_df, stores_df, holiday_flags_df), _HISTORY_CHECKS
        ),
        "forecast_requests": _count_check_failures(requests_df, _REQUEST_CHECKS),
        "store_weeks": _count_check_failures(conditions_df, _KEY_CHECKS),
    }
    return stack(check_results, "table_name")


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored column of the four model inputs with its type and null count."""
    tables = Tables(spark, data_dir)
    summaries = {name: describe_columns(tables.stored(name)) for name in MODEL_INPUTS}
    return stack(summaries, "table_name")


def store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stores, ordered by store ID."""
    return preview(Tables(spark, data_dir).stores, ["store"])


def condition_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the weekly conditions by null count, before imputation."""
    return null_counts(Tables(spark, data_dir).conditions)


def build_measure_quality_aggregates(measure: str) -> dict[str, str]:
    """Build SQL aggregates for a measure's null count, negative count and mean."""
    return {
        "n_missing": f"count(*) - count({measure})",
        "n_negative": f"count_if({measure} < 0)",
        "mean_value": f"avg({measure})",
    }


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, mean and range of each measure over deduplicated store-weeks."""

    def build_aggregates(measure: str) -> dict[str, str]:
        min_max_exprs = {"min_value": f"min({measure})", "max_value": f"max({measure})"}
        return {
            "n_values": f"count({measure})",
            **build_measure_quality_aggregates(measure),
            **min_max_exprs,
        }

    conditions_df = distinct_conditions(Tables(spark, data_dir).conditions, MEASURES)
    return conditions_df.agg(per_column(MEASURES, "measure", build_aggregates))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the history coverage and request count of each series, flagging short series."""
    tables = Tables(spark, data_dir)
    previous_week = lag("week_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("week_date")
    )
    # Pre-aggregate by date so that each window partition has at most one row per calendar day.
    history_stats_df = (
        tables.history.groupBy(*SERIES_WEEK_KEY)
        .agg(
            count("*").alias("rows"),
            count(LABEL).alias("known"),
            F.sum(LABEL).alias("sales"),
        )
        .withColumn("gap", datediff("week_date", previous_week))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("rows").alias("n_rows"),
            count("*").alias("n_weeks"),
            (F.sum("rows") - F.sum("known")).alias("n_missing"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
            F.max("gap").alias("longest_gap_days"),
            try_divide(F.sum("sales"), F.sum("known")).alias("mean_sales"),
        )
    )
    request_counts_df = tables.requests.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_requests")
    )
    return (
        history_stats_df.join(request_counts_df, list(SERIES_KEY), "full")
        .fillna(0, ["n_rows", "n_weeks", "n_missing", "n_requests"])
        .withColumn("is_short", col("n_rows") <= SERIES_FOLDS)
    )


def approx_predictor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of sales and the numeric predictors over the history rows."""
    tables = Tables(spark, data_dir)
    conditions_df = distinct_conditions(tables.conditions, MEASURES)
    enriched_df = enrich(
        rebalance_if_underpartitioned(tables.history, STORE_WEEK_KEY),
        tables.stores,
        conditions_df,
    )
    probabilities = ", ".join(str(pct / 100) for pct in range(1, 100))

    def build_aggregates(column: str) -> dict[str, str]:
        percentiles_expr = f"approx_percentile(double({column}), array({probabilities}), {QUANTILE_ACCURACY})"
        return {"n_values": f"count({column})", "estimates": percentiles_expr}

    return (
        enriched_df.agg(
            per_column(
                [LABEL, "store_size", *MEASURES], "column_name", build_aggregates
            )
        )
        .select(
            "column_name",
            "n_values",
            posexplode("estimates").alias("place", "estimate"),
        )
        .select("column_name", (col("place") + 1).alias("pct"), "n_values", "estimate")
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store, department and series counts per month, per year and overall.

    The history is scanned once into monthly theta sketches, which are then merged for the longer
    periods. Theta sketch estimates are unaffected by row order and duplicates.
    """
    sketch_keys = {
        "n_stores": "store",
        "n_depts": "dept",
        "n_series": xxhash64(*SERIES_KEY),
    }
    periods = expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        Tables(spark, data_dir)
        .history.groupBy(trunc("week_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
                for name in sketch_keys
            ),
        )
    )
