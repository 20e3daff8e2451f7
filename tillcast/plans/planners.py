"""Export the planners' manual forecasts and score them against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from tillcast.functions import metrics
from tillcast.functions.columns import forecast_id, month_label
from tillcast.schemas import LABEL, SERIES_KEY, SERIES_WEEK_KEY
from tillcast.sources.forecast_files import write_forecasts_by
from tillcast.sources.scratch import checkpoint, resolve_output_folder
from tillcast.sources.tables import Tables

PLAN_COLUMN = "planned_sales"
# Planners whose scores differ by at most this amount are tied.
TIE_TOLERANCE = 1e-6
ERROR_BANDS = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Accuracy for `approx_percentile`: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000


def get_valid_plans(plans: DataFrame) -> DataFrame:
    return plans.filter(isnotnull(PLAN_COLUMN)).distinct()


def plan_pairs(tables: Tables) -> DataFrame:
    """Join actual sales to each planner's plans by series and week, excluding null amounts."""
    actuals = tables.history.filter(isnotnull(LABEL))
    return actuals.join(get_valid_plans(tables.plans), list(SERIES_WEEK_KEY))


def score_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the pair count, actual and planned totals, RMSE and WMAE for each group."""
    return pairs.groupBy(*keys).agg(
        count("*").alias("n_pairs"),
        F.sum(LABEL).alias("actual_total"),
        F.sum(PLAN_COLUMN).alias("planned_total"),
        metrics.rmse(LABEL, PLAN_COLUMN).alias("rmse"),
        metrics.wmae(LABEL, PLAN_COLUMN).alias("wmae"),
    )


def export_forecast_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write each planner's forecasts to a folder of CSV files, and return the rows read back.

    With `single_file`, write one file per planner, sorted by store, department and week.
    """
    plans = Tables(spark, data_dir).plans.distinct()
    return write_forecasts_by(
        plans.withColumns({"id": forecast_id(), LABEL: col(PLAN_COLUMN)}),
        "planner",
        f"{resolve_output_folder(spark, output_dir, 'plan-export')}/forecasts",
        single_file_order=SERIES_WEEK_KEY if single_file else (),
    )


def score_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each planner by MSE, RMSE, MAE and holiday-weighted MAE."""
    tables = Tables(spark, data_dir)
    metric_funcs = (metrics.mse, metrics.rmse, metrics.mae, metrics.wmae)
    metric_exprs = (
        metric(LABEL, PLAN_COLUMN).alias(metric.__name__) for metric in metric_funcs
    )
    scores = (
        plan_pairs(tables)
        .groupBy("planner")
        .agg(count("*").alias("n_pairs"), *metric_exprs)
    )
    plan_counts = (
        tables.plans.distinct().groupBy("planner").agg(count("*").alias("n_plans"))
    )
    return plan_counts.join(scores, "planner", "left").fillna(0, ["n_pairs"])


def score_plans_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each planner's error down by store type, store, department, month and holiday."""
    tables = Tables(spark, data_dir)
    segments = {
        "store_type": coalesce("store_type", lit("unlisted")),
        "store": col("store").cast("string"),
        "dept": col("dept").cast("string"),
        "month": month_label(),
        "holiday": col("is_holiday").cast("string"),
    }
    unpivoted_pairs = (
        plan_pairs(tables)
        .join(tables.stores, "store", "left")
        .withColumns(segments)
        .unpivot(
            ["planner", LABEL, PLAN_COLUMN, "is_holiday"],
            list(segments),
            "dimension",
            "segment",
        )
    )
    return score_pairs(unpivoted_pairs, ["planner", "dimension", "segment"])


def worst_planned_series(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Find the series that contribute most to each planner's holiday-weighted error."""
    weighted_error = metrics.holiday_weight() * metrics.absolute_error(
        LABEL, PLAN_COLUMN
    )
    series_errors = (
        plan_pairs(Tables(spark, data_dir))
        .groupBy("planner", *SERIES_KEY)
        .agg(count("*").alias("n_pairs"), F.sum(weighted_error).alias("weighted_error"))
    )
    series_errors = checkpoint(series_errors)
    totals = series_errors.groupBy("planner").agg(
        F.sum("weighted_error").alias("total")
    )
    # Round so floating-point summation order does not affect the ranking. Spark applies the rank
    # limit within each task first, which avoids shuffling all of a planner's series to one partition.
    rounded_error = F.round("weighted_error", 2)
    rank_window = Window.partitionBy("planner").orderBy(
        rounded_error.desc(), *SERIES_KEY
    )
    error_share = try_divide("weighted_error", "total").alias("error_share")
    return (
        series_errors.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .join(totals, "planner")
        .select(
            "planner", "rank_no", *SERIES_KEY, "n_pairs", "weighted_error", error_share
        )
    )


def best_planner_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the planner with the lowest WMAE per series, scoring each on the weeks they planned."""
    series_window = Window.partitionBy(*SERIES_KEY)
    is_tied = col("wmae") - F.min("wmae").over(series_window) <= TIE_TOLERANCE
    is_best = col("planner") == F.min(when(col("is_tied"), col("planner"))).over(
        series_window
    )
    return (
        plan_pairs(Tables(spark, data_dir))
        .groupBy(*SERIES_KEY, "planner")
        .agg(
            metrics.wmae(LABEL, PLAN_COLUMN).alias("wmae"), count("*").alias("n_pairs")
        )
        .withColumn("is_tied", is_tied)
        .withColumns(
            {"wins": is_best, "n_planners": count("*").over(series_window).cast("int")}
        )
        .withColumn(
            "runner_up_wmae", F.min(when(~col("wins"), col("wmae"))).over(series_window)
        )
        .filter("wins")
        .drop("is_tied", "wins")
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the residuals (actual minus planned) per planner and department."""
    residual = col(LABEL) - col(PLAN_COLUMN)
    percentiles = approx_percentile(residual, list(ERROR_BANDS.values()), BAND_ACCURACY)
    return (
        plan_pairs(Tables(spark, data_dir))
        .groupBy("planner", "dept")
        .agg(
            count("*").alias("n_pairs"),
            *(percentiles[i].alias(name) for i, name in enumerate(ERROR_BANDS)),
        )
    )
