"""Validation splits of the sales history: a time-based split, per-series folds and global folds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillcast.operators import folds
from tillcast.operators.profiling import stack
from tillcast.schemas import SALES_HISTORY_SCHEMA, SERIES_KEY
from tillcast.session import map_values_concurrently
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.stored import write_tables
from tillcast.sources.tables import Tables


def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = folds.CUTOFF,
) -> DataFrame:
    """Write the weeks on or before `cutoff` as `train` and later weeks as `validation`."""
    train_df, validation_df = folds.split_by_date(
        Tables(spark, data_dir).history, cutoff
    )
    folder = resolve_output_folder(spark, output_dir, "time-split")
    return stack(
        write_tables(spark, {"train": train_df, "validation": validation_df}, folder),
        "dataset",
    )


def series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into five contiguous folds, dropping series of five rows or fewer."""
    return folds.assign_series_folds(Tables(spark, data_dir).history)


def short_series_folds(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign a fold to every history row, using random folds for short series."""
    return folds.assign_all_series_folds(Tables(spark, data_dir).history, seed=seed)


def global_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the full history, ordered by series and week, into 20 contiguous folds."""
    folds_df = folds.assign_global_folds(Tables(spark, data_dir).history)
    return folds_df.select("row_pos", *SALES_HISTORY_SCHEMA.names, folds.FOLD)


def _compute_holdout_sizes(folds_df: DataFrame) -> DataFrame:
    is_single_fold_series = count("*").over(Window.partitionBy(*SERIES_KEY)) == 1
    return (
        folds_df.groupBy(*SERIES_KEY, folds.FOLD)
        .agg(
            count("*").alias("rows"),
            count_if("is_holiday").alias("holidays"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
        .withColumn("unseen", is_single_fold_series)
        .groupBy(folds.FOLD)
        .agg(
            F.sum("rows").alias("holdout_rows"),
            F.sum("holidays").alias("holiday_rows"),
            count("*").alias("holdout_series"),
            count_if("unseen").alias("unseen_series"),
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )
    )


def fold_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both fold schemes by split size, holiday rows and series unseen in training."""
    history_df = Tables(spark, data_dir).history
    schemes = {
        "series": folds.assign_series_folds,
        "global": partial(folds.assign_global_folds, allow_empty_folds=True),
    }
    sizes_by_scheme = map_values_concurrently(
        spark, schemes, lambda assign: _compute_holdout_sizes(assign(history_df))
    )
    holdouts_df = stack(sizes_by_scheme, "scheme")
    train_rows = F.sum("holdout_rows").over(Window.partitionBy("scheme")) - col(
        "holdout_rows"
    )
    scheme_col, fold_col, *metric_cols = holdouts_df.columns
    return holdouts_df.select(
        scheme_col, fold_col, train_rows.alias("train_rows"), *metric_cols
    )
