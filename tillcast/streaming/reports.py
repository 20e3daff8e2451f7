"""Streaming jobs for the sales report feed.

Late reports are never dropped, so there is no watermark and state grows without bound.
The jobs therefore use Spark's RocksDB state store unless the session configures another provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.columns import month_label
from tillcast.plans.history import (
    MONTH_COLUMN,
    REPORT_ORDER,
    filter_reports_missing_sales,
    filter_valid_reports,
)
from tillcast.plans.planners import score_pairs, get_valid_plans
from tillcast.plans.preparation import SERIES_COLUMNS, SeriesPreparation
from tillcast.schemas import LABEL, SERIES_WEEK_KEY
from tillcast.sources.scratch import resolve_output_folder, materialize_to_parquet
from tillcast.sources.stored import (
    MergedTable,
    PartitionedTable,
    scratch_copy,
    write_table,
)
from tillcast.sources.tables import Tables
from tillcast.streaming.runner import replay_as_stream, start, await_queries

_SALES_SCHEMA = "store long, dept long, week_date date, report_id long, weekly_sales double, is_holiday boolean"
_PLAN_SCORES_SCHEMA = (
    "planner string, week_date date, n_pairs long, actual_total double, planned_total double, "
    "rmse double, wmae double"
)


def _open_monthly_table(spark: SparkSession, path: str, columns: str) -> MergedTable:
    return MergedTable(
        spark,
        path,
        StructType.fromDDL(f"{columns}, {MONTH_COLUMN} string"),
        MONTH_COLUMN,
    )


def _aggregate_latest_reports(reports: DataFrame, *extra_aggregates) -> DataFrame:
    """Return the latest report for each series and week as a streaming aggregation."""
    latest_report = F.max(struct(*REPORT_ORDER, LABEL, "is_holiday"))
    latest_columns = (
        latest_report[name].alias(name) for name in ("report_id", LABEL, "is_holiday")
    )
    latest_df = reports.groupBy(*SERIES_WEEK_KEY).agg(
        *latest_columns, *extra_aggregates
    )
    return latest_df.withColumn(MONTH_COLUMN, month_label())


def open_latest_sales_table(spark: SparkSession, folder: str) -> MergedTable:
    columns = f"{_SALES_SCHEMA}, n_reports long, first_sales double"
    return _open_monthly_table(spark, f"{folder}/latest_sales", columns)


def start_latest_sales(
    reports: DataFrame, folder: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert updated sales into `latest_sales` and append reports without sales to `quarantine`."""
    table = open_latest_sales_table(reports.sparkSession, folder)
    latest_df = _aggregate_latest_reports(
        filter_valid_reports(reports).dropDuplicates(["report_id"]),
        count("*").alias("n_reports"),
        F.min(struct(*REPORT_ORDER, LABEL))[LABEL].alias("first_sales"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, SERIES_WEEK_KEY)

    upsert_writer = latest_df.writeStream.outputMode("update").foreachBatch(
        upsert_batch
    )
    quarantine_writer = filter_reports_missing_sales(reports).writeStream.option(
        "path", f"{folder}/quarantine"
    )
    return [
        start(upsert_writer, f"{folder}/checkpoints/latest_sales", every),
        start(
            quarantine_writer.format("parquet"),
            f"{folder}/checkpoints/quarantine",
            every,
        ),
    ]


def stream_latest_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay sales reports as a stream and return the latest sales for each series and week."""
    folder = resolve_output_folder(spark, output_dir, "latest-sales")
    reports = replay_as_stream(Tables(spark, data_dir).reports, f"{folder}/landing")
    await_queries(start_latest_sales(reports, folder))
    return open_latest_sales_table(spark, folder).read().drop(MONTH_COLUMN)


def prepared_reports(tables: Tables, reports: DataFrame) -> DataFrame:
    """Build series model features for a batch of reports, reading only their weeks' conditions."""
    weeks = [row.week_date for row in reports.select("week_date").distinct().collect()]
    prepared_df = SeriesPreparation(tables).history(
        reports.filter(col("week_date").isin(weeks))
    )
    return prepared_df.select("report_id", *SERIES_COLUMNS)


def start_prepare_reports(
    tables: Tables, reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each report exactly once to `prepared_reports`, which is partitioned by `batch`.

    The stream only deduplicates reports. Stateful queries cannot use adaptive query execution, so
    the joins run as a separate job per micro-batch, where a skewed store can be split across tasks.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_copy(batch_df, tables.spark) as staged_df:
            write_table(
                prepared_reports(tables, staged_df),
                f"{folder}/prepared_reports/batch={batch_id}",
            )

    writer = reports.dropDuplicates(["report_id"]).writeStream.foreachBatch(
        append_batch
    )
    return start(writer, f"{folder}/checkpoints/prepared_reports", every)


def stream_prepare_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay sales reports as a stream and build features, handling late and duplicate reports."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "prepare-reports")
    await_queries(
        [
            start_prepare_reports(
                tables, replay_as_stream(tables.reports, f"{folder}/landing"), folder
            )
        ]
    )
    return spark.read.parquet(f"{folder}/prepared_reports").drop("batch")


def open_plan_error_table(spark: SparkSession, folder: str) -> PartitionedTable:
    schema = StructType.fromDDL(f"{_PLAN_SCORES_SCHEMA}, {MONTH_COLUMN} string")
    return PartitionedTable(spark, f"{folder}/plan_error", schema, MONTH_COLUMN)


def start_plan_error(
    plans: DataFrame, reports: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each planner's weekly error metrics in `plan_error`.

    Updated sales are joined to their plans and upserted into `plan_pairs`. Metrics for the affected
    months are then recomputed, so a correction fully replaces the previous value.
    """
    spark, plans = reports.sparkSession, materialize_to_parquet(get_valid_plans(plans))
    columns = f"{_SALES_SCHEMA}, planner string, planned_sales double"
    pairs_table = _open_monthly_table(spark, f"{folder}/plan_pairs", columns)

    def upsert_pairs(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        join_keys = list(SERIES_WEEK_KEY)
        return existing_df.join(updates_df, join_keys, "left_anti").unionByName(
            updates_df.join(plans, join_keys)
        )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        affected_months = pairs_table.merge(batch_df, upsert_pairs)
        affected_pairs_df = pairs_table.read().filter(
            col(MONTH_COLUMN).isin(affected_months)
        )
        scores_df = score_pairs(
            affected_pairs_df, ["planner", "week_date", MONTH_COLUMN]
        )
        open_plan_error_table(spark, folder).replace_partitions(scores_df)

    writer = _aggregate_latest_reports(
        filter_valid_reports(reports)
    ).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(update_scores), f"{folder}/checkpoints/plan_error", every
    )


def stream_plan_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay sales reports and corrections as a stream and return each planner's weekly error."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "plan-error")
    await_queries(
        [
            start_plan_error(
                tables.plans,
                replay_as_stream(tables.reports, f"{folder}/landing"),
                folder,
            )
        ]
    )
    return open_plan_error_table(spark, folder).read().drop(MONTH_COLUMN)
