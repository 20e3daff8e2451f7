"""Publish enriched sales history for analysts, and upsert sales reports into a stored copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    isnull,
    last_day,
    lit,
    struct,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tillcast.functions.columns import month_label
from tillcast.operators.joins import distinct_conditions, enrich
from tillcast.schemas import (
    LABEL,
    SALES_HISTORY_SCHEMA,
    SALES_REPORTS_SCHEMA,
    SERIES_WEEK_KEY,
)
from tillcast.session import run_concurrently
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.stored import MergedTable, PartitionedTable, write_table
from tillcast.sources.tables import Tables

MONTH_COLUMN = "sales_month"
# Sort key for reports: for each series and week, the last report holds the current value.
REPORT_ORDER = ("reported_at", "report_id")

_MERGED_HISTORY_SCHEMA = StructType(
    [
        *SALES_REPORTS_SCHEMA,
        StructField("is_new", BooleanType()),
        StructField(MONTH_COLUMN, StringType()),
    ]
)


def publish_enriched_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish sales with their store attributes and weekly conditions, partitioned by month.

    If `month` (yyyy-MM) is given, only that month is read and only its partition is overwritten.
    """
    tables = Tables(spark, data_dir)
    enriched = enrich(
        tables.history, tables.stores, distinct_conditions(tables.conditions)
    )
    enriched = enriched.withColumn(MONTH_COLUMN, month_label())
    path = (
        f"{resolve_output_folder(spark, output_dir, 'enriched-sales')}/enriched_sales"
    )
    table = PartitionedTable(spark, path, enriched.schema, MONTH_COLUMN)
    if month is None:
        table.write(enriched)
    else:
        first_day = lit(date.fromisoformat(f"{month}-01"))
        in_month = col("week_date").between(first_day, last_day(first_day))
        table.replace_partition(month, enriched.filter(in_month))
    return table.read()


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(isnotnull(LABEL))


def filter_reports_missing_sales(reports: DataFrame) -> DataFrame:
    return reports.filter(isnull(LABEL))


def _get_latest_per_key(df: DataFrame) -> DataFrame:
    """Return the latest record for each series and week.

    Original history rows have a null report time, so any report supersedes them. A key with an
    original row still gets `is_new` set to false.
    """
    latest = F.max(struct(*REPORT_ORDER, LABEL, "is_holiday")).alias("latest")
    return (
        df.groupBy(*SERIES_WEEK_KEY, MONTH_COLUMN)
        .agg(latest, bool_and("is_new").alias("is_new"))
        .select(*SERIES_WEEK_KEY, MONTH_COLUMN, "is_new", "latest.*")
    )


def _upsert_reports(stored: DataFrame, reported: DataFrame) -> DataFrame:
    """Upsert reports into the stored rows, keeping only the latest record per reported key."""
    candidates = stored.join(reported, list(SERIES_WEEK_KEY), "left_semi").unionByName(
        reported
    )
    unchanged = stored.join(reported, list(SERIES_WEEK_KEY), "left_anti")
    return unchanged.unionByName(_get_latest_per_key(candidates))


class StoredHistory:
    """A copy of the sales history, partitioned by month, into which reports are merged."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, _MERGED_HISTORY_SCHEMA, MONTH_COLUMN)

    def create_if_absent(self, history: DataFrame) -> None:
        if not self.table.exists():
            null_columns = {
                name: lit(None).cast(SALES_REPORTS_SCHEMA[name].dataType)
                for name in REPORT_ORDER
            }
            initial_columns = {
                **null_columns,
                "is_new": lit(False),
                MONTH_COLUMN: month_label(),
            }
            self.table.write(history.withColumns(initial_columns))

    def merge(self, reports: DataFrame) -> None:
        """Upsert reports with non-null sales, rewriting only the affected month partitions.

        A report applies only if it is newer than the stored report for its key, so the merge is
        idempotent and independent of how the reports are ordered or batched.
        """
        incoming = filter_valid_reports(reports).withColumns(
            {"is_new": lit(True), MONTH_COLUMN: month_label()}
        )
        version = struct(*REPORT_ORDER)
        existing = self.table.read().filter(isnotnull("report_id"))
        updates = (
            _get_latest_per_key(incoming)
            .join(
                existing.select(*SERIES_WEEK_KEY, version.alias("stored")),
                list(SERIES_WEEK_KEY),
                "left",
            )
            .filter(isnull("stored") | (version > col("stored")))
        )
        self.table.merge(updates.drop("stored"), _upsert_reports)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *SALES_HISTORY_SCHEMA.names, "report_id", "is_new"
        )


def merge_sales_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected sales reports into a stored copy of the history.

    The first run creates the copy. Later runs merge into it and complete any interrupted merge.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "merged-history")
    history = StoredHistory(spark, f"{folder}/history")
    run_concurrently(
        spark,
        [
            lambda: history.create_if_absent(tables.history),
            lambda: write_table(
                filter_reports_missing_sales(tables.reports), f"{folder}/quarantine"
            ),
        ],
    )
    history.merge(tables.reports)
    return history.read()
