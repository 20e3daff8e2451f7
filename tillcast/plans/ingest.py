"""Load raw CSV files with a known schema from the `csv_files` archive or from a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tillcast.session import run_concurrently
from tillcast.sources import raw_csv
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.stored import write_table
from tillcast.sources.tables import Tables


def get_archived_files(tables: Tables, kind: str) -> DataFrame:
    return tables.archive.filter(col("kind") == kind)


def read_file_lines(
    tables: Tables, kind: str, csv_folder: str | None, read_header: raw_csv.HeaderReader
) -> DataFrame:
    """Read lines from all files in `csv_folder` if given, or from archived files of `kind`."""
    if csv_folder:
        return raw_csv.read_folder_lines(tables.spark, csv_folder, read_header)
    return raw_csv.read_archive_lines(get_archived_files(tables, kind), read_header)


def parse_file_lines(
    tables: Tables, layout: raw_csv.CsvLayout, csv_folder: str | None
) -> DataFrame:
    return layout.parse(
        read_file_lines(tables, layout.kind, csv_folder, layout.read_header)
    )


def _load_csv_files(
    tables: Tables,
    layout: raw_csv.CsvLayout,
    csv_folder: str | None,
    output_dir: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda lines: lines.drop("line_no"),
) -> DataFrame:
    """Parse the files once; write valid lines to `table` and rejected lines to `quarantine`."""
    folder = resolve_output_folder(tables.spark, output_dir, f"load-{layout.kind}")
    parsed = parse_file_lines(tables, layout, csv_folder).persist()
    try:
        table, _ = run_concurrently(
            tables.spark,
            [
                lambda: write_table(
                    transform(raw_csv.filter_valid_lines(parsed)), f"{folder}/table"
                ),
                lambda: write_table(
                    raw_csv.filter_rejected_lines(parsed), f"{folder}/quarantine"
                ),
            ],
        )
    finally:
        parsed.unpersist()
    return table


def load_history_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load raw sales files into a typed table, mapping columns by header name."""
    return _load_csv_files(
        Tables(spark, data_dir), raw_csv.HISTORY_LAYOUT, csv_folder, output_dir
    )


def quarantine_history_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Quarantine each rejected sales line with its file, line number and first validation error."""
    parsed = parse_file_lines(
        Tables(spark, data_dir), raw_csv.HISTORY_LAYOUT, csv_folder
    )
    folder = resolve_output_folder(spark, output_dir, "history-quarantine")
    return write_table(raw_csv.filter_rejected_lines(parsed), f"{folder}/quarantine")


def load_features_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load raw weekly-conditions files into a typed table, mapping columns by position."""
    return _load_csv_files(
        Tables(spark, data_dir), raw_csv.CONDITION_LAYOUT, csv_folder, output_dir
    )


def _get_latest_store_records(store_lines: DataFrame) -> DataFrame:
    record = struct("store_type", "store_size", "file_id")
    latest = max_by(record, struct("file_id", "line_no")).alias("newest")
    return store_lines.groupBy("store").agg(latest).select("store", "newest.*")


def load_stores_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load all versions of the store list, keeping the latest valid record for each store."""
    tables = Tables(spark, data_dir)
    return _load_csv_files(
        tables, raw_csv.STORE_LAYOUT, csv_folder, output_dir, _get_latest_store_records
    )
