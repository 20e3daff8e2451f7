"""Streaming jobs that ingest forecast requests from raw files and score incoming requests."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.columns import forecast_id, month_label
from tillcast.models.linear import LinearModel, Ridge
from tillcast.plans.ingest import get_archived_files
from tillcast.plans.preparation import SERIES_PREDICTORS, SeriesPreparation
from tillcast.plans.series import training_rows
from tillcast.schemas import LABEL, SERIES_WEEK_KEY
from tillcast.session import (
    run_concurrently,
    apply_runtime_defaults,
    get_work_partition_count,
)
from tillcast.sources import file_ids, files, raw_csv
from tillcast.sources.forecast_files import SERIES_LAYOUT, headed, read_forecast
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.stored import MergedTable, PartitionedTable, write_table
from tillcast.sources.tables import Tables
from tillcast.streaming.runner import (
    REPLAY_BATCHES,
    find_pending_rows,
    replay_as_stream,
    start,
    await_queries,
)

_REQUESTS_SCHEMA = (
    "id string, store long, dept long, week_date date, is_holiday boolean, n_lines long, "
    "first_file_id long, month string"
)
_KNOWN_FILES_SCHEMA = "path string, file_id long, batch long"


def open_request_table(spark: SparkSession, folder: str) -> MergedTable:
    return MergedTable(
        spark, f"{folder}/requests", StructType.fromDDL(_REQUESTS_SCHEMA), "month"
    )


def _merge_request_lines(stored: DataFrame, lines: DataFrame) -> DataFrame:
    new_requests_df = lines.withColumns(
        {"id": forecast_id(), "n_lines": lit(1), "first_file_id": col("file_id")}
    )
    return (
        stored.unionByName(new_requests_df.select(*stored.columns))
        .groupBy("id", *SERIES_WEEK_KEY, "month")
        .agg(
            bool_or("is_holiday").alias("is_holiday"),
            F.sum("n_lines").alias("n_lines"),
            F.min("first_file_id").alias("first_file_id"),
        )
    )


def start_request_files(
    spark: SparkSession,
    landing: str,
    folder: str,
    files_per_batch: int = 1_000,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that merges new files under `landing` into the `requests` table.

    Rejected lines are written to `quarantine`, and `files` records the ID assigned to each file.
    """
    requests_table = open_request_table(spark, folder)
    layout = raw_csv.REQUEST_LAYOUT
    files_table = PartitionedTable(
        spark, f"{folder}/files", StructType.fromDDL(_KNOWN_FILES_SCHEMA), "batch"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce because Spark's 4 MB file open cost would put only a few small files in a task.
        ordered_df = raw_csv.in_reading_order(
            batch_df.coalesce(get_work_partition_count(spark))
        ).persist()
        new_files_df = ordered_df.select("path", "modified").distinct()
        known_files_df = files_table.read().filter(col("batch") < batch_id)
        ids_df = write_table(
            file_ids.identify(new_files_df, known_files_df),
            f"{files_table.path}/batch={batch_id}",
        )
        parsed_df = layout.parse(
            raw_csv.number_lines(ordered_df, ids_df, layout.read_header)
        ).persist()
        valid_df = raw_csv.filter_valid_lines(parsed_df).withColumn(
            "month", month_label()
        )
        rejected_df = raw_csv.filter_rejected_lines(parsed_df)
        try:
            run_concurrently(
                spark,
                [
                    lambda: requests_table.merge(
                        valid_df, _merge_request_lines, change_id=batch_id
                    ),
                    lambda: write_table(
                        rejected_df, f"{folder}/quarantine/batch={batch_id}"
                    ),
                ],
            )
        finally:
            parsed_df.unpersist()
            ordered_df.unpersist()

    reader = apply_runtime_defaults(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    lines_df = raw_csv.locate_lines(reader.text(landing, recursiveFileLookup=True))
    return start(
        lines_df.writeStream.foreachBatch(merge_batch),
        f"{folder}/checkpoints/requests",
        every,
    )


def _write_landing_files(archive_df: DataFrame, landing: str) -> None:
    """Write archived CSV files to `landing`, skipping those written by a previous run."""
    spark = archive_df.sparkSession
    pending_df = archive_df.select("file_id", "csv_text")
    if (
        files.exists(spark, landing)
        and (existing_df := spark.read.text(landing, True)).inputFiles()
    ):
        # Strip the trailing newline added by the text writer before comparing.
        pending_df = find_pending_rows(
            pending_df,
            existing_df.selectExpr("bigint(file_id)", "left(value, length(value) - 1)"),
        )
    if pending_df is not None:
        writer = pending_df.repartition(
            get_work_partition_count(spark)
        ).write.partitionBy("file_id")
        writer.mode("append").text(landing)


def stream_request_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay archived request files as a stream and return the deduplicated requests."""
    folder = resolve_output_folder(spark, output_dir, "request-files")
    archive_df = get_archived_files(
        Tables(spark, data_dir), raw_csv.REQUEST_LAYOUT.kind
    )
    _write_landing_files(archive_df, landing := f"{folder}/landing")
    files_per_batch = max(1, ceil(archive_df.count() / REPLAY_BATCHES))
    await_queries([start_request_files(spark, landing, folder, files_per_batch)])
    return open_request_table(spark, folder).read().drop("month")


def start_score_requests(
    tables: Tables, requests_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one prediction per request to the CSV folder `forecast`.

    The first run fits and saves a ridge model; later runs reuse the saved model.
    """
    spark = tables.spark
    model_path = f"{folder}/model.json"
    if files.find_json(spark, model_path) is None:
        model = Ridge(alpha=0.05).fit(training_rows(tables), SERIES_PREDICTORS, LABEL)
        model.save(spark, model_path)
    prepared_df = (
        SeriesPreparation(tables).requests(requests_df).withColumn("id", forecast_id())
    )
    predictions_df = LinearModel.load(spark, model_path).predict(prepared_df, LABEL)
    writer = predictions_df.select(*headed(SERIES_LAYOUT)).writeStream.format("csv")
    writer = writer.options(path=f"{folder}/forecast", header=True)
    return start(writer, f"{folder}/checkpoints/forecast", every)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay forecast requests as a stream and score them with a model fitted once up front."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "score-requests")
    await_queries(
        [
            start_score_requests(
                tables, replay_as_stream(tables.requests, f"{folder}/landing"), folder
            )
        ]
    )
    return read_forecast(spark, f"{folder}/forecast", SERIES_LAYOUT)
