"""Utilities for running streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.errors import ConsumedInputChanged
from tillcast.operators.profiling import fingerprint
from tillcast.sources import files
from tillcast.sources.scratch import materialize_to_parquet

REPLAY_BATCHES = 3


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a processingTime trigger if `interval` is set, otherwise availableNow."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = list(queries)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def find_pending_rows(source_df: DataFrame, landed_df: DataFrame) -> DataFrame | None:
    """Return source rows not yet in `landed_df`, preserving duplicates, or None if there are none.

    Raises `ConsumedInputChanged` if previously landed rows were modified or deleted in the source,
    because a stream cannot retract rows it has already processed.
    """
    source_fingerprint = fingerprint(source_df)
    if fingerprint(landed_df) == source_fingerprint:
        return None
    pending_df = materialize_to_parquet(source_df.exceptAll(landed_df))
    if fingerprint(landed_df.union(pending_df)) != source_fingerprint:
        raise ConsumedInputChanged(
            "Streamed rows were changed or removed; use a new output folder"
        )
    return pending_df


def replay_as_stream(
    df: DataFrame, landing_path: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay `df` unchanged as a stream of approximately `batches` micro-batches.

    Rows are written to `landing_path` only once, so a restarted query sees the same files. If `df`
    has grown since a previous run, only the new rows are appended.
    """
    spark, pending_df = df.sparkSession, df
    if files.exists(spark, landing_path):
        pending_df = find_pending_rows(
            df, spark.read.schema(df.schema).parquet(landing_path)
        )
    if pending_df is not None:
        writer = pending_df.write.option(
            "maxRecordsPerFile", ceil(pending_df.count() / batches)
        )
        writer.mode("append").parquet(landing_path)
    n_files = len(spark.read.schema(df.schema).parquet(landing_path).inputFiles())
    reader = spark.readStream.option("maxFilesPerTrigger", max(1, n_files // batches))
    return reader.schema(df.schema).parquet(landing_path)
