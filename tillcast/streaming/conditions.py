"""Streaming data quality monitoring for weekly conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.profiling import per_column
from tillcast.plans.quality import build_measure_quality_aggregates
from tillcast.schemas import MEASURES, STORE_WEEK_KEY
from tillcast.sources.scratch import resolve_output_folder
from tillcast.sources.stored import write_table
from tillcast.sources.tables import Tables
from tillcast.streaming.runner import replay_as_stream, start, await_queries


def start_feature_gaps(
    conditions_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains weekly data quality metrics in `feature_gaps`.

    The table has only nine rows per date, so it is overwritten after every micro-batch.
    """

    def build_aggregates(measure: str) -> dict[str, str]:
        return {"n_stores": "count(*)", **build_measure_quality_aggregates(measure)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, f"{folder}/feature_gaps")

    deduplicated_df = conditions_df.dropDuplicates(list(STORE_WEEK_KEY))
    weekly_metrics_df = deduplicated_df.groupBy("week_date").agg(
        per_column(MEASURES, "measure", build_aggregates)
    )
    writer = weekly_metrics_df.writeStream.outputMode("complete").foreachBatch(
        write_batch
    )
    return start(writer, f"{folder}/checkpoints/feature_gaps", every)


def stream_feature_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay weekly conditions as a stream and report missing and negative values per week."""
    folder = resolve_output_folder(spark, output_dir, "feature-gaps")
    conditions_df = replay_as_stream(
        Tables(spark, data_dir).conditions, f"{folder}/landing"
    )
    await_queries([start_feature_gaps(conditions_df, folder)])
    return spark.read.parquet(f"{folder}/feature_gaps")
