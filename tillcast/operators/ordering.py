"""Ordered row numbering that avoids sending a whole table or a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillcast.session import create_small_dataframe, get_max_rows_per_task
from tillcast.sources.scratch import materialize_to_parquet


def with_position(
    df: DataFrame, order: Sequence[str], position_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index in ascending `order`, nulls first, and also return the row count.

    Rows are range partitioned, then sorted and numbered within each partition. Each partition's
    indices are offset by the total row count of the preceding partitions.
    """
    # The tie-breaker lets rows with equal sort keys span partitions. Unlike a random salt, it is
    # deterministic across task retries.
    indexed_df = materialize_to_parquet(
        df.withColumn("_tie", spark_partition_id())
        .repartitionByRange(*order, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partitions = sorted(
        indexed_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_serial").alias("first"))
        .collect()
    )
    starts = list(accumulate((part["size"] for part in partitions), initial=0))
    offsets = create_small_dataframe(
        df.sparkSession,
        [
            (part["_range"], start - part["first"])
            for part, start in zip(partitions, starts)
        ],
        "_range int, _shift long",
    )
    position = (col("_serial") + col("_shift")).alias(position_col)
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return (
        indexed_df.join(broadcast(offsets), "_range").select(*df.columns, position),
        starts[-1],
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    position_col: str,
    size_col: str,
) -> DataFrame:
    """Add a zero-based row index per group, sorted by `order`, and the group size as `size_col`.

    Groups that fit in one task use a window function. Larger groups are indexed by `with_position`
    and then offset to start at 0. The keys must not be null.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys)
    window_exprs = {
        position_col: row_number().over(window.orderBy(*order)).cast("long") - 1,
        size_col: count("*").over(window),
    }
    max_rows = get_max_rows_per_task(df.sparkSession)
    skewed_keys = (
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    if skewed_keys.isEmpty():
        return df.withColumns(window_exprs)

    skewed_keys = materialize_to_parquet(skewed_keys)
    indexed_df, _ = with_position(
        df.join(skewed_keys, keys, "left_semi"), [*keys, *order], position_col
    )
    group_stats = indexed_df.groupBy(*keys).agg(
        F.min(position_col).alias("_first"), count("*").alias(size_col)
    )
    skewed_df = indexed_df.join(materialize_to_parquet(group_stats), keys)
    skewed_df = skewed_df.withColumn(position_col, col(position_col) - col("_first"))
    non_skewed_df = df.join(skewed_keys, keys, "left_anti").withColumns(window_exprs)
    return non_skewed_df.unionByName(skewed_df.drop("_first")).select(
        *df.columns, position_col, size_col
    )
