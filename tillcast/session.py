"""SparkSession configuration and session utilities shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TASK_ROWS_SETTING = "spark.tillcast.taskRows"
# A million rows of 15 doubles are about the size of one 128 MB input partition.
DEFAULT_TASK_ROWS = 1_000_000

MAX_CONCURRENT_JOBS = 8

# Settings that jobs need at scale and that can be set at runtime; see `apply_runtime_defaults`.
RUNTIME_SETTINGS = {
    # A hot key can hold a third of the rows, so split skewed joins even at the cost of a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows may hold long strings or packed arrays, so row count alone does not bound batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # By default, file listing launches one task per landed file or folder, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming queries keep state for every report, which is too much for executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which `settings` may override."""
    builder = SparkSession.builder.appName("tillcast")
    builder = builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `RUNTIME_SETTINGS` not already set on an existing session, and return it."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single group. Larger groups are split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_work_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-intensive stages, at least one per task slot."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def rebalance_if_underpartitioned(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance a stored table by `keys` if it has too few file splits to utilize the cluster."""
    is_underpartitioned = 2 * df.rdd.getNumPartitions() <= get_task_slots(
        df.sparkSession
    )
    return df.hint("rebalance", *keys) if is_underpartitioned else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. coefficients) with optimizer size statistics."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_values_concurrently(
    spark: SparkSession, mapping: Mapping, func: Callable
) -> dict:
    """Apply `func` to the values of `mapping` concurrently, preserving their keys."""
    return dict(
        zip(
            mapping,
            run_concurrently(
                spark, (partial(func, value) for value in mapping.values())
            ),
        )
    )
