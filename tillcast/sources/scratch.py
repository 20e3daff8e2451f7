"""Intermediate data, stored in the shared checkpoint directory so it survives executor loss."""

from __future__ import annotations

import gc
import tempfile
import uuid
from contextlib import suppress
from threading import Timer

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import get_file_system

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PLAN_GC_DELAY_SECONDS = 2


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, setting it from the session config if needed.

    Only local mode falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    current_dir = spark.sparkContext.getCheckpointDir()
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        fs, hadoop_path = get_file_system(spark, configured_dir)
        if not (current_dir or "").startswith(f"{fs.makeQualified(hadoop_path)}/"):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tillcast-")
        fs, hadoop_path = get_file_system(spark, f"file:{temp_dir}")
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage. Use for results that are read multiple times."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up the shuffle files of completed steps.

    Spark deletes them when the JVM collects their plans, which can take long on a mostly idle JVM.
    A plan stays reachable briefly after its step ends, so a second GC runs in the background.
    """

    def run_delayed_gc() -> None:
        with suppress(Py4JError, ConnectionError):
            run_jvm_gc()

    # Python reference cycles can also keep handles to JVM plans alive.
    gc.collect()
    run_jvm_gc = spark._jvm.System.gc
    run_jvm_gc()
    timer = Timer(_PLAN_GC_DELAY_SECONDS, run_delayed_gc)
    timer.daemon = True
    timer.start()


class ScratchFolder:
    """A unique temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = get_file_system(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def table(self, df: DataFrame, **options) -> DataFrame:
        """Write `df` to a new Parquet table in this folder and read it back."""
        path = f"{self.path}/rows-{uuid.uuid4().hex}"
        df.write.options(**options).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but writes Parquet: far more compact, and suited to a join's smaller side.

    The planner knows a table's actual size, so it broadcasts a small one without first shuffling
    the other side. A large one gets its own shuffle, which lets Spark split skewed partitions.
    """
    return ScratchFolder(df.sparkSession, "table").table(df)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise the path of a new scratch folder."""
    return output_dir or ScratchFolder(spark, job_name).path
