"""Parquet outputs: unpartitioned tables, partitioned tables, and tables that support merges."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillcast.session import run_concurrently, create_small_dataframe
from tillcast.sources import files
from tillcast.sources.scratch import ScratchFolder

_SLOT_COLUMN = "slot"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently, each to `<folder>/<name>`."""
    write_tasks = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


@contextmanager
def scratch_copy(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize `rows` once to shared storage and yield the copy, deleting it on exit.

    The copy is read through `spark`, so it does not inherit the session config of a source stream.
    """
    folder = ScratchFolder(spark, "copy")
    try:
        rows.write.parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.release()


def _write_partitions(
    rows: DataFrame, path: str, columns: Sequence[str], overwrite: str
) -> None:
    """Write partitioned Parquet, rebalancing to avoid small files and split large partitions."""
    writer = rows.hint("rebalance", *columns).write.option(
        "partitionOverwriteMode", overwrite
    )
    writer.mode("overwrite").partitionBy(*columns).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table partitioned by one column. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        _write_partitions(
            rows.select(*self.schema.names), self.path, [self.partition], "static"
        )

    def replace_partition(self, value: str, rows: DataFrame) -> None:
        """Overwrite one partition with `rows`, which may be empty."""
        write_table(rows.drop(self.partition), f"{self.path}/{self.partition}={value}")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be read from this table."""
        _write_partitions(
            rows.select(*self.schema.names), self.path, [self.partition], "dynamic"
        )


@dataclass(frozen=True)
class MergedTable:
    """A partitioned Parquet table that supports single-writer merges and concurrent readers.

    Each partition has two slots, and a manifest records which one is active. A merge writes the
    affected partitions to their inactive slots and then commits the manifest. Each row is therefore
    written once, an interrupted merge has no effect, and readers keep a consistent snapshot.
    Partition values must be valid folder names without escaping, such as months or numbers.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def exists(self) -> bool:
        return files.find_json(self.spark, self._manifest_path) is not None

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable until the second subsequent merge."""
        return self._read(self._manifest()["slots"])

    def write(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commit(
            self._write_spares(rows, self._manifest()["slots"]), change_id=None
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: int | None = None,
    ) -> list:
        """Overwrite the partitions in `changes_df` with `merge_fn(existing_df, changes_df)`.

        Returns the affected partition values. If `merge_fn` is not idempotent, pass a `change_id`:
        a merge with the same ID as the previous one is skipped.
        """
        manifest = self._manifest()
        with scratch_copy(changes_df, self.spark) as changes_df:
            affected_partitions = [
                row[0] for row in changes_df.select(self.partition).distinct().collect()
            ]
            if affected_partitions and (
                change_id is None or change_id != manifest["change_id"]
            ):
                unchanged_slots = dict(manifest["slots"])
                affected_slots = {
                    name: unchanged_slots.pop(name)
                    for name in map(str, affected_partitions)
                    if name in unchanged_slots
                }
                merged_df = merge_fn(self._read(affected_slots), changes_df)
                self._commit(
                    unchanged_slots | self._write_spares(merged_df, manifest["slots"]),
                    change_id,
                )
        return affected_partitions

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> list:
        """Insert the rows of `changes_df`, replacing existing rows that match on `keys`."""

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            # Force a sort-merge join: keys compress so well that file size understates a broadcast.
            return existing_df.join(
                updates_df.hint("merge"), list(keys), "left_anti"
            ).unionByName(updates_df)

        return self.merge(changes_df, replace_by_key)

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/manifest.json"

    def _manifest(self) -> dict:
        return files.find_json(self.spark, self._manifest_path) or {
            "slots": {},
            "change_id": None,
        }

    def _commit(self, slots: Mapping[str, int], change_id: int | None) -> None:
        files.save_json(
            self.spark, self._manifest_path, {"slots": slots, "change_id": change_id}
        )

    def _read(self, slots: Mapping[str, int]) -> DataFrame:
        if not slots:
            return create_small_dataframe(self.spark, [], self.schema.toDDL())
        base_path = f"{self.path}/slots"
        slot_paths = (
            f"{base_path}/{self.partition}={name}/{_SLOT_COLUMN}={slot}"
            for name, slot in slots.items()
        )
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*slot_paths).select(*self.schema.names)

    def _write_spares(
        self, rows: DataFrame, slots: Mapping[str, int]
    ) -> dict[str, int]:
        """Write `rows` to the inactive slots and return the slot of each partition written."""
        slot_zero_partitions = [name for name, slot in slots.items() if slot == 0]
        inactive_slot = (
            col(self.partition)
            .cast("string")
            .isin(slot_zero_partitions)
            .cast("int")
            .alias(_SLOT_COLUMN)
        )
        base_path = f"{self.path}/slots"
        rows = rows.select(*self.schema.names, inactive_slot)
        existing_files = files.glob_paths(self.spark, base_path, "*=*/*/part-*")
        _write_partitions(rows, base_path, [self.partition, _SLOT_COLUMN], "dynamic")
        new_files = (
            files.glob_paths(self.spark, base_path, "*=*/*/part-*") - existing_files
        )
        partition_slots = (
            [folder.partition("=")[2] for folder in file.split("/")[-3:-1]]
            for file in new_files
        )
        return {name: int(slot) for name, slot in partition_slots}
