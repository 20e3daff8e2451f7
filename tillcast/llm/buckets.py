"""LSH buckets of documents that share a signature band, split into tiles of bounded size.

A bucket is split into *blocks*, and a *tile* is a pair of its blocks that one task can compare.
Each tile row has an ID (`tile`), a `band`, an `is_across` flag for whether the two blocks differ,
and the `members` of both sorted by ID, each with `id`, `block`, `component` and `signature`.
Members of a component are known to be connected; initially, each member is its own component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.session import get_work_partition_count
from tillcast.sources.scratch import ScratchFolder

_BUCKET_KEYS = ["band", "key"]
# Up to this many blocks, comparing all pairs takes few more tiles than a spanning tree does.
SMALL_BUCKET_BLOCKS = 4


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("id"), block_count_col)


def _all_block_ids() -> Column:
    return sequence(lit(0).cast("long"), col("blocks") - 1)


@dataclass(frozen=True)
class Buckets:
    """Bucket assignments (`places`) and block counts for multi-document buckets (`shared`)."""

    places: DataFrame
    shared: DataFrame
    signatures: DataFrame
    scratch: ScratchFolder

    @classmethod
    def of(
        cls, assignments_df: DataFrame, signatures_df: DataFrame, scratch: ScratchFolder
    ) -> Buckets:
        """Build buckets from `(id, band, key, load)` assignments and `(id, signature)` rows.

        `load` is the fraction of a block that the document occupies.
        """
        shared_df = (
            assignments_df.groupBy(*_BUCKET_KEYS)
            .agg(count("*").alias("n"), ceil(F.sum("load")).alias("blocks"))
            .filter("n > 1")
        )
        return cls(
            assignments_df, scratch.table(shared_df.drop("n")), signatures_df, scratch
        )

    def all_tiles(self) -> DataFrame:
        """Return a tile for every pair of blocks in each bucket."""
        return self._tiles(self._blocked(), _all_block_ids())

    def spanning_tiles(self) -> DataFrame:
        """Return all tiles for small buckets, and two tiles per block for large ones.

        A large bucket's blocks form a binary tree; each is paired with itself and its neighbours.
        """
        candidates = expr(
            "array_distinct(array(block, block DIV 2, 2 * block, 2 * block + 1))"
        )
        neighbours = F.filter(candidates, lambda block_id: block_id < col("blocks"))
        paired_blocks = when(col("blocks") > SMALL_BUCKET_BLOCKS, neighbours).otherwise(
            _all_block_ids()
        )
        return self._tiles(self._blocked(), paired_blocks)

    def are_all_small(self) -> bool:
        """Return whether all buckets are small, so that `spanning_tiles` covers every tile."""
        return self._large().isEmpty()

    def undecided_tiles(self, roots_df: DataFrame) -> DataFrame:
        """Return tiles covering all pairs in large buckets that `(node, root)` leaves unconnected.

        A bucket's largest component gets its own blocks, which are paired only with the blocks
        that hold the other components.
        """
        labelled_df = (
            self.places.join(
                self.scratch.table(self._large()), _BUCKET_KEYS, "left_semi"
            )
            .join(roots_df.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", coalesce("root", "id"))
        )
        multi_component_df = self.scratch.table(
            labelled_df.groupBy(*_BUCKET_KEYS, "component")
            .agg(F.sum("load").alias("load"))
            .groupBy(*_BUCKET_KEYS)
            .agg(
                count("*").alias("components"),
                max_by("component", "load").alias("main"),
                ceil(F.max("load")).alias("inner"),
                greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("outer"),
            )
            .filter("components > 1")
        )
        # The other components take the lowest block IDs; the main component pairs only with those.
        is_main = col("component") == col("main")
        n_outer = col("outer")
        block_id = when(is_main, n_outer + _block_id("inner")).otherwise(
            _block_id("outer")
        )
        n_blocks = when(is_main, n_outer).otherwise(n_outer + col("inner"))
        blocked_df = labelled_df.join(multi_component_df, _BUCKET_KEYS).withColumns(
            {"block": block_id, "blocks": n_blocks}
        )
        return self._tiles(blocked_df, _all_block_ids())

    def _large(self) -> DataFrame:
        return self.shared.filter(col("blocks") > SMALL_BUCKET_BLOCKS)

    def _blocked(self) -> DataFrame:
        assignments_df = self.places.join(self.shared, _BUCKET_KEYS)
        return assignments_df.withColumns(
            {"block": _block_id("blocks"), "component": col("id")}
        )

    def _tiles(self, blocked_df: DataFrame, paired_blocks: Column) -> DataFrame:
        """Pair each block with those in `paired_blocks`. The pairing must be symmetric."""
        member = struct("id", "block", "component", "signature")
        blocks_df = (
            blocked_df.join(self.signatures, "id")
            .groupBy(*_BUCKET_KEYS, "blocks", "block")
            .agg(collect_list(member).alias("members"))
        )
        block_pair = least("block", "other"), greatest("block", "other")
        tile_id = concat_ws("/", "band", F.hex("key"), *block_pair).alias("tile")
        return (
            blocks_df.withColumn("other", explode(paired_blocks))
            .select(tile_id, "band", expr("block != other AS is_across"), "members")
            .repartition(get_work_partition_count(blocks_df.sparkSession), "tile")
            .groupBy("tile", "band", "is_across")
            .agg(sort_array(flatten(collect_list("members"))).alias("members"))
        )
