"""Exact top-k inner product search, using pivot tables to prune candidates before scoring.

Vectors are stored in blocks along with their distances to a set of pivots. By the triangle
inequality, the maximum difference between a query's and a vector's pivot distances is a lower bound
on their distance d, which gives an upper bound on their score (|q|² + |x|² - d²) / 2. Each block's
vectors are scored in descending order of that bound until no remaining candidate can enter the top
k. See Micó, Oncina and Vidal's linear approximating and eliminating search algorithm (1994).

Queries are batched. Each work unit searches one batch against a *lane*, a sequence of blocks in
which results from earlier blocks set the pruning threshold for later ones. Nothing is broadcast or
collected. Pruning works best on data of low intrinsic dimension and has no effect on uniform noise.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillcast.functions.columns import explode_range, quoted
from tillcast.operators.arrays import pack_arrays, unpack_arrays
from tillcast.session import get_work_partition_count
from tillcast.sources.scratch import checkpoint

_INITIAL_CANDIDATES = 64
_BLOCKS_PER_LANE = 16
# Relative tolerance for widening the bounds, well above floating-point rounding error.
_TOLERANCE = 1e-9


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are non-null and finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return vector.isNotNull() & all_finite


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(np.subtract(vectors, point, dtype=np.float64), axis=1)


class SearchResult(NamedTuple):
    """The `ids` and `scores` of a query's current top matches, and the number of rows scored."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    n_scored: int = 0


class PivotTable(NamedTuple):
    """A block of `vectors` with precomputed `distances[pivot, row]` to its `pivots`."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    pivots: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, n_pivots: int) -> PivotTable:
        """Build a table, selecting pivots by farthest-first traversal starting at the origin."""
        pivots = [np.zeros_like(vectors[0])]
        min_distances = _distances(vectors, pivots[0])
        distances = [min_distances]
        while len(pivots) < n_pivots and min_distances.max() > 0:
            pivots.append(vectors[min_distances.argmax()])
            distances.append(_distances(vectors, pivots[-1]))
            min_distances = np.minimum(min_distances, distances[-1])
        return cls(
            ids, vectors, distances[0] ** 2, np.array(pivots), np.array(distances)
        )

    def top(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        previous: SearchResult = SearchResult(),
    ) -> SearchResult:
        """Return the top k across `previous` and this block, excluding rows with the query's id."""
        query_distances = _distances(self.pivots, query)
        squared_norm_sums = query_distances[0] ** 2 + self.squared_norms
        if (
            query.dtype.kind == "i"
            and query_distances[0] * self.distances[0].max() >= 2.0**63
        ):
            raise OverflowError(
                "Integer scores may not fit 64 bits; search doubles instead"
            )
        diffs = self.distances - query_distances[:, None]
        distance_bounds = (
            np.abs(diffs, out=diffs).max(axis=0) - _TOLERANCE * query_distances.max()
        ).clip(0)
        score_bounds = (squared_norm_sums * (1 + _TOLERANCE) - distance_bounds**2) / 2

        ids, scores, n_scored = previous
        threshold = scores[-1] if len(scores) == k else -np.inf
        candidates = np.flatnonzero(
            (score_bounds >= threshold) & (self.ids != query_id)
        )
        candidates = candidates[(-score_bounds[candidates]).argsort()]
        chunk_size = _INITIAL_CANDIDATES
        while len(candidates):
            rows, candidates = np.split(candidates, [chunk_size])
            new_scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            meets_threshold = new_scores >= threshold
            ids = np.append(ids, self.ids[rows[meets_threshold]])
            scores = np.append(scores, new_scores[meets_threshold])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            n_scored = n_scored + len(rows)
            threshold = scores[-1] if len(scores) == k else -np.inf
            candidates = candidates[score_bounds[candidates] >= threshold]
            chunk_size = 2 * chunk_size
        return SearchResult(ids, scores, n_scored)


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    selected = df.selectExpr(
        f"bigint({quoted(id_col)}) AS id",
        f"CAST({quoted(vector_col)} AS array<{numeric_type}>) AS vector",
    )
    return selected.filter(col("id").isNotNull() & is_valid_vector(col("vector")))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `width` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


@dataclass(frozen=True)
class PivotIndex:
    """Pivot tables over a DataFrame's valid vectors, checkpointed for reuse across searches.

    Integer vectors get exact integer scores. Rows with a null id, a null vector, or a null or
    non-finite component are excluded, and other columns are ignored. Vectors of different lengths
    are compared as if zero-padded. Duplicate rows are separate candidates.
    """

    tables: DataFrame
    n_blocks: int
    number: str

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str,
        vector_col: str,
        n_pivots: int = 32,
        block_rows: int = 4096,
    ) -> PivotIndex:
        element_type = df.select(quoted(vector_col)).schema[0].dataType.elementType
        numeric_type = "long" if isinstance(element_type, IntegralType) else "double"
        n_blocks = max(1, ceil(df.count() / block_rows))

        def build_pivot_table(block_key: tuple, rows: pa.Table) -> pa.Table:
            table = PivotTable.of(
                rows["id"].to_numpy(), _to_padded_matrix(rows["vector"]), n_pivots
            )
            return pa.table(
                {"block": [block_key[0].as_py()], "table": [pack_arrays(table)]}
            )

        tables = (
            _select_valid_vectors(df, id_col, vector_col, numeric_type)
            .withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))
            .groupBy("block")
            .applyInArrow(build_pivot_table, "block long, table binary")
        )
        return cls(checkpoint(tables), n_blocks, numeric_type)

    def search(
        self,
        queries: DataFrame,
        id_col: str,
        vector_col: str,
        k: int,
        block_queries: int = 16_384,
    ) -> DataFrame:
        """Return up to k top matches per query as `query_id`, one-based `rank`, `id` and `score`.

        Rows with the query's own id are excluded, and ties are broken by lowest id. Queries are
        deduplicated by id, keeping the lexicographically smallest vector. The result is empty if
        either side is empty. Query vectors are cast to the type of the indexed vectors.
        """
        if k < 1:
            raise ValueError("k must be positive")
        n_batches = max(1, ceil(queries.count() / block_queries))
        batches = (
            _select_valid_vectors(queries, id_col, vector_col, self.number)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("batch", pmod(xxhash64("id"), lit(n_batches)))
        )
        score_type = pa.int64() if self.number == "long" else pa.float64()
        schema = pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": score_type}
        )

        def search_lane(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
            if not len(query_batch) or not len(blocks):
                return schema.empty_table()
            query_ids = query_batch["id"].to_numpy()
            results = [SearchResult()] * len(query_batch)
            for packed in blocks["table"]:
                table = PivotTable(*unpack_arrays(packed.as_py()))
                vectors = _to_padded_matrix(
                    query_batch["vector"], table.vectors.shape[1]
                )
                results = list(map(table.top, query_ids, vectors, repeat(k), results))
            ids, scores, _ = zip(*results)
            columns = [
                query_ids.repeat([*map(len, ids)]),
                *map(np.concatenate, (ids, scores)),
            ]
            return pa.table(columns, schema)

        n_partitions = get_work_partition_count(queries.sparkSession)
        n_lanes = max(
            ceil(self.n_blocks / _BLOCKS_PER_LANE), ceil(n_partitions / n_batches)
        )
        n_lanes = min(n_lanes, self.n_blocks)

        def partition_work_units(df: DataFrame) -> GroupedData:
            """Assign work units to partitions round-robin, as each is expensive for its size."""
            partition_id = ((col("batch") * n_lanes + col("lane")) % n_partitions).cast(
                "int"
            )
            partitioned = df.withColumn("task", partition_id).repartitionById(
                n_partitions, "task"
            )
            return partitioned.groupBy("task", "batch", "lane")

        lane_queries = batches.withColumn(
            "lane", explode_range(lit(n_lanes).cast("long"))
        )
        lane_blocks = self.tables.selectExpr(f"block % {n_lanes} AS lane", "table")
        lane_blocks = lane_blocks.withColumn(
            "batch", explode_range(lit(n_batches).cast("long"))
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return (
            partition_work_units(lane_queries)
            .cogroup(partition_work_units(lane_blocks))
            .applyInArrow(search_lane, f"query_id long, id long, score {self.number}")
            .select(
                "query_id", row_number().over(rank_window).alias("rank"), "id", "score"
            )
            .filter(col("rank") <= k)
        )
