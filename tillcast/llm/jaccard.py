"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are exact duplicates (*copies*). The one with the lowest id
   is their representative in all later stages.
2. Representatives that match in a band of their MinHash signatures share a *bucket*. Each bucket is
   split into blocks of bounded size, and each pair of blocks is a *tile*, an independent work unit.
3. Each tile compares signatures incrementally and prunes a pair once its posterior probability of
   reaching the threshold falls below the tolerance. The remaining pairs are stored as a bitmap.
4. Only documents in those bitmaps are shingled again, and their pairs are verified exactly.

Bucket sizes are not capped, and pairs are only expanded into rows by `links`: for clustering, a
tile emits one count and one edge per document. Counting the links within a group of near duplicates
compares all of its pairs, distributed across the executors. Deduplication needs only the connected
components and skips pairs that are already connected, so its cost is linear in the group size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from tillcast.functions.columns import explode_range, named
from tillcast.llm.buckets import Buckets
from tillcast.llm.components import component_roots, local_roots
from tillcast.llm.minhash import MinHash, exact_similarities, shingle_sets
from tillcast.llm.texts import (
    flatten_bytes,
    map_chunks,
    to_struct_array,
    sanitize_text,
    with_fields,
)
from tillcast.session import get_work_partition_count
from tillcast.sources.scratch import ScratchFolder, checkpoint, materialize_to_parquet

_SKETCH_SCHEMA = "fingerprint binary, size long, signature binary"
_SUMMARY_SCHEMA = "node long, root long, links long"


class _Corpus(NamedTuple):
    """Documents with their exact-duplicate group membership, representatives and LSH buckets."""

    docs: DataFrame
    members: DataFrame
    representatives: DataFrame
    buckets: Buckets


class _TileEdges(NamedTuple):
    """Verified pairs, as indices into the sorted `ids` of a tile's representatives."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarities: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    Every link is verified exactly. The false negative rate is a few times `tolerance` for pairs at
    the threshold, and far lower for more similar pairs. A block holds about `block_documents`
    documents or `block_shingles` shingles, whichever is reached first; neither affects the result.

    Texts are lowercased and split on ASCII whitespace, without truncation. A text with fewer than
    `shingle_words` words is a single shingle; a null, empty or blank text has no links. Ids are
    integers. Rows with a null id are dropped, and rows that share an id are treated as one
    document, using the text with the smallest fingerprint. Other columns are ignored, and empty
    input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    band_values: int = 5
    block_documents: int = 512
    block_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                f"The threshold and the tolerance must lie between 0 and 1: {self}"
            )

    def classes(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return one row per document with `doc_id`, `class_id` and `n_links`.

        `class_id` is the lowest id in the document's connected component. `n_links` is the number
        of other documents similar to it, including exact duplicates.
        """
        scratch = ScratchFolder(docs.sparkSession, "jaccard")
        corpus = self._sketched(docs, doc_id, text, scratch)
        summaries = scratch.table(
            self._summaries(self._pruned(corpus.buckets.all_tiles()), corpus)
        )
        roots = component_roots(summaries.select("node", "root"), scratch)
        # Materialize the aggregate so Spark can split skewed duplicate groups in the join.
        link_stats = scratch.table(
            summaries.unionByName(roots, allowMissingColumns=True)
            .groupBy(col("node").alias("representative"))
            .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
        )
        classes = corpus.members.join(link_stats, "representative", "left").selectExpr(
            "id AS doc_id",
            "coalesce(root, representative) AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
        classes = materialize_to_parquet(classes)
        scratch.release()
        return classes

    def components(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the same `doc_id` and `class_id` as `classes`, skipping the costly link counts.

        The first pass compares only enough of a large bucket to connect a group of similar texts.
        The second pass compares every pair in such a bucket that is still unconnected.
        """
        scratch = ScratchFolder(docs.sparkSession, "jaccard")
        corpus = self._sketched(docs, doc_id, text, scratch)
        edges = self._summaries(self._pruned(corpus.buckets.spanning_tiles()), corpus)
        roots = component_roots(edges.drop("links"), scratch)
        if not corpus.buckets.are_all_small():
            pending_tiles = self._pruned(corpus.buckets.undecided_tiles(roots))
            if not pending_tiles.isEmpty():
                # Materialize the ids so that, if there are few, the other texts are not shuffled.
                candidate_ids = scratch.table(
                    pending_tiles.select(explode("ids").alias("id")).distinct()
                )
                candidate_docs = corpus.docs.join(candidate_ids, "id", "left_semi")
                edges = self._summaries(
                    pending_tiles, corpus._replace(docs=candidate_docs)
                )
                roots = component_roots(roots.union(edges.drop("links")), scratch)
        roots = roots.withColumnRenamed("node", "representative")
        classes = corpus.members.join(roots, "representative", "left").selectExpr(
            "id AS doc_id", "coalesce(root, representative) AS class_id"
        )
        classes = materialize_to_parquet(classes)
        scratch.release()
        return classes

    def links(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> tuple[DataFrame, DataFrame]:
        """Return similar pairs of representatives and the document-to-representative mapping.

        The schemas are `(left_id, right_id, similarity)` with `left_id < right_id`, and
        `(doc_id, representative)`. Prefer `classes` when thousands of texts may be similar.
        """
        corpus = self._sketched(
            docs, doc_id, text, ScratchFolder(docs.sparkSession, "jaccard")
        )
        tiles = self._with_shingles(self._pruned(corpus.buckets.all_tiles()), corpus)
        pairs = tiles.mapInArrow(
            self._spell_out, "left_id long, right_id long, similarity double"
        )
        return pairs, corpus.members.selectExpr("id AS doc_id", "representative")

    def deduplicate(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep the lowest-id document of each connected component, preserving all columns.

        If several rows share that id, keep the one that sorts first. Rows with a null id are kept.
        """
        classes = self.components(docs, doc_id, text)
        rows = docs.select(
            named(doc_id).cast("long").alias("doc_id"), struct("*").alias("row")
        )
        duplicate_ids = (
            rows.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .count()
            .filter("count > 1")
        )
        duplicate_ids = classes.filter("doc_id = class_id").join(
            duplicate_ids, "doc_id", "left_semi"
        )
        duplicate_ids = materialize_to_parquet(duplicate_ids)
        excluded_ids = materialize_to_parquet(
            classes.filter("doc_id != class_id").union(duplicate_ids)[["doc_id"]]
        )
        deduplicated = rows.join(excluded_ids, "doc_id", "left_anti")
        if not duplicate_ids.isEmpty():
            min_rows = (
                rows.join(duplicate_ids, "doc_id", "left_semi")
                .groupBy("doc_id")
                .agg(F.min("row"))
            )
            deduplicated = deduplicated.union(min_rows)
        return deduplicated.select("row.*")

    @cached_property
    def _minhash(self) -> MinHash:
        return MinHash(self.threshold, self.tolerance, self.band_values, self.seed)

    def _sketched(
        self, docs: DataFrame, doc_id: str, text: str, scratch: ScratchFolder
    ) -> _Corpus:
        docs = docs.select(
            named(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
        )
        docs = docs.filter("id IS NOT NULL")
        sketch = map_chunks(self._sketch, col("text"), _SKETCH_SCHEMA).alias("sketch")
        sketches = (
            docs.select("id", sketch).groupBy("id").agg(F.min("sketch").alias("sketch"))
        )
        sketches = scratch.table(sketches.select("id", "sketch.*"))
        representatives = scratch.table(
            sketches.filter("size > 0")
            .groupBy("fingerprint", "size", "signature")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        groups = representatives.selectExpr(
            "fingerprint", "id AS representative", "copies"
        )
        members = sketches.select("id", "fingerprint").join(
            groups, "fingerprint", "left"
        )
        members = members.selectExpr(
            "id",
            "coalesce(representative, id) AS representative",
            "coalesce(copies, 1) AS copies",
        )
        return _Corpus(
            docs, members, representatives, self._buckets(representatives, scratch)
        )

    def _buckets(self, representatives: DataFrame, scratch: ScratchFolder) -> Buckets:
        band_bytes = 2 * self.band_values
        bucket_key = expr(
            f"substr(signature, band * {band_bytes} + 1, {band_bytes}) AS key"
        )
        load = greatest(
            lit(1 / self.block_documents), col("size") / self.block_shingles
        )
        banded = representatives.withColumn("band", explode_range(self._minhash.bands))
        assignments = banded.select(
            "id", "band", bucket_key, least(load, lit(1)).alias("load")
        )
        return Buckets.of(
            assignments, representatives.select("id", "signature"), scratch
        )

    def _pruned(self, tiles: DataFrame) -> DataFrame:
        schema = "tile string, ids array<long>, pairs binary"
        return checkpoint(tiles.mapInArrow(self._prune, schema))

    def _summaries(self, pruned_tiles: DataFrame, corpus: _Corpus) -> DataFrame:
        return self._with_shingles(pruned_tiles, corpus).mapInArrow(
            self._summarize, _SUMMARY_SCHEMA
        )

    def _with_shingles(self, pruned_tiles: DataFrame, corpus: _Corpus) -> DataFrame:
        """Return each tile's `pairs` bitmap and `members` (id, copies, shingles) sorted by id."""
        docs = corpus.docs
        representatives = corpus.representatives
        tile_members = pruned_tiles.select("tile", explode("ids").alias("id"))
        candidates = representatives.join(
            tile_members.select("id").distinct(), "id", "left_semi"
        )
        shingled = docs.join(
            candidates.selectExpr("id", "copies", "fingerprint AS expected"), "id"
        )
        shingle_col = map_chunks(
            self._shingle, col("text"), "fingerprint binary, shingles binary"
        )
        shingled = with_fields(shingled, shingle_col).filter("fingerprint = expected")
        shingled = shingled.select("id", "copies", "shingles").dropDuplicates(["id"])
        member = struct("id", "copies", "shingles").alias("member")
        # Tile sizes vary by orders of magnitude. Range partitioning balances them; hashing does not.
        return (
            tile_members.join(shingled, "id")
            .select("tile", member)
            .unionByName(pruned_tiles.select("tile", "pairs"), allowMissingColumns=True)
            .repartitionByRange(get_work_partition_count(docs.sparkSession), "tile")
            .groupBy("tile")
            .agg(
                sort_array(collect_list("member")).alias("members"),
                F.max("pairs").alias("pairs"),
            )
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
            size=[len(shingles) for shingles in sets],
            signature=[row.tobytes() for row in self._minhash.signatures(sets)],
        )

    def _shingle(self, texts: pa.Array) -> pa.StructArray:
        sets = [
            shingles.tobytes() for shingles in shingle_sets(texts, self.shingle_words)
        ]
        return to_struct_array(
            fingerprint=list(map(xxhash.xxh3_128_digest, sets)), shingles=sets
        )

    def _prune(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate `ids` and pair bitmap of each tile with pairs left after pruning."""
        for batch in batches:
            *numeric_columns, signatures = batch["members"].flatten().flatten()
            ids, blocks, components = (column.to_numpy() for column in numeric_columns)
            signatures = (
                flatten_bytes(signatures)[0]
                .view(np.uint16)
                .reshape(-1, self._minhash.length)
            )
            tile_metadata = (
                batch.select(["tile", "band", "is_across"]).to_pydict().values()
            )
            sizes = batch["members"].value_lengths().to_pylist()
            pruned_tiles, end = [], 0
            for tile, band, is_cross_block, size in zip(*tile_metadata, sizes):
                rows = slice(end, end := end + size)
                pair_mask = (ids[rows, None] < ids[rows]) & (
                    components[rows, None] != components[rows]
                )
                # Pairs within a block are handled by the tile that pairs the block with itself.
                if is_cross_block:
                    pair_mask &= blocks[rows, None] != blocks[rows]
                pairs = self._minhash.promising_pairs(signatures[rows], band, pair_mask)
                if pairs.any():
                    has_pair = pairs.any(axis=0) | pairs.any(axis=1)
                    bitmap = np.packbits(pairs[has_pair][:, has_pair]).tobytes()
                    pruned_tiles.append(
                        {"tile": tile, "ids": ids[rows][has_pair], "pairs": bitmap}
                    )
            if pruned_tiles:
                yield pa.RecordBatch.from_pylist(pruned_tiles)

    def _verify(self, batch: pa.RecordBatch) -> Iterator[_TileEdges]:
        for members, bitmap in zip(batch["members"], batch["pairs"].to_pylist()):
            ids, copies, shingles = members.values.flatten()
            sets = [np.frombuffer(packed, np.uint64) for packed in shingles.to_pylist()]
            pair_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8))
            )
            left, right = np.divmod(pair_indices, len(ids))
            similarities = exact_similarities(sets, left, right)
            is_match = similarities >= self.threshold
            verified = left[is_match], right[is_match], similarities[is_match]
            yield _TileEdges(ids.to_numpy(), copies.to_numpy(), *verified)

    def _spell_out(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, left, right, similarities in self._verify(batch):
                names = ["left_id", "right_id", "similarity"]
                yield pa.record_batch(
                    [ids[left], ids[right], similarities], names=names
                )

    def _summarize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked representative's link count and lowest connected id, per tile."""
        for batch in filter(len, batches):
            summaries = []
            for ids, copies, left, right, _ in self._verify(batch):
                link_counts = np.zeros(len(ids), np.int64)
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = ids[local_roots(len(ids), left, right)]
                summaries.append(
                    np.array([ids, roots, link_counts])[:, link_counts > 0]
                )
            yield pa.record_batch(
                list(np.hstack(summaries)), names=["node", "root", "links"]
            )
