"""Interpolated Kneser-Ney character models, estimated in Spark and scored by sorted hash lookup.

For context c and lower-order context c', P(x | c) = own(c x) + backoff(c) * P(x | c'), where `own`
is the discounted probability. The recursion ends at a uniform distribution (Chen and Goodman, "An
empirical study of smoothing techniques", 1998). The highest order uses raw counts, and lower orders
use continuation counts (the number of distinct preceding characters).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    left,
    lit,
    right,
    sequence,
    when,
)

from tillcast.llm.texts import (
    chunks,
    code_points,
    distinct,
    hash_rows,
    lengths_to_offsets,
    reduce_segments,
    map_code_points,
)

_SPACE = ord(" ")
_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)


def _normalize_char(character: str) -> int:
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter_or_mark else _SPACE


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams: `distinct` code point rows, and `ids` split by text `offsets`."""

    distinct: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NGrams:
        """Extract one lowercase n-gram per letter and word end, collapsing separators to a space.

        Each text is left-padded with spaces. A text without letters has no n-grams.
        """
        padded = pc.binary_join_element_wise(" " * order, texts, " ", "")
        chars, offsets = code_points(padded)
        has_letter = reduce_segments(
            map_code_points(chars, str.isalpha, bool), offsets, np.maximum
        )
        chars = map_code_points(chars, _normalize_char, np.uint32)
        in_word = (chars != _SPACE) & has_letter.repeat(np.diff(offsets))
        is_predicted = in_word | np.roll(in_word, 1)
        keep_mask = is_predicted.copy()
        keep_mask[offsets[:-1, None] + np.arange(order)] = True

        windows = sliding_window_view(chars[keep_mask], order)
        starts = np.flatnonzero(is_predicted[keep_mask][order - 1 :])
        unique_indices, ids = distinct(hash_rows(windows)[starts])
        return cls(
            windows[starts[unique_indices]],
            ids,
            lengths_to_offsets(reduce_segments(is_predicted, offsets)),
        )


def count_ngrams(docs: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Count the occurrences `n` of each `gram` in the `text` column, grouped by `keys`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([("text", "list")])
            )
            for group_idx, texts in enumerate(groups["text_list"]):
                for ngrams in (
                    NGrams.of(chunk, order) for chunk in chunks(texts.values)
                ):
                    ngram_strings = pa.array(
                        ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                    )
                    columns = {
                        key: pa.repeat(groups[key][group_idx], len(ngram_strings))
                        for key in keys
                    }
                    yield pa.record_batch(
                        columns | {"gram": ngram_strings, "n": np.bincount(ngrams.ids)}
                    )

    schema = docs.select(
        *keys, lit("").alias("gram"), lit(0).cast("long").alias("n")
    ).schema
    partial_counts = docs.select(*keys, "text").mapInArrow(count_partition, schema)
    return partial_counts.groupBy(*keys, "gram").agg(F.sum("n").alias("n"))


def count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Roll up highest-order `(lang, gram, n)` rows to each `length`, adding Kneser-Ney `count`."""
    length = col("length")
    continuation_count = count_distinct(right("longest", length + 1))
    return (
        counts.select("lang", "n", col("gram").alias("longest"))
        .withColumn("length", explode(sequence(lit(1), lit(order))))
        .groupBy("lang", "length", right("longest", length).alias("gram"))
        .agg(F.sum("n").alias("n"), continuation_count.alias("count"))
        .withColumn("count", when(length == order, col("n")).otherwise(col("count")))
    )


def estimate(ngrams: DataFrame, min_share: float) -> DataFrame:
    """Estimate the discounted probability `own` per `lang` and `gram` from `count_all_orders`.

    N-grams with a relative frequency below `min_share` in their language are pruned, which limits a
    model to `order / min_share` rows regardless of corpus size. Pruned n-grams still contribute to
    every statistic, and their probability mass goes to the next lower order via the backoff weight.
    """
    # Ney's discount estimate, smoothed to stay between 0 and 1 when there are no rare n-grams.
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    order_stats = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("n").alias("characters")
    )
    # Each window partition has at most one row per character of the alphabet.
    context_window = Window.partitionBy("lang", left("gram", col("length") - 1))
    discounted_prob = (col("count") - col("discount")) / col("in_context")
    return (
        ngrams.withColumn("in_context", F.sum("count").over(context_window))
        .join(order_stats, ["lang", "length"])
        .filter(col("n") >= col("characters") * min_share)
        .select("lang", "gram", discounted_prob.alias("own"))
    )


class _HashTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, rows: np.ndarray, values: np.ndarray) -> _HashTable:
        """Sum `values` per distinct row. A trailing sentinel keeps binary searches in bounds."""
        hashes, inverse = np.unique(hash_rows(rows), return_inverse=True)
        sums = np.bincount(inverse, values, len(hashes) + 1)
        return cls(np.append(hashes, np.uint64(2**64 - 1)), sums)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the value of each hash, returning 0 if it is missing."""
        indices = self.hashes.searchsorted(hashes)
        return self.values[indices] * (self.hashes[indices] == hashes)


class CharacterModels:
    """N-gram and context lookup tables, stored as sorted hash arrays per language and order."""

    def __init__(self, estimates: pa.Table, order: int):
        self.order = order
        self.languages = sorted(estimates["lang"].unique().to_pylist())
        self._tables = {}
        for lang_idx, language in enumerate(self.languages):
            lang_rows = estimates.filter(pc.equal(estimates["lang"], language)).sort_by(
                "gram"
            )
            for length in range(1, order + 1):
                order_rows = lang_rows.filter(
                    pc.equal(pc.utf8_length(lang_rows["gram"]), length)
                )
                ngrams = code_points(order_rows["gram"].combine_chunks())[0].reshape(
                    -1, length
                )
                probs = order_rows["own"].to_numpy()
                tables = _HashTable.of_sums(ngrams, probs), _HashTable.of_sums(
                    ngrams[:, :-1], probs
                )
                self._tables[lang_idx, length] = tables

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | context) as a `[language, n-gram]` array."""
        result = np.full((len(self.languages), len(ngrams)), _UNIFORM_PROBABILITY)
        for length in range(1, self.order + 1):
            ngram_hashes, ngram_ids = np.unique(
                hash_rows(ngrams[:, -length:]), return_inverse=True
            )
            context_hashes, context_ids = np.unique(
                hash_rows(ngrams[:, -length:-1]), return_inverse=True
            )
            for lang_idx, probs in enumerate(result):
                ngram_probs, context_mass = self._tables[lang_idx, length]
                probs[:] = (
                    ngram_probs.get(ngram_hashes)[ngram_ids]
                    + (1 - context_mass.get(context_hashes))[context_ids] * probs
                )
        return result

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return `[text, language]` bits per predicted character, and each text's n-gram count."""
        ngrams = NGrams.of(texts, self.order)
        neg_log_probs = -np.log2(self.probabilities(ngrams.distinct))
        bits = [
            reduce_segments(row.take(ngrams.ids), ngrams.offsets)
            for row in neg_log_probs
        ]
        lengths = np.diff(ngrams.offsets)
        return (
            np.reshape(bits, (-1, len(texts))).T / np.maximum(lengths, 1)[:, None],
            lengths,
        )
