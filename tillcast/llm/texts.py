"""Shared utilities for text operators: size-bounded chunking and flat word and character arrays."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)

from tillcast.functions.columns import quoted
from tillcast.operators.arrays import mix64

# Intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 1 << 20
# An odd multiplier with well-mixed bits: the fractional part of the golden ratio, scaled by 2**64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text_col: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(quoted(text_col)), lit(""))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and expand its fields into columns, replacing any of the same name."""
    fields = inline(array(struct))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, passthrough_cols), fields)


def chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_size` bytes or elements, never splitting a string or list."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(starts // chunk_size, prepend=-1))
    return (values[start:end] for start, end in pairwise([*chunk_starts, len(values)]))


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `column` in an Arrow UDF, giving one `return_type` value per row."""

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(batch, chunk_size)])

    return apply(column)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def shared(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object along with its code. Each worker reuses its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment of `values` with `ufunc` (sum by default). Empty segments yield 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key and the inverse indices, unsorted."""
    encoded = pa.array(keys).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    indices = np.empty(len(encoded.dictionary), np.intp)
    indices[inverse] = np.arange(len(keys))
    return indices, inverse


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash along the last axis of an unsigned integer array."""
    hashes = np.ones(rows.shape[:-1], np.uint64)
    for column in np.moveaxis(rows, -1, 0):
        hashes *= _GOLDEN_RATIO_64
        hashes += column
    return hashes


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of `strings`, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute each string's 64-bit tabulation hash, summing a random value per (position, byte)."""
    data, offsets = flatten_bytes(strings)
    positions = np.arange(1, len(data) + 1) - offsets[:-1].repeat(np.diff(offsets))
    return mix64(
        reduce_segments(
            mix64((positions << 8 | data).view(np.uint64) * _GOLDEN_RATIO_64), offsets
        )
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of `texts` and the offset of each text."""
    utf32_bytes = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_code_points(
    points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over all characters, calling it once per distinct code point."""
    counts = np.bincount(points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [func(chr(point)) for point in np.flatnonzero(counts)]
    return lookup.take(points)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded word or line tokens: `ids` into `vocabulary`, with per-text `offsets`."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words on ASCII whitespace."""
        return cls._not_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on line feeds, dropping blank lines."""
        return cls._not_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def _not_blank(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        encoded = token_lists.flatten().dictionary_encode()
        is_non_blank = (
            pc.binary_length(pc.ascii_ltrim_whitespace(encoded.dictionary)).to_numpy()
            > 0
        )
        ids = encoded.indices.to_numpy().astype(np.intp)
        mask = is_non_blank[ids]
        return cls(
            ids[mask],
            encoded.dictionary,
            lengths_to_offsets(mask)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def lengths(self) -> np.ndarray:
        """Return the length of each token in characters."""
        return pc.utf8_length(self.vocabulary).to_numpy().astype(np.int64)[self.ids]

    def keys(self) -> np.ndarray:
        """Return an integer key for each token that identifies its (text, token id) pair."""
        return offsets_to_segment_ids(self.offsets) * len(self.vocabulary) + self.ids

    def repeats(self) -> np.ndarray:
        """Count the duplicate tokens in each text, excluding first occurrences."""
        text_ids = offsets_to_segment_ids(self.offsets)[distinct(self.keys())[0]]
        return self.counts - np.bincount(text_ids, minlength=len(self.counts))


class MemoCache:
    """Caches the binary results of an expensive string function, using at most `max_bytes`."""

    def __init__(self, max_bytes: int = 96 << 20):
        self._keys = []
        self._results = []
        self._most_bytes = max_bytes

    def results(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return one result per key, calling `compute` on cache misses. `keys` must be distinct."""
        key_indices = pc.index_in(pa.chunked_array(self._keys, keys.type), keys)
        cached = pa.chunked_array(self._results, pa.binary()).filter(
            key_indices.is_valid()
        )
        hit_indices = key_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(keys)), hit_indices)
        computed = compute(missing_keys := keys.take(miss_indices))
        if len(computed):
            self._remember(missing_keys, computed)
        order = np.empty(len(keys), np.intp)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(keys))
        return pa.concat_arrays([*cached.chunks, computed]).take(order)

    def _remember(self, keys: pa.Array, results: pa.Array) -> None:
        self._keys.append(keys)
        self._results.append(results)
        # Frequent keys tend to appear early, so evict the newer half of the cache.
        while (
            sum(chunk.nbytes for chunk in self._keys + self._results) > self._most_bytes
        ):
            midpoint = len(self._keys) // 2
            del self._keys[midpoint:], self._results[midpoint:]
