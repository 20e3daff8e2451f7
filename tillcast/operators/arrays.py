"""NumPy helpers for Spark tasks: batch transforms and aggregation with a map-side combine.

Aggregate UDFs do not support partial aggregation, so it is implemented here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from io import BytesIO
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillcast.functions.columns import as_vector

Key = tuple[int, ...]
Summaries = Iterable[tuple[Key, np.ndarray]]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Buffer size above which a task flushes its partial aggregates.
COMBINE_BYTES = 64 << 20
_ROWS_PER_BATCH = 64
_SIZE_BYTES = 4
# Multipliers from the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, mapping nulls to NaN.

    A single array column transfers to Python twice as fast as one column per element.
    """
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def require_no_missing(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError(
            "Cannot fit on null or infinite values; keep complete rows only"
        )
    return values


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash uint64 keys with the SplitMix64 finalizer, a bijection with full avalanche."""
    keys = premix64(keys) * _MIX_MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MIX_MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def premix64(keys: np.ndarray) -> np.ndarray:
    """Apply the first step of `mix64`, which distributes over XOR."""
    return keys ^ (keys >> 30)


def mix64_top_bits(premixed: np.ndarray, n_bits: int) -> np.ndarray:
    """Finish `mix64` in place on `premix64` output, keeping the top `n_bits` (at most 31)."""
    premixed *= _MIX_MULTIPLIERS[0]
    premixed ^= premixed >> 27
    premixed *= _MIX_MULTIPLIERS[1]
    premixed >>= 64 - n_bits
    return premixed.view(np.int64)


def distinct_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and each input row's index into them."""
    data = pa.py_buffer(np.ascontiguousarray(values))
    binary_rows = pa.Array.from_buffers(
        pa.binary(values[0].nbytes), len(values), [None, data]
    )
    encoded = binary_rows.dictionary_encode()
    shape = (len(encoded.dictionary), values.shape[1])
    distinct = np.ndarray(shape, values.dtype, encoded.dictionary.buffers()[1])
    return distinct, encoded.indices.to_numpy()


def split_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[Key, np.ndarray]]:
    """Group the rows of `values` by the corresponding row of the `keys` matrix."""
    distinct_keys, group_ids = distinct_rows(keys)
    groups = np.split(
        values[group_ids.argsort(kind="stable")], np.bincount(group_ids).cumsum()[:-1]
    )
    return zip(map(tuple, distinct_keys.tolist()), groups)


def sort_into_segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices, distinct values and segment start offsets of integer `keys`."""
    # NumPy sorts 16-bit keys in linear time.
    fits_uint16 = 0 <= keys.min() and keys.max() < 2**16
    order = (keys.astype(np.uint16) if fits_uint16 else keys).argsort(kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order])))
    return order, keys[order[starts]], starts


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, which finds redundancy that Spark's codec misses."""
    size_prefix = values.nbytes.to_bytes(_SIZE_BYTES)
    return size_prefix + pa.compress(values.tobytes(), "zstd", asbytes=True)


def decompress_buffer(packed: bytes) -> pa.Buffer:
    return pa.decompress(
        packed[_SIZE_BYTES:], int.from_bytes(packed[:_SIZE_BYTES]), "zstd"
    )


def pack_matrices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack each Arrow batch into one row containing a compressed `matrix` and its statistics.

    The statistics are `n_rows` and each column's min (`low`), max (`high`) and sum (`total`).
    Checkpointing the result lets training read the data repeatedly without converting it again.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = require_no_missing(to_matrix(batch["vector"]))
            bounds = {"low": values.min(axis=0), "high": values.max(axis=0)}
            packed = {"matrix": compress_array(values), "n_rows": len(values), **bounds}
            yield pa.RecordBatch.from_pylist([packed | {"total": values.sum(axis=0)}])

    schema = "matrix binary, n_rows long, low array<double>, high array<double>, total array<double>"
    return df.select(as_vector(columns)).mapInArrow(pack_batches, schema)


def unpack_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed, n_rows in zip(batch["matrix"], batch["n_rows"].to_pylist()):
            yield np.frombuffer(decompress_buffer(packed.as_py())).reshape(n_rows, -1)


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays to one binary value, which Spark transfers far faster than array columns."""
    with BytesIO() as stream:
        for values in arrays:
            np.save(stream, values)
        return stream.getvalue()


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    arrays, stream = [], BytesIO(packed)
    while stream.tell() < len(packed):
        arrays.append(np.load(stream)[()])
    return arrays


def map_matrix(func: Callable[[np.ndarray], np.ndarray], vector: Column) -> Column:
    """Apply `func` to each batch's matrix of vectors to get one double per row (NaN means null)."""

    @arrow_udf("double")
    def apply(vectors: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(vectors)), pa.float64(), from_pandas=True)

    return apply(vector)


def _combine_by_key(summaries: Summaries, merge: Merge) -> Summaries:
    """Merge partial aggregates by key, flushing whenever the buffer exceeds `COMBINE_BYTES`."""
    buffer, buffered_bytes = {}, 0
    for key, values in summaries:
        if key in buffer:
            buffer[key] = merge(buffer[key], values.ravel())
            continue
        buffer[key] = values.ravel()
        buffered_bytes += values.nbytes
        if buffered_bytes > COMBINE_BYTES:
            yield from buffer.items()
            buffer, buffered_bytes = {}, 0
    yield from buffer.items()


def _as_batches(pairs: Iterable[tuple[Key, object]]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(pairs, _ROWS_PER_BATCH):
        keys, values = zip(*chunk)
        yield pa.record_batch(
            {"key": pa.array(keys, pa.list_(pa.int64())), "values": values}
        )


def aggregate_arrays(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summaries],
    merge: Merge = np.add,
    finish: Callable[[Key, np.ndarray], np.ndarray] = lambda key, values: values,
) -> DataFrame:
    """Aggregate `df` to `(key array<long>, values array<double>)`, one row per key.

    `summarize` converts a batch to keyed arrays of doubles. `merge` combines two flat arrays with
    the same key, both map-side and after the shuffle, and must be associative. `finish` converts a
    key's merged array to its result. No task has to hold all of a key's rows in memory.
    """

    def partial_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            summary for batch in batches if len(batch) for summary in summarize(batch)
        )
        return _as_batches(
            (key, values.tobytes()) for key, values in _combine_by_key(summaries, merge)
        )

    def final_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            (tuple(key), np.frombuffer(values.as_buffer()))
            for batch in batches
            for key, values in zip(batch["key"].to_pylist(), batch["values"])
        )
        return _as_batches(
            (key, finish(key, reduce(merge, map(itemgetter(1), group))).ravel())
            for key, group in groupby(partials, itemgetter(0))
        )

    return (
        df.mapInArrow(partial_aggregate, "key array<long>, values binary")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(final_aggregate, "key array<long>, values array<double>")
    )


def collect_arrays(aggregated_df: DataFrame) -> dict[Key, np.ndarray]:
    """Collect `aggregate_arrays` output, sorted by key. The number of keys must be bounded."""
    table = aggregated_df.toArrow()
    keys = map(tuple, table["key"].to_pylist())
    arrays = (values.values.to_numpy() for values in table["values"])
    return dict(sorted(zip(keys, arrays), key=itemgetter(0)))
