"""Byte-level BPE encoding and decoding from a rank table, with a two-tier lookup.

A regex splits each text into pre-tokens. Most are already in the vocabulary, and a minimal perfect
hash looks those up for a whole chunk at once. The rest are merged from their bytes, lowest rank
first, using a heap over a linked list, which takes O(n log n) time in the pre-token length.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from tillcast.llm.perfect_hash import NOT_FOUND, PerfectHash
from tillcast.llm.texts import (
    MemoCache,
    to_binary_array,
    flatten_bytes,
    map_chunks,
    lengths_to_offsets,
    shared,
    to_struct_array,
    sanitize_text,
    with_fields,
)

# Standard byte-level pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger chunks have a lower proportion of distinct pre-tokens to look up.
_LOOKUP_BYTES = 8 << 20
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token IDs."""
    size, get_rank = len(pretoken), ranks.get
    # Each symbol is indexed by its start offset and links to its end and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := get_rank(pretoken[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], start, end))
        if end < size:
            prev_starts[end] = start
            if (rank := get_rank(pretoken[start : ends[end]])) is not None:
                heappush(heap, (rank, start, end, ends[end]))
    return [ranks[pretoken[start:end]] for start, end in enumerate(ends) if end]


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class Vocabulary:
    """The lookup tables that a task needs to encode and decode chunks of texts."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._merged = MemoCache()
        self._whole = PerfectHash(pa.array(ranks, pa.binary()))
        self._slot_ids = np.array(
            [ranks[key] for key in self._whole.keys.to_pylist()], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        matches = (
            self._pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pretoken_arrays = [
            pa.array(text_matches, pa.binary()) for text_matches in matches
        ]
        pretokens = pa.concat_arrays(pretoken_arrays).dictionary_encode()
        data, offsets = flatten_bytes(
            self._packed_ids(pretokens.dictionary).take(pretokens.indices)
        )
        text_offsets = offsets[lengths_to_offsets(list(map(len, pretoken_arrays)))] // 4
        return pa.ListArray.from_arrays(text_offsets, data.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        token_lists = pa.ListArray.from_arrays(
            _list_offsets(ids), tokens, mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def _packed_ids(self, pretokens: pa.Array) -> pa.Array:
        """Return each distinct pre-token's 32-bit token IDs, packed as bytes."""
        slots = self._whole.slots(pretokens)
        needs_merge = pa.array(slots == NOT_FOUND)
        merged_ids = self._merged.results(pretokens.filter(needs_merge), self._merge)
        lookup_ids = to_binary_array(self._slot_ids[slots], np.arange(len(slots) + 1))
        return pc.replace_with_mask(lookup_ids, needs_merge, merged_ids)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        merged_ids = (
            merge_bytes(pretoken, self._ranks) for pretoken in pretokens.to_pylist()
        )
        return pa.array([array("i", ids).tobytes() for ids in merged_ids], pa.binary())


class ByteBpe:
    """A byte-level BPE tokenizer whose vocabulary is broadcast to the executors once.

    The broadcast size depends on the rank table, not on the corpus. `pattern` must have no
    capturing groups; its character classes follow the Unicode version of the `regex` package.
    There are no special tokens: strings that look like them are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._vocabulary = shared(spark, Vocabulary(ranks, pattern))

    def encode(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `token_ids` and `n_tokens` columns, without a shuffle.

        Null or empty text yields no IDs. Texts are never truncated, merges of equal rank apply
        left to right, duplicate rows get identical IDs, and empty input gives empty output.
        Existing columns are preserved unless they share a name with an added column.
        """
        return self._add(docs_df, text_col, _encode_chunk, _ENCODED_SCHEMA)

    def round_trip(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode as `encode` does, adding columns for verifying the token IDs in the same pass.

        `decoded` holds the decoded bytes, and `packed_ids` the IDs as little-endian 32-bit integers.
        """
        schema = f"{_ENCODED_SCHEMA}, packed_ids binary, decoded binary"
        return self._add(docs_df, text_col, _round_trip_chunk, schema)

    def decode(self, ids: Column) -> Column:
        """Decode an ID array to bytes, or null if the array is null or any ID is null or unknown.

        The result is binary because a token sequence may end partway through a character.
        """
        vocabulary = self._vocabulary
        return map_chunks(
            lambda id_lists: vocabulary.value.decode(id_lists), ids, "binary"
        )

    def _add(
        self, docs_df: DataFrame, text_col: str, compute_fields: Callable, schema: str
    ) -> DataFrame:
        vocabulary = self._vocabulary

        def process_chunk(texts: pa.Array) -> pa.StructArray:
            return to_struct_array(**compute_fields(vocabulary.value, texts))

        return with_fields(
            docs_df,
            map_chunks(process_chunk, sanitize_text(text_col), schema, _LOOKUP_BYTES),
        )


def _encode_chunk(vocabulary: Vocabulary, texts: pa.Array) -> dict[str, pa.Array]:
    ids = vocabulary.encode(texts)
    return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}


def _round_trip_chunk(vocabulary: Vocabulary, texts: pa.Array) -> dict[str, pa.Array]:
    encoded = _encode_chunk(vocabulary, texts)
    ids = encoded["token_ids"]
    packed_ids = to_binary_array(
        ids.flatten().to_numpy().astype("<u4"), _list_offsets(ids)
    )
    return encoded | {"packed_ids": packed_ids, "decoded": vocabulary.decode(ids)}
