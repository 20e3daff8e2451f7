"""A minimal perfect hash over byte strings, with vectorized lookups.

Implemented as a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets", 2017). Each key is assigned to the first level where it has no collision, and
its slot is the rank of its bit: the number of set bits that precede it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.texts import hash_strings, lengths_to_offsets
from tillcast.operators.arrays import mix64

NOT_FOUND = -1
_BITS_PER_KEY = 3


def _bit_positions(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(hashes + level) % n_bits).astype(np.intp)


class PerfectHash:
    """Maps n distinct strings to slots 0 to n - 1 and detects strings outside the key set."""

    def __init__(self, keys: pa.Array):
        pending = hashes = hash_strings(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        self._levels = []
        while len(pending):
            n_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, len(self._levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            bits = np.packbits(is_unique, bitorder="little").view("<u8")
            rank_offsets = (
                len(keys) - len(pending) + lengths_to_offsets(np.bitwise_count(bits))
            )
            self._levels.append((bits, rank_offsets))
            pending = pending[~is_unique[positions]]
        self.keys = keys.take(self._probe(hashes).argsort())

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in `keys`, or NOT_FOUND."""
        slots = self._probe(hash_strings(strings))
        stored_keys = self.keys.take(pa.array(slots, mask=slots == NOT_FOUND))
        return np.where(
            pc.equal(stored_keys, strings).fill_null(False), slots, NOT_FOUND
        )

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        slots = np.full(len(hashes), NOT_FOUND)
        pending = np.arange(len(hashes))
        for level, (bits, rank_offsets) in enumerate(self._levels):
            word, bit = np.divmod(
                _bit_positions(hashes[pending], level, 64 * len(bits)), 64
            )
            prefix_bits = bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                rank_offsets[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
