"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs within a tile.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search", 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.texts import (
    TokenizedTexts,
    hash_rows,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from tillcast.operators.arrays import mix64

_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct lowercase `width`-word shingles.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.words(pc.utf8_lower(texts))
    # Zero-pad after each text so that windows do not cross text boundaries.
    padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
    positions = np.arange(len(words.ids)) + width * offsets_to_segment_ids(
        words.offsets
    )
    padded[positions] = hash_strings(words.vocabulary)[words.ids]
    hashes = mix64(hash_rows(sliding_window_view(padded, width)))
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(np.sort(hashes[start:end]))
        for start, end in zip(starts, ends)
    ]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def posterior_tail_probabilities(threshold: float, n_compared: int) -> list[float]:
    """Return P(similarity >= threshold) for 0 to `n_compared` matches, under a uniform prior.

    The tail probability of the Beta posterior equals a binomial CDF.
    """
    n = n_compared + 1

    def binomial_pmf(k: int) -> float:
        log_coefficient = lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
        return exp(log_coefficient + k * log(threshold) + (n - k) * log1p(-threshold))

    return list(accumulate(map(binomial_pmf, range(n))))


class MinHash:
    """MinHash LSH with enough bands for a false negative rate <= `tolerance` at `threshold`."""

    def __init__(self, threshold: float, tolerance: float, band_values: int, seed: int):
        self.bands = ceil(log(tolerance) / log1p(-(threshold**band_values)))
        self.length = self.bands * band_values
        self._factors = (
            np.random.default_rng(seed).integers(0, 2**32, self.length, np.uint32) | 1
        )
        # Each step holds a signature slice and the minimum cumulative matches to avoid pruning.
        self._steps = [
            (
                slice(start, end),
                np.searchsorted(
                    posterior_tail_probabilities(threshold, end), tolerance
                ),
            )
            for start, end in pairwise(
                [*range(0, self.length, _VALUES_PER_STEP), self.length]
            )
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of 16-bit MinHash values per set. Collisions can only add candidates."""
        offsets = lengths_to_offsets(list(map(len, sets)))
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = np.concatenate(sets).astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((self.length, len(sets)), np.uint64)
        permuted = np.empty_like(keys)
        for row, factor in zip(min_hashes, self._factors):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(keys, factor, out=permuted), starts
            )
        return np.ascontiguousarray(mix64(min_hashes).T, np.uint16)

    def promising_pairs(
        self, signatures: np.ndarray, band: int, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Filter `pair_mask`, whose pairs match in `band`, to candidates for exact verification.

        Each pair is assigned to its first matching band, so no other tile emits it. Signatures are
        compared incrementally, and a pair is pruned once it is unlikely to reach the threshold.
        """
        pair_mask = pair_mask.copy()
        band_keys = signatures.view(f"S{signatures[0].nbytes // self.bands}")[:, :band]
        key_ids = np.unique(band_keys, return_inverse=True)[1].reshape(band_keys.shape)
        for earlier_band in np.ascontiguousarray(key_ids.T, np.int32):
            pair_mask &= earlier_band[:, None] != earlier_band
            if not pair_mask.any():
                return pair_mask

        result_mask = np.zeros_like(pair_mask)
        candidates = np.argwhere(pair_mask)
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            left, right = candidates[start : start + _PAIRS_PER_BATCH].T
            matches = np.zeros(len(left), np.int64)
            for columns, min_matches in self._steps:
                matches += (
                    signatures[left, columns] == signatures[right, columns]
                ).sum(axis=1)
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
            result_mask[left, right] = True
        return result_mask


def exact_similarities(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of sets using incidence matrix products."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = shingles.argsort(kind="stable")
    is_first = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = offsets_to_segment_ids(lengths_to_offsets(sizes))[order[is_shared]]
    columns = is_first[is_shared].cumsum() - 1

    intersection_sizes = np.zeros(len(left), np.int64)
    batch_starts = np.flatnonzero(np.diff(columns // _SHINGLES_PER_BATCH, prepend=-1))
    for start, end in pairwise([*batch_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
