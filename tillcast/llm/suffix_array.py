"""Suffix array and longest common prefix (LCP) array construction by prefix doubling.

See Manber and Myers, "Suffix arrays" (1993). As in Larsson and Sadakane, "Faster suffix sorting"
(2007), each pass sorts only the suffixes that are still tied.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each sorted suffix with its predecessor."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    # `ranks[k]` orders the suffixes by their first 2**k symbols. The empty suffix has rank 0.
    ranks, rank = [], np.zeros(size + 1, np.int32)
    while len(tied):
        key_order = keys.argsort()
        order[tied] = starts = order[tied[key_order]]
        is_group_start = np.append(True, np.diff(keys[key_order]) != 0)
        rank[starts] = np.maximum.accumulate(tied * is_group_start) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, starts = tied[is_tied], starts[is_tied]
        keys = rank[starts].astype(np.int64) << 32 | rank[starts + (1 << len(ranks))]
        ranks.append(rank.copy())

    lcp = np.zeros(size, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        is_match = rank[order[1:] + lcp[1:]] == rank[order[:-1] + lcp[1:]]
        lcp[1:] += is_match * (1 << level)
    return order, lcp


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    A repeated substring corresponds to a suffix array interval whose LCP values are all at least its
    length. A suffix's deepest LCP interval includes an adjacent suffix, so only those are checked.
    """
    order, lcp = suffix_array(symbols)
    lengths = np.empty(len(symbols), np.int64)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def repeat_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least `min_length` symbols.

    `repeat_lengths` is the output of `longest_repeats`. Only maximal repeats are needed, because a
    repeat that can be extended to the left is contained in the preceding one.
    """
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    ends = np.zeros(len(repeat_lengths), np.int64)
    ends[starts] = starts + repeat_lengths[starts]
    return np.maximum.accumulate(ends) > np.arange(len(repeat_lengths))
