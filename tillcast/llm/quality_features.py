"""Document-level features that separate prose from junk in any language with word delimiters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.texts import (
    TokenizedTexts,
    code_points,
    distinct,
    offsets_to_segment_ids,
    reduce_segments,
    map_code_points,
)

_PROSE_PUNCTUATION = ".,;:'\"()-?’“”«»"
_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
_SHORT_WORD, _LONG_WORD = 3, 15


class Features(NamedTuple):
    """One array per feature, with one value per text. Ratios with a zero denominator are 0."""

    log_words: np.ndarray
    mean_word_length: np.ndarray
    short_word_share: np.ndarray
    long_word_share: np.ndarray
    repeated_word_share: np.ndarray
    commonest_word_share: np.ndarray
    stutter_share: np.ndarray
    repeated_pair_share: np.ndarray
    words_per_line: np.ndarray
    repeated_line_share: np.ndarray
    sentence_line_share: np.ndarray
    letter_share: np.ndarray
    capital_share: np.ndarray
    digit_share: np.ndarray
    punctuation_share: np.ndarray
    symbol_share: np.ndarray


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per Features field."""
    words = TokenizedTexts.words(texts)
    lines = TokenizedTexts.lines(texts)
    lengths = words.lengths()
    text_indices = offsets_to_segment_ids(words.offsets)
    unique_word_indices, word_ids = distinct(words.keys())
    # Use -1 as a sentinel predecessor for the first word of each text.
    prev_word_ids = np.where(
        np.diff(text_indices, prepend=-1), -1, np.roll(word_ids, 1)
    )
    unique_bigram_indices, _ = distinct(
        prev_word_ids * len(unique_word_indices) + word_ids
    )
    ends_sentence = pc.match_substring_regex(lines.vocabulary, r"""[.?"”»。]\s*$""")

    codepoints, offsets = code_points(texts)
    classes = map_code_points(codepoints, _character_class, np.uint8)
    counts = [reduce_segments(classes == class_id, offsets) for class_id in _CLASSES]
    n_letters = counts[_LOWER] + counts[_UPPER]
    n_non_whitespace = np.diff(offsets) - counts[_SPACE]

    def per_word_ratio(values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        return _safe_ratio(
            reduce_segments(values, words.offsets, operation), words.counts
        )

    def duplicate_ratio(unique_indices: np.ndarray) -> np.ndarray:
        n_distinct = np.bincount(text_indices[unique_indices], minlength=len(texts))
        return _safe_ratio(words.counts - n_distinct, words.counts)

    features = Features(
        log_words=np.log1p(words.counts),
        mean_word_length=per_word_ratio(lengths),
        short_word_share=per_word_ratio(lengths <= _SHORT_WORD),
        long_word_share=per_word_ratio(lengths >= _LONG_WORD),
        repeated_word_share=duplicate_ratio(unique_word_indices),
        commonest_word_share=per_word_ratio(
            np.bincount(word_ids)[word_ids], np.maximum
        ),
        stutter_share=per_word_ratio(prev_word_ids == word_ids),
        repeated_pair_share=duplicate_ratio(unique_bigram_indices),
        words_per_line=_safe_ratio(words.counts, lines.counts),
        repeated_line_share=_safe_ratio(lines.repeats(), lines.counts),
        sentence_line_share=_safe_ratio(
            reduce_segments(np.asarray(ends_sentence)[lines.ids], lines.offsets),
            lines.counts,
        ),
        letter_share=_safe_ratio(n_letters, n_non_whitespace),
        capital_share=_safe_ratio(counts[_UPPER], n_letters),
        digit_share=_safe_ratio(counts[_DIGIT], n_non_whitespace),
        punctuation_share=_safe_ratio(counts[_PUNCTUATION], n_non_whitespace),
        symbol_share=_safe_ratio(counts[_SYMBOL], n_non_whitespace),
    )
    return np.column_stack(features)
