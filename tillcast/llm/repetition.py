"""Quality filters that detect repeated passages in a document using a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.llm.suffix_array import repeat_mask, longest_repeats
from tillcast.llm.texts import (
    TokenizedTexts,
    flatten_bytes,
    map_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    to_struct_array,
    sanitize_text,
    with_fields,
)

# Characters that are typical of markup and spam.
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_fraction double, longest_repeat long, "
    "repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds for filtering documents.

    The base rules reject a text with fewer than `min_words` words, or with more than
    `max_window_percent` percent of its words in duplicate n-grams of size `window_words`. The
    remaining rules limit long repeats. A *passage* is a maximal repeat of at least `passage_words`
    words. Passages may cover at most `max_covered_fraction` of the word characters, and no repeat
    may exceed `max_repeat_words`. All occurrences count, including the first and overlapping ones.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    passage_words: int = 8
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200

    def apply(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add repetition metrics and filter flags to each document, without a shuffle.

        * `n_words`, `word_chars`: word count and total word length, splitting on ASCII whitespace.
        * `n_symbols`: number of characters that are in SYMBOLS.
        * `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
        * `n_repeat_words`: number of words in duplicate n-grams.
        * `base_failed`, `kept`: whether the text fails a base rule, and whether it passes all rules.
        * `covered_fraction`: fraction of word characters covered by passages.
        * `longest_repeat`: length of the longest repeat, in words.
        * `repeat_spans`: union of the passages, as half-open ranges of word indices.

        Null, empty and blank texts get 0 for all metrics and fail the base rules. A value equal to
        its threshold passes. Texts are never truncated, duplicate rows get identical results, and
        empty input yields empty output. Existing columns are preserved unless an added column has
        the same name.
        """
        return with_fields(
            docs, map_chunks(self._judge, sanitize_text(text_col), _RESULT_SCHEMA)
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.words(texts)
        # Keys never collide across texts, so one suffix array covers the whole chunk.
        repeat_lengths = longest_repeats(words.keys())
        word_lengths = words.lengths()
        in_passage = repeat_mask(repeat_lengths, self.passage_words)
        n_repeat_words = reduce_segments(
            repeat_mask(repeat_lengths, self.window_words), words.offsets
        )
        word_chars = reduce_segments(word_lengths, words.offsets)
        coverage = reduce_segments(
            word_lengths * in_passage, words.offsets
        ) / np.maximum(word_chars, 1)
        longest_repeat = reduce_segments(repeat_lengths, words.offsets, np.maximum)

        is_short = words.counts < self.min_words
        base_failed = is_short | (
            100 * n_repeat_words > self.max_window_percent * words.counts
        )
        is_repetitive = (coverage > self.max_covered_fraction) | (
            longest_repeat > self.max_repeat_words
        )
        data, byte_offsets = flatten_bytes(texts)
        return to_struct_array(
            n_words=words.counts,
            word_chars=word_chars,
            n_symbols=reduce_segments(_IS_SYMBOL.take(data), byte_offsets),
            n_dup_lines=TokenizedTexts.lines(texts).repeats(),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~(base_failed | is_repetitive),
            covered_fraction=coverage,
            longest_repeat=longest_repeat,
            repeat_spans=_spans(in_passage, words.offsets),
        )


def _spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each text's half-open spans of consecutive words where `mask` is true."""
    text_ids = offsets_to_segment_ids(offsets)
    is_boundary = np.diff((text_ids + 1) * mask, prepend=0, append=0) != 0
    starts = np.flatnonzero(is_boundary[:-1] & mask)
    ends = np.flatnonzero(is_boundary[1:] & mask) + 1
    text_starts = offsets[text_ids[starts]]
    span_counts = np.bincount(text_ids[starts], minlength=len(offsets) - 1)
    spans = to_struct_array(start=starts - text_starts, end=ends - text_starts)
    return pa.ListArray.from_arrays(lengths_to_offsets(span_counts), spans)
