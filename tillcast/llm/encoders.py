"""Encoders for `token_files`, backed by the `tokenizers` library."""

from __future__ import annotations

from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.texts import (
    MemoCache,
    TokenizedTexts,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 512
# Western European letters followed by optional ASCII punctuation.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"


class TextEncoder:
    """Encodes whole texts with a tokenizer from a local JSON file, adding no special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = (
            self._tokenizer.encode(t, add_special_tokens=False).ids
            for t in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.uint32()))


class WordEncoder(TextEncoder):
    """A much faster equivalent of `TextEncoder` for tokenizers that encode words independently.

    The tokenizer must drop whitespace, ignore case and split letters from punctuation. A text's
    token IDs are then the concatenation of its words' IDs, so each distinct word is encoded only
    once. Raises `ValueError` if a check on sample texts shows that the tokenizer is incompatible.
    """

    def __init__(self, path: str):
        super().__init__(path)
        self._known = MemoCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated_words = [f"Café{char}{char}" for char in punctuation]
        whitespace_text = " It's  one,\ttwo\r\n3 4\x0b\x0c. "
        samples = pa.array(
            [
                whitespace_text,
                ascii_letters,
                *punctuated_words,
                *added_tokens,
                *map(str.swapcase, added_tokens),
            ]
        )
        if self.encode(samples) != super().encode(samples):
            raise ValueError(
                f"The tokenizer in {path} does not work word by word; use TextEncoder"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.words(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        packed_ids = self._known.results(parts.dictionary, self._pack).take(
            parts.indices
        )
        data, offsets = flatten_bytes(packed_ids)
        data, offsets = flatten_bytes(
            to_binary_array(data, offsets[::2]).take(words.ids)
        )
        return pa.ListArray.from_arrays(
            offsets[words.offsets] // 4, data.view(np.uint32)
        )

    def _pack(self, words: pa.Array) -> pa.Array:
        """Return each word's 32-bit token IDs, packed as bytes."""
        ids, lengths = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.intp(encoding.word_ids), minlength=len(batch)
            ).tolist()
        return to_binary_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its letters and its trailing punctuation.

    Words matching `_PLAIN_WORD` are ASCII-lowercased, so most variants share the same prefix.
    Any other word is returned unchanged, followed by an empty string.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    data, offsets = flatten_bytes(pc.if_else(is_plain, pc.ascii_lower(words), words))
    prefixes = pc.if_else(is_plain, pc.ascii_rtrim(words, punctuation), words)
    split_offsets = offsets.repeat(2)[:-1]
    split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
    return to_binary_array(data, split_offsets).cast(pa.string())
