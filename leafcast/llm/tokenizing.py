"""Encode texts to token ids with a tokenizer file, caching per-word results where possible."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leafcast.llm.words import Words, segment_bounds, compute_with_cache

TOKEN_ID_DTYPE = np.dtype("<u4")

_PROBE_TEXT = " It's  two\twords,\n\nperhaps 3 . "
# Most words are "plain": Latin letters followed by at most one punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_MARKS = ".,:;!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_MARKS}]?)")


class TextEncoder:
    """A tokenizer wrapper with two fast paths and no special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word with caching. If it also
    preprocesses plain words one character at a time, those words go directly to its model. Each
    fast path is enabled only if it matches the tokenizer's output on a probe input.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._memo = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._marks = {"": b"", **dict(zip(_MARKS, self._any_words(list(_MARKS))))}

        per_word_ids = b"".join(self._any_words(_PROBE_TEXT.split()))
        self.goes_by_words = self._whole_text(_PROBE_TEXT).tobytes() == per_word_ids
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        stems = [
            _LETTERS,
            "camelCase",
            *_LETTERS,
            *added,
            *[f"a{token}a" for token in added],
        ]
        probe_words = [stem + suffix for stem in stems for suffix in self._marks]
        self.goes_by_letters = self._mostly_plain_words(probe_words) == self._any_words(
            probe_words
        )

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _whole_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _any_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word, using one batched call to reduce overhead."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        offsets = TOKEN_ID_DTYPE.itemsize * np.searchsorted(
            encoding.word_ids, range(len(words) + 1)
        )
        return [
            ids[start:end] for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def _mostly_plain_words(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback = iter(
            self._any_words([word for word, match in zip(words, matches) if not match])
        )

        def encode_plain(letters: str, punctuation: str) -> bytes:
            ids = [token.id for token in tokenize(letters.translate(self._spellings))]
            return struct.pack(f"<{len(ids)}I", *ids) + self._marks[punctuation]

        return [
            encode_plain(*match.groups()) if match else next(fallback)
            for match in matches
        ]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must be non-empty and contain no nulls."""
        if not self.goes_by_words:
            return list(map(self._whole_text, texts.to_pylist()))
        words = Words.of(texts)
        encode_uncached = (
            self._mostly_plain_words if self.goes_by_letters else self._any_words
        )
        encoded = compute_with_cache(self._memo, words.spellings(), encode_uncached)
        bounds = (
            segment_bounds(np.fromiter(map(len, encoded), np.int64))
            // TOKEN_ID_DTYPE.itemsize
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            bounds, np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
        )
        ids = ids_by_word.take(words.codes)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds[1:-1]]
        )
