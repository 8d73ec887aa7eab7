"""Flat, dictionary-encoded word arrays for batches of texts, and sliding-window hashing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 40

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Dictionary-encode texts that are already split into words."""
        encoded = pc.dictionary_encode(word_lists.flatten())
        bounds = segment_bounds(pc.list_value_length(word_lists).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
        distinct, codes, bounds = cls.of_lists(pc.ascii_split_whitespace(texts))
        blanks = np.flatnonzero(codes == pc.index(distinct, "").as_py())
        return cls(
            distinct, np.delete(codes, blanks), bounds - np.searchsorted(blanks, bounds)
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence."""
        return hash_words(self.distinct)[self.codes]

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)


def segment_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each of the segments that make up ``values``. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return sums


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    mixed = first * _ODD_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chain_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def compute_with_cache(
    cache: dict, words: list[str], compute: Callable[[list[str]], Sequence]
) -> list:
    """Return ``compute(words)``, computing only the cache misses. The cache size is bounded."""
    results = list(map(cache.get, words))
    missing = [idx for idx, result in enumerate(results) if result is None]
    for idx, result in zip(
        missing, compute([words[idx] for idx in missing]), strict=True
    ):
        results[idx] = result
        if len(cache) < MAX_CACHED_WORDS and len(words[idx]) <= MAX_CACHED_WORD_LENGTH:
            cache[words[idx]] = result
    return results
