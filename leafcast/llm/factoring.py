"""Relative Lempel-Ziv parsing of one block of words against its reference blocks."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


class BlockFactorizer:
    """Factorizes a block against a dictionary of its reference blocks and its own earlier words.

    All blocks consist of words separated by single spaces.
    """

    def __init__(self, block: bytes, references: Sequence[bytes]):
        self._dictionary = b" %b " % b" \n ".join([*references, block])
        first_space = len(self._dictionary) - len(block) - 2
        widths = (len(word) + 1 for word in block.split(b" "))
        self._spaces = list(accumulate(widths, initial=first_space))

    def seen(self, start: int, end: int) -> bool:
        """Check whether the phrase ``[start, end)`` also starts earlier in the dictionary."""
        phrase = self._dictionary[self._spaces[start] : self._spaces[end] + 1]
        return self._dictionary.find(phrase) < self._spaces[start]

    def longest_match(self, start: int) -> int:
        """Return the end index of the longest previously seen phrase beginning at ``start``."""
        n_words, length = len(self._spaces) - 1, 1
        while start + length <= n_words and self.seen(start, start + length):
            length *= 2
        ends = range(start + length // 2 + 1, min(start + length, n_words + 1))
        return (
            ends.start
            - 1
            + bisect_left(ends, True, key=lambda end: not self.seen(start, end))
        )

    def factors(self) -> list[Span]:
        """Return the greedy parse, in which each factor is the longest match or one new word."""
        boundaries = [0]
        while boundaries[-1] < len(self._spaces) - 1:
            boundaries.append(
                max(self.longest_match(boundaries[-1]), boundaries[-1] + 1)
            )
        return list(pairwise(boundaries))

    def duplicate_spans(self, window: int) -> list[Span]:
        """Return the spans covered by previously seen n-grams of ``window`` words.

        Such an n-gram lies within a long factor or crosses the boundary between two. It cannot
        contain a whole factor plus the next word, as the greedy parse would have extended it.
        """
        factors = self.factors()
        spans = [(start, end) for start, end in factors if end - start >= window]
        for (left_start, boundary), (_, right_end) in pairwise(factors):
            starts = range(
                max(left_start, boundary - window) + 1,
                min(boundary, right_end - window + 1),
            )
            spans += [
                (pos, pos + window) for pos in starts if self.seen(pos, pos + window)
            ]
        return merge_spans(spans)
