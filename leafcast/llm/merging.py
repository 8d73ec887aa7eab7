"""Byte-pair encoding (BPE) of one word, using a heap of pairs over a linked list of symbols."""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heapify, heappop, heappush

_MERGED = -1


def merge_pairs(word: str | bytes, ranks: Mapping) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    The initial symbols are the word's characters or bytes. Returns the merge count and the linked
    list's next pointers: a symbol starting at ``i`` ends at ``next_pos[i]``. Runs in O(n log n).
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size - 1))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not start < middle < end or next_pos[middle] != end:
            continue  # Stale entry: one of the symbols was merged after the pair was queued.
        n_merges += 1
        next_pos[start], next_pos[middle] = end, _MERGED
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size:
            prev_pos[end] = start
            if (rank := get_rank(word[start : next_pos[end]])) is not None:
                heappush(heap, (rank, start, next_pos[end]))
    return n_merges, next_pos
