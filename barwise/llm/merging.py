"""Byte-pair merging with a heap over a doubly linked list of symbols, in O(n log n)."""

from array import array
from collections.abc import Callable, Sequence
from heapq import heappop, heappush

import numpy as np

# Longer sequences are merged in typed arrays, which use less memory than lists but are slower.
_LONG_SEQUENCE_THRESHOLD = 1024


def merge_pairs(symbols: Sequence, get_rank: Callable) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    ``symbols`` is a string or bytes, and ``get_rank`` returns a slice's rank or ``None``. Returns
    the number of merges and the forward links: the first token ends at ``links[0]``, and a token
    that starts at ``i`` ends at ``links[i]``.
    """
    n = len(symbols)
    # Each heap entry packs a pair's rank, start and end into one integer using this base.
    base = n + 1
    next_pos, prev_pos = range(1, n + 2), range(-1, n)
    if n > _LONG_SEQUENCE_THRESHOLD:
        next_pos = array("i", next_pos)
        prev_pos = array("i", prev_pos)
        heap = PackedHeap(base * base)
        push = PackedHeap.push
        pop = PackedHeap.pop
    else:
        next_pos, prev_pos = [*next_pos], [*prev_pos]
        heap, push, pop = [], heappush, heappop
    for start in range(n - 1):
        if (rank := get_rank(symbols[start : start + 2])) is not None:
            push(heap, (rank * base + start) * base + start + 2)
    n_merges = 0
    while heap:
        entry = pop(heap)
        start = entry // base % base
        middle = next_pos[start]
        # An entry is stale once either of its two tokens has been merged into another.
        if not middle or (end := next_pos[middle]) != entry % base:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        n_merges += 1
        if (
            start
            and (rank := get_rank(symbols[(prev_start := prev_pos[start]) : end]))
            is not None
        ):
            push(heap, (rank * base + prev_start) * base + end)
        if (
            end < n
            and (rank := get_rank(symbols[start : (next_end := next_pos[end])]))
            is not None
        ):
            push(heap, (rank * base + start) * base + next_end)
    return n_merges, next_pos


class PackedHeap:
    """A min-heap of integers ``rank * per_rank + offset`` that stores most entries in eight bytes.

    Offsets are buffered in one typed array per rank, sorted lazily when that rank becomes current.
    Only entries pushed at or below the current rank are stored as Python objects.
    """

    def __init__(self, per_rank: int) -> None:
        self._per_rank = per_rank
        self._waiting: dict[int, array] = {}
        self._later_ranks: list[int] = []
        # The current rank and its remaining offsets in descending order.
        self._rank, self._places = -1, array("q")
        self._overdue: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._later_ranks or self._places or self._overdue)

    def push(self, entry: int) -> None:
        """Add an entry."""
        rank, offset = divmod(entry, self._per_rank)
        if rank <= self._rank:
            heappush(self._overdue, entry)
        elif rank in self._waiting:
            self._waiting[rank].append(offset)
        else:
            self._waiting[rank] = array("q", [offset])
            heappush(self._later_ranks, rank)

    def pop(self) -> int:
        """Remove and return the smallest entry."""
        if not self._places:
            if self._overdue:
                return heappop(self._overdue)
            self._rank = heappop(self._later_ranks)
            self._places = self._waiting.pop(self._rank)
            np.frombuffer(self._places, np.int64).sort()
            self._places.reverse()
        rank_start = self._rank * self._per_rank
        if self._overdue and self._overdue[0] < rank_start + self._places[-1]:
            return heappop(self._overdue)
        return rank_start + self._places.pop()


class BoundedCache(dict):
    """Caches the results of ``compute`` for short keys. Cleared when full to bound memory use."""

    MOST_ENTRIES = 400_000
    LONGEST_KEY = 48

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._work = compute

    def __missing__(self, key: bytes) -> object:
        result = self._work(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.MOST_ENTRIES:
                self.clear()
            self[key] = result
        return result
