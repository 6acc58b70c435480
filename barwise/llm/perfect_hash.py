"""A minimal perfect hash of byte strings with vectorised lookup.

Keys are hashed into buckets, and each bucket gets a seed that maps its keys to free slots, largest
buckets first (Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress", 2009).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwise.llm.ragged import Ragged
from barwise.llm.words import hash_ranges, mix64


@dataclass(frozen=True)
class PerfectHash:
    """A collision-free hash table that stores ``n`` keys in exactly ``n`` slots."""

    # Each bucket's seed for computing slots. A single-key bucket stores ``-1 - slot`` instead.
    seeds: np.ndarray
    # Each slot's key, and that key's index in the original input.
    keys: pa.Array
    positions: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> "PerfectHash":
        """Build a table from one or more distinct ``keys``."""
        n, hashes = len(keys), _hash_strings(keys)
        if not n or len(np.unique(hashes)) < n:
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        buckets = (hashes % n).astype(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        seeds = np.zeros(n, np.int64)
        positions = np.full(n, -1)
        for size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == size)
            while len(pending):
                pending_buckets = buckets[pending]
                seeds[pending_buckets] += 1
                slots = _slot_indices(hashes[pending], seeds[pending_buckets], n)
                has_collision = (positions[slots] >= 0) | (
                    np.bincount(slots)[slots] > 1
                )
                can_place = ~np.isin(pending_buckets, pending_buckets[has_collision])
                positions[slots[can_place]] = pending[can_place]
                pending = pending[~can_place]
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(positions < 0)
        seeds[buckets[singletons]], positions[free_slots] = -1 - free_slots, singletons
        return cls(seeds, keys.take(positions), positions)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original keys, or -1 if it is not found."""
        n = len(self.seeds)
        hashes = _hash_strings(strings)
        seeds = self.seeds[hashes % n]
        slots = np.where(seeds < 0, -1 - seeds, _slot_indices(hashes, seeds, n))
        return np.where(
            pc.equal(self.keys.take(slots), strings), self.positions[slots], -1
        )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = Ragged.of_binary(strings)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def _slot_indices(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix64(hashes + seeds.view(np.uint64)) % n).astype(np.int64)
