"""Plan which piece lengths are packed into the same sequence, using only the length histogram.

The plan's size depends on the window and not on the corpus. The method follows Krell et al.,
"Efficient Sequence Packing without Cross-contamination" (2021).
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern: ``repeats`` sequences that each hold pieces of the given ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


class Slot(NamedTuple):
    """Space reserved for the pieces of one ``length`` with ranks in ``[first, end)``.

    Positions are token offsets into the concatenation of all sequences. Starting at ``position``,
    pieces are placed in contiguous runs of ``side_by_side``, with a stride of one window.
    """

    length: int
    first: int
    end: int
    position: int
    side_by_side: int


def plan_slots(histogram: np.ndarray, max_padding: int) -> list[Slot]:
    """Allocate slots for all pieces. ``histogram[n]`` counts those of length ``n <= window``.

    Patterns with more than ``max_padding`` padding tokens are discarded. Their pieces are
    concatenated after all the others, and any that cross a sequence boundary must be split there.
    """
    window = len(histogram) - 1
    slots = []
    allocated = Counter()
    leftover = Counter()
    position = 0

    def reserve_slot(length: int, n_pieces: int, start: int, run_size: int) -> None:
        slots.append(
            Slot(
                length, allocated[length], allocated[length] + n_pieces, start, run_size
            )
        )
        allocated[length] += n_pieces

    for lengths, repeats in plan_patterns(histogram):
        length_counts = Counter(lengths)
        if window - sum(lengths) > max_padding:
            leftover.update(
                {length: n * repeats for length, n in length_counts.items()}
            )
            continue
        start, position = position, position + repeats * window
        for length, n in length_counts.items():
            reserve_slot(length, n * repeats, start, n)
            start += n * length
    for length, n in leftover.items():
        reserve_slot(length, n, position, n)
        position += n * length
    return slots


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that use each piece exactly once, via rounded least squares then best fit."""
    window = len(histogram) - 1
    remaining = histogram.copy()
    patterns = [Pattern((window,), int(remaining[window]))]
    remaining[window] = 0
    combinations = full_combinations(window)
    # Only combine lengths present in the data, so that a combination never represents padding.
    combinations = combinations[
        ((remaining[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    solution = non_negative_least_squares(combinations, remaining.astype(float))
    for index in np.argsort(-solution, kind="stable")[
        : np.count_nonzero(solution >= 0.5)
    ]:
        lengths = tuple(int(length) for length in combinations[index] if length)
        max_repeats = min(
            remaining[length] // n for length, n in Counter(lengths).items()
        )
        patterns.append(Pattern(lengths, int(min(solution[index] + 0.5, max_repeats))))
        np.subtract.at(remaining, list(lengths), patterns[-1].repeats)
    return [
        pattern for pattern in patterns + pack_best_fit(remaining) if pattern.repeats
    ]


def full_combinations(window: int) -> np.ndarray:
    """List all ways to fill the window with up to three lengths, longest first and zero-padded."""
    rows = []
    for shortest in range(window // 3 + 1):
        middle = np.arange(shortest, (window - shortest) // 2 + 1)
        longest = window - shortest - middle
        rows.append(np.column_stack(np.broadcast_arrays(longest, middle, shortest)))
    return np.concatenate(rows)


def non_negative_least_squares(
    combinations: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Solve for the repeat count of each combination that best fits the length histogram.

    Uses Lawson and Hanson's active-set method, which selects no more combinations than there are
    lengths and so loses little to rounding. The inverse of the normal matrix is updated as
    combinations enter and leave the basis. Length 0 is padding and is not fitted.
    """
    basis_size = len(histogram)
    combinations_t = np.ascontiguousarray(combinations.T)
    basis = np.full(basis_size, -1)
    lengths = np.zeros((basis_size, combinations.shape[1]), np.int64)
    inverse = _LowRankSum(basis_size)
    repeats = np.zeros(basis_size)
    tolerance = max(histogram.max() * 1e-6, 1e-3)
    for _ in range(10 * basis_size if len(combinations) else 0):
        fitted = np.bincount(
            lengths.ravel(), np.repeat(repeats, lengths.shape[1]), basis_size
        )
        residual = np.append(0, (histogram - fitted)[1:])
        gains = residual[combinations_t].sum(axis=0)
        entering = gains.argmax()
        free_index = basis.argmin()
        column = np.append(
            0, np.bincount(combinations[entering], minlength=basis_size)[1:]
        )
        gram_column = column[lengths].sum(axis=1)
        direction = -inverse.times(gram_column)
        schur_complement = column @ column + gram_column @ direction
        if gains[entering] < tolerance or schur_complement < 1e-9:
            break
        direction[free_index], basis[free_index], lengths[free_index] = (
            1,
            entering,
            combinations[entering],
        )
        inverse.add(direction, 1 / schur_complement)
        target = np.where(
            basis >= 0, repeats + direction * gains[entering] / schur_complement, 0
        )
        while len(negative := np.flatnonzero(target < 0)):
            steps = repeats[negative] / (repeats[negative] - target[negative])
            leaving = negative[steps.argmin()]
            repeats += steps.min() * (target - repeats)
            direction = inverse.times(np.arange(basis_size) == leaving)
            inverse.add(direction, -1 / direction[leaving])
            basis[leaving], lengths[leaving] = -1, 0
            target -= direction * target[leaving] / direction[leaving]
            target[basis < 0] = 0
        repeats = target
    return np.bincount(basis[basis >= 0], repeats[basis >= 0], len(combinations))


def pack_best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Pack by best-fit decreasing: longest piece first, into the fullest sequence it fits in."""
    window = len(histogram) - 1
    by_free_space = defaultdict(list, {window: [Pattern((), int(histogram.sum()))]})
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            space = min(
                space
                for space, patterns in by_free_space.items()
                if patterns and space >= length
            )
            lengths, repeats = by_free_space[space].pop()
            per_sequence = min(space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            by_free_space[space - per_sequence * length].append(
                Pattern(lengths + (length,) * per_sequence, n_filled)
            )
            if n_filled < repeats:
                by_free_space[space].append(Pattern(lengths, repeats - n_filled))
            remaining -= per_sequence * n_filled
    return [
        pattern
        for patterns in by_free_space.values()
        for pattern in patterns
        if pattern.lengths
    ]


class _LowRankSum:
    """A symmetric matrix accumulated from weighted outer products, applied in batches for speed."""

    _BATCH = 64

    def __init__(self, size: int) -> None:
        self._matrix = np.zeros((size, size))
        self._vectors, self._weights = np.zeros((self._BATCH, size)), np.zeros(
            self._BATCH
        )
        self._pending = 0

    def add(self, vector: np.ndarray, weight: float) -> None:
        self._vectors[self._pending], self._weights[self._pending] = vector, weight
        self._pending += 1
        if self._pending == self._BATCH:
            self._matrix += self._vectors.T * self._weights @ self._vectors
            self._weights[:], self._pending = 0, 0

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a mostly zero vector."""
        nonzero = np.flatnonzero(vector)
        pending = self._vectors[:, nonzero] @ vector[nonzero] * self._weights
        return vector[nonzero] @ self._matrix[nonzero] + pending @ self._vectors
