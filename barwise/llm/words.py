"""Vectorised word splitting and word and n-gram hashing for batches of texts.

Hashes are 64-bit and depend only on the input bytes, so they are stable across tasks and runs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barwise.llm.ragged import Ragged, ranges

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """The byte range of every word in ``texts``. Text ``i``'s words start at ``offsets[i]``."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(
            hash_ranges(self.texts.values, self.starts, self.ends), self.offsets
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array | pa.ChunkedArray, lower_case: bool = False) -> Words:
    """Split texts on whitespace, lowercasing ASCII if ``lower_case``. Null text has no words."""
    data = Ragged.of_binary(pc.ascii_lower(texts) if lower_case else texts)
    return _split_on_separators(data, is_white_space(data.values))


def split_terms(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into runs of alphanumeric and non-ASCII characters, lowercasing ASCII."""
    data = Ragged.of_binary(pc.ascii_lower(texts))
    is_letter = data.values - ord("a") < 26
    is_digit = data.values - ord("0") < 10
    return _split_on_separators(data, ~(is_letter | is_digit) & (data.values < 0x80))


def _split_on_separators(data: Ragged, is_separator: np.ndarray) -> Words:
    boundary_before = np.append(True, is_separator)
    boundary_at = np.append(is_separator, True)
    boundary_before[data.offsets] = boundary_at[data.offsets] = True
    starts = np.flatnonzero(~is_separator & boundary_before[:-1])
    ends = np.flatnonzero(~is_separator & boundary_at[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, data.offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values in place so that each output bit depends on every input bit."""
    for shift, multiplier in _MIX_CONSTANTS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data``. Short ranges are processed in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts

    def mix_block(
        state: np.ndarray, positions: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")
        # Add the block back because mix64 is invertible, which would make collisions easy to craft.
        return mix64(state ^ block) + block

    hashes = mix_block(lengths.astype(np.uint64) * _GOLDEN_RATIO_64, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix_block(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def window_starts(words: Ragged, width: int) -> Ragged:
    """Return the start index of every sliding window of ``width`` words in each text."""
    return ranges(words.offsets[:-1], np.maximum(words.lengths - width + 1, 0))


def hash_windows(word_hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words beginning at each index in ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, width):
        hashes *= _GOLDEN_RATIO_64
        hashes += word_hashes[offset:][starts]
    return mix64(hashes)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash every ``width``-word shingle. Shorter texts have one shingle, or none if wordless."""
    n_words = words.lengths
    starts = ranges(words.offsets[:-1], np.maximum(n_words - width + 1, n_words > 0))
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = hash_windows(padded, starts.values, width)
    for short_width in range(1, width):
        shingle_indices = starts.offsets[:-1][n_words == short_width]
        hashes[shingle_indices] = hash_windows(
            padded, starts.values[shingle_indices], short_width
        )
    return starts.holding(hashes)


def count_distinct_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, with their occurrence counts."""
    sorted_rows = rows.holding(rows.values.copy())
    for row in sorted_rows.rows():
        row.sort()
    run_bounds = np.ones(len(sorted_rows.values) + 1, bool)
    np.not_equal(sorted_rows.values[1:], sorted_rows.values[:-1], out=run_bounds[1:-1])
    run_bounds[rows.offsets] = True
    run_bounds = np.flatnonzero(run_bounds)
    return Ragged(
        sorted_rows.values[run_bounds[:-1]], np.searchsorted(run_bounds, rows.offsets)
    ), np.diff(run_bounds)


def count_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[Ragged, np.ndarray]:
    """Return the hashes and counts of each text's distinct shingles of lowercased words."""
    return count_distinct_per_row(
        hash_shingles(split_words(texts, lower_case=True).hashes(), width)
    )
