"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorised processing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Intermediate arrays use about 20 times as much memory.
SLICE_BYTES = 2 * 2**20


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(column)), np.asarray(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def part(self, row_slice: slice) -> "Ragged":
        """Return a slice of the rows without copying their values."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to zero."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros((len(non_empty), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = Ragged.of_binary(
            lookup.to_binary().take(self.values), lookup.values.dtype
        )
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build rows of consecutive integers with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``target_size`` by at most one row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


def text_slices(batches: Iterable, target_bytes: int = SLICE_BYTES) -> Iterator:
    """Slice text arrays, or batches with a ``text`` column, to about ``target_bytes`` each."""
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        sizes = np.asarray(pc.binary_length(texts).fill_null(0))
        yield from (
            batch[row_slice] for row_slice in bounded_slices(sizes, target_bytes)
        )


def distinct_chunks(texts: Ragged, split_mask: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Split texts before each byte flagged in ``split_mask`` and dictionary-encode the chunks.

    Return the distinct chunks and each text's indices into them. Words repeat, so processing each
    distinct chunk once is much cheaper than processing the full text.
    """
    boundaries = np.append(split_mask, True)
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    indices = Ragged(
        np.asarray(encoded.indices), np.searchsorted(boundaries, texts.offsets)
    )
    return encoded.dictionary, indices
