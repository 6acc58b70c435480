"""Lossless compression for the dates and values of series that are shuffled many times.

Consecutive values are similar, which the shuffle codec cannot exploit. Their bit patterns are
delta-encoded, and bytes of equal significance are grouped before compression. Missing values are
restored as NaN, matching their representation in a grid.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def deflated(lists: pa.Array) -> pa.Array:
    """Compress each list of dates or doubles into one binary value."""
    flat = pc.list_flatten(lists)
    numbers = flat.cast(pa.int32()) if pa.types.is_date(flat.type) else flat
    bits = numbers.to_numpy(zero_copy_only=False).view(f"i{flat.type.byte_width}")
    end_offsets = np.cumsum(pc.list_value_length(lists).to_numpy())
    return pa.array(map(_deflate, np.split(bits, end_offsets)[:-1]), pa.binary())


def decompress_lists(lists: pa.Array, value_type: pa.DataType) -> pa.Array:
    """Decompress ``deflated`` output to lists of ``value_type``; pass other input through."""
    if not is_compressed(lists):
        return lists
    arrays = [_inflate(data, value_type.byte_width) for data in lists.to_pylist()]
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(arrays)).view(value_type)
    )


def is_compressed(lists: pa.Array) -> bool:
    """Check whether the lists are in compressed binary form."""
    return lists.type in (pa.binary(), pa.large_binary())


def _deflate(bits: np.ndarray) -> bytes:
    deltas = np.concatenate([bits[:1], np.diff(bits)])
    return zlib.compress(deltas.view(np.uint8).reshape(-1, bits.itemsize).T.tobytes())


def _inflate(data: bytes, byte_width: int) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(byte_width, -1)
    deltas = np.frombuffer(byte_planes.T.tobytes(), f"i{byte_width}")
    return deltas.cumsum(dtype=deltas.dtype)
