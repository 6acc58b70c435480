"""Vectorised pre-tokenization for byte-level BPE vocabularies.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Whether a match starts at a character depends only
on the neighbouring character classes, so the text does not need to be scanned with a regex.
"""

import sys

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from barwise.llm.ragged import Ragged, distinct_chunks

# The byte-level BPE split pattern, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CODE_POINTS_PER_BATCH = 2**13


def character_classes() -> np.ndarray:
    """Return the character class of every code point, using ``tokenizers``' Unicode version."""
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    negated_patterns = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}
    filters = {
        class_id: Replace(Regex(regex), "")
        for class_id, regex in negated_patterns.items()
    }
    # Process in batches, because the library uses over 100 bytes of memory per character.
    for start in range(0, len(classes), _CODE_POINTS_PER_BATCH):
        code_points = np.arange(start, start + _CODE_POINTS_PER_BATCH, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", errors="ignore")
        for class_id, class_filter in filters.items():
            members = class_filter.normalize_str(characters)
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = class_id
    return classes


def distinct_pre_tokens(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Return the distinct pre-tokens as bytes, and each text as a row of indices into them."""
    data = Ragged.of_binary(texts)
    is_lead = (data.values & 0xC0) != 0x80
    lead_bytes = data.values[is_lead]
    offsets = data.offsets - np.searchsorted(np.flatnonzero(~is_lead), data.offsets)
    class_ids = np.frombuffer(
        bytearray(lead_bytes).translate(classes[:256].tobytes()), np.uint8
    )
    class_ids[lead_bytes >= 0xC0] = classes.take(
        _multibyte_code_points(data.values), mode="clip"
    )
    split_mask = np.zeros(len(is_lead), bool)
    split_mask[is_lead] = _match_starts(lead_bytes, class_ids, offsets)
    return distinct_chunks(data, split_mask)


def _multibyte_code_points(data: np.ndarray) -> np.ndarray:
    """Decode the multibyte UTF-8 characters in ``data`` to code points."""
    starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[starts].astype(np.int32)
    width = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> width)
    for step in (1, 2, 3):
        extended = code_points << 6 | data.take(starts + step, mode="clip") & 0x3F
        code_points = np.where(step < width, extended, code_points)
    return code_points


def _match_starts(
    lead_bytes: np.ndarray, class_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a match. ``offsets`` are the text boundaries."""
    is_boundary = np.zeros(len(lead_bytes) + 1, bool)
    is_boundary[offsets] = True
    is_space = class_ids == _SPACE
    is_start = is_boundary.copy()
    # A change of class starts a match, unless the match starts at a preceding ASCII space.
    is_start[1:-1] |= (class_ids[1:] != class_ids[:-1]) & (lead_bytes[:-1] != 0x20)
    # The last character of a whitespace run starts a new match, unless it ends the text.
    is_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_start[:-1])
    remaining_chars = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for step, letter in enumerate(suffix, start=1):
            matches = matches[lead_bytes[matches + step] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[:-1]
