"""Byte-level BPE encoding and decoding from a ranks file, producing the same ids as tiktoken.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that exactly match a vocabulary
entry, and the rest fall back to heap-based byte-pair merging.

Rows are encoded independently, so empty tables, duplicates and extra columns need no special
handling. Pre-tokens of any length are merged unsplit, using about 30 bytes of memory per byte.
"""

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.merging import BoundedCache, merge_pairs
from barwise.llm.perfect_hash import PerfectHash
from barwise.llm.pre_tokens import character_classes, distinct_pre_tokens
from barwise.llm.ragged import Ragged, bounded_slices, text_slices

_IDS_PER_SLICE = 2**19


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokeniser. It is serialised with each task, so executors do not need the ranks file."""

    ranks: dict[bytes, int]
    whole: PerfectHash
    classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a file with one base64 token and its rank per line. Ranks are also the token ids."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} does not have a token for every byte.")
        return cls(
            ranks,
            PerfectHash.of(pa.array(list(ranks), pa.binary())),
            character_classes(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no special tokens. Null or empty text yields no ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.encode_batches(batches)

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null for a null array or any null or unknown id."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.binary()
        )

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                lengths = np.asarray(pc.list_value_length(batch).fill_null(0))
                for row_slice in bounded_slices(lengths, _IDS_PER_SLICE):
                    yield _decode(batch[row_slice], tokens)

        return bpe_decode(ids)

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of text, yielding arrays with one list of token ids per text."""
        merge_cache = BoundedCache(self._merge)
        ids = np.fromiter(self.ranks.values(), np.int32)
        vocab_ids = Ragged(ids, np.arange(len(ids) + 1)).to_binary()
        for texts in text_slices(batches):
            pre_tokens, pre_token_indices = distinct_pre_tokens(texts, self.classes)
            lookup_indices = self.whole.find(pre_tokens)
            oov_indices = np.flatnonzero(lookup_indices < 0)
            oov_ids = [
                merge_cache[token] for token in np.asarray(pre_tokens.take(oov_indices))
            ]
            lookup_indices[oov_indices] = len(ids) + np.arange(len(oov_indices))
            lookup_table = pa.concat_arrays([vocab_ids, pa.array(oov_ids, pa.binary())])
            entries = pre_token_indices.holding(
                lookup_indices[pre_token_indices.values]
            )
            yield entries.expand(Ragged.of_binary(lookup_table, np.int32)).to_lists()

    def _merge(self, token: bytes) -> bytes:
        """Apply BPE merges to an out-of-vocabulary pre-token and return its packed ids."""
        _, next_offsets = merge_pairs(token, self.ranks.get)
        ids, start = array("i"), 0
        while start < len(token):
            ids.append(self.ranks[token[start : next_offsets[start]]])
            start = next_offsets[start]
        return ids.tobytes()


def _decode(rows: pa.Array, tokens: pa.Array) -> pa.Array:
    """Concatenate the ``tokens`` for each row's ids. Unknown ids map to a trailing null token."""
    unknown_id = len(tokens) - 1
    ids = np.asarray(pc.list_flatten(rows).fill_null(unknown_id))
    ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    ids = Ragged.of_lengths(ids, np.asarray(pc.list_value_length(rows).fill_null(0)))
    has_invalid_id = ids.holding(np.asarray(tokens.is_null())[ids.values]).reduce(
        np.logical_or
    )
    decoded = ids.expand(Ragged.of_binary(tokens)).to_binary()
    return pc.if_else(has_invalid_id | np.asarray(rows.is_null()), None, decoded)
