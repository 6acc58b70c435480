"""Count SentencePiece BPE tokens without materialising them.

The token count is the number of initial symbols minus the number of merges. A token cannot span a
byte pair that appears in no vocabulary piece, so texts are split at those pairs and the merges for
each distinct chunk are computed once per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barwise.llm.merging import BoundedCache, merge_pairs
from barwise.llm.ragged import Ragged, distinct_chunks, text_slices

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
# Sample inputs that detect non-BPE models and models that normalise text.
_PROBE_TEXTS = [
    "",
    " two  spaces ",
    "ﬁｎｅ\tÅ̊\n\U0010fffd",
    "unbelievably antidisestablishment",
]


@dataclass(frozen=True)
class PieceModel:
    """The model data needed to count tokens. Pieces are stored with plain spaces."""

    ranks: dict[str, int]
    # Whether text can be split between two bytes, indexed by ``256 * first + second``.
    may_cut: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a non-normalising BPE model with byte fallback. Other models raise ``ValueError``."""
        processor = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _SPACE_MARKER, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }

        piece_bytes = Ragged.of_binary(pa.array(list(scores)))
        pair_ends = np.flatnonzero(piece_bytes.places())
        can_split = np.ones((256, 256), bool)
        can_split[piece_bytes.values[pair_ends - 1], piece_bytes.values[pair_ends]] = (
            False
        )
        can_split[:, 0x80:0xC0] = False

        prefix = " " if processor.normalize("a").startswith(_SPACE_MARKER) else ""
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        model = cls(ranks, can_split.ravel(), prefix)
        counts = next(model.count([pa.array(_PROBE_TEXTS)])).to_pylist()
        has_all_chars = set("".join(scores)) <= scores.keys()
        if not has_all_chars or counts != [
            len(processor.encode(text)) for text in _PROBE_TEXTS
        ]:
            raise ValueError(f"{path} is not a plain BPE model with byte fallback.")
        return model

    def count(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield arrays with the token count of each text in the batches."""
        cache = BoundedCache(self._count_chunk)
        for texts in text_slices(batches):
            unescaped = pc.replace_substring(texts, _SPACE_MARKER, " ")
            prefixed = pc.binary_replace_slice(unescaped, 0, 0, self.prefix)
            data = Ragged.of_binary(pc.if_else(pc.equal(texts, ""), texts, prefixed))
            byte_pairs = data.values.astype(np.uint16)
            byte_pairs[1:] |= byte_pairs[:-1] << 8
            chunks, chunk_indices = distinct_chunks(data, self.may_cut[byte_pairs])
            counts = np.array([cache[chunk] for chunk in np.asarray(chunks)], np.int64)
            yield pa.array(chunk_indices.holding(counts[chunk_indices.values]).reduce())

    def _count_chunk(self, chunk: bytes) -> int:
        chars = chunk.decode(errors="replace")
        ranks = self.ranks
        # An out-of-vocabulary character is never merged and falls back to one token per byte.
        n_symbols = sum([1 if char in ranks else len(char.encode()) for char in chars])
        return n_symbols - merge_pairs(chars, ranks.get)[0]


def token_count(text: Column | str, model_path: str) -> Column:
    """Return the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    Null or empty text counts as zero, and strings such as ``<s>`` are treated as ordinary text. The
    model is loaded on the driver and serialised with the tasks, so executors do not need the file.

    Rows are counted independently, so empty input, duplicates and other columns need no special
    handling. An unsplittable chunk is merged as a whole, using about 30 bytes of memory per
    character.
    """
    model = PieceModel.load(model_path)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.count(batches)

    return count_tokens(text)
