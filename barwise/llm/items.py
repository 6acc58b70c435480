"""Split benchmark items into blocks small enough to broadcast.

Items are rows with an ``item_id`` of any primitive type and a ``text``. Their *terms* are runs of
letters, digits and non-ASCII characters, with only A to Z lowercased.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.perfect_hash import PerfectHash
from barwise.llm.ragged import Ragged
from barwise.llm.words import Words
from barwise.sources.workspace import materialise

# Fixed overhead per item, so that block size is bounded even when all texts are empty.
_ITEM_BYTES = 32


def iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the items to the driver in hash-partitioned blocks of about ``block_bytes``.

    The items must be distinct. At least one block is returned, even for empty input.
    """
    sizes = F.zeroifnull(F.octet_length("text")).cast("long") + _ITEM_BYTES
    n_blocks = max(
        math.ceil(items.agg(F.zeroifnull(F.sum(sizes))).first()[0] / block_bytes), 1
    )
    items = materialise(items) if n_blocks > 1 else items
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (items.where(block_id == i).toArrow() for i in range(n_blocks))


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from a block's distinct terms to 1-based ids. Terms are compared bytewise."""

    table: PerfectHash

    @classmethod
    def of(cls, terms: Words) -> "Vocabulary":
        oov_sentinel = pa.array([b""], pa.binary())
        return cls(
            PerfectHash.of(
                pa.concat_arrays([oov_sentinel, _terms_to_bytes(terms).unique()])
            )
        )

    def __len__(self) -> int:
        return len(self.table.keys)

    def numbers(self, terms: Words) -> Ragged:
        """Return the term ids of each text, using 0 for out-of-vocabulary terms."""
        encoded = _terms_to_bytes(terms).dictionary_encode()
        term_ids = self.table.find(encoded.dictionary).clip(0).astype(np.int32)
        return Ragged(term_ids[np.asarray(encoded.indices)], terms.offsets)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value using cloudpickle, so executors also receive its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _terms_to_bytes(terms: Words) -> pa.Array:
    """Return a binary array with one element per term."""
    offsets = np.append(
        np.column_stack([terms.starts, terms.ends]), len(terms.texts.values)
    )
    terms_and_gaps = Ragged(terms.texts.values, offsets).to_binary()
    return terms_and_gaps.take(np.arange(0, len(terms_and_gaps), 2))
