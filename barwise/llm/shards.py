"""Corpus-wide aggregation of hashed keys, joined back to the documents that contain them.

A corpus has about as many shingles as words, so shuffling one row per shingle would move several
times its size. Instead, documents are hash-partitioned into *shards* of a few megabytes. Each shard
pre-aggregates its keys and sends one packed row of *partial aggregates* to each *bucket* (a key
range). The bucket merges them and returns one packed row of results per shard. Even a hot key is
shuffled only once per shard. The numbers of shards and buckets scale with the corpus, so the size
of each stays bounded.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwise.llm.ragged import Ragged, run_offsets

SHARD_BYTES = 8 * 2**20
PARCELS_SCHEMA = "shard INT, bucket INT, keys BINARY, amounts BINARY"

# Per-row overhead, so that shard size stays bounded even when the texts are empty.
_ROW_BYTES = 64


def count_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Choose a shard count by data size, with at least one per shuffle partition if rows allow."""
    sizes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    total_bytes, n_rows = docs.agg(F.zeroifnull(F.sum(sizes)), F.count("*")).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(total_bytes / shard_bytes), min(n_partitions, n_rows), 1)


@dataclass(frozen=True)
class Shards:
    """Documents with a ``shard`` id in the range ``[0, count)``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Assign shards by hashing id and text, which is deterministic across retries.

        Duplicate texts and duplicate ids are both spread across shards. Only rows that match on
        both columns are guaranteed to be co-located.
        """
        n_shards = count_shards(docs, shard_bytes)
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
        return cls(docs.withColumn("shard", shard), n_shards)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each shard's rows and the matching rows of each side input.

        Calls within the same query reuse a single shuffle of the documents.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        grouped = self.rows.groupBy("shard")
        if not side_inputs:
            return grouped.applyInArrow(lambda rows: func(rows), schema)
        empty_table = to_arrow_schema(schema).empty_table()
        input_ids = range(len(side_inputs))

        def process_shard(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            side_tables = (
                side_rows.filter(pc.equal(side_rows["kind"], i)) for i in input_ids
            )
            return func(rows, *side_tables) if rows.num_rows else empty_table

        tagged = (df.withColumn("kind", F.lit(i)) for i, df in enumerate(side_inputs))
        side_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged
        )
        return grouped.cogroup(side_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )


@dataclass(frozen=True)
class Tally:
    """Two-phase aggregation of ``key_bits``-bit hashes, bucketed by their top ``bucket_bits``."""

    bucket_bits: int
    key_bits: int

    @classmethod
    def exact(cls, n_shards: int) -> "Tally":
        """Create an aggregator over full 64-bit hashes, with at least as many buckets as shards."""
        return cls(max(n_shards - 1, 1).bit_length(), 64)

    @classmethod
    def compact(cls, n_shards: int) -> "Tally":
        """Create an aggregator that shuffles four bytes per key, but may overcount.

        About one key in 3,000 collides with another, regardless of corpus size.
        """
        bucket_bits = cls.exact(n_shards).bucket_bits
        return cls(bucket_bits, bucket_bits + 32)

    def counts(self, shard: int, hashes: np.ndarray) -> pa.Table:
        """Return a shard's count per key as packed partial aggregates."""
        keys = np.sort(self._keys(hashes))
        runs = run_offsets(keys)
        return self._pack(np.full(len(runs) - 1, shard), keys[runs[:-1]], np.diff(runs))

    def minima(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> pa.Table:
        """Return a shard's minimum value per key as packed partial aggregates."""
        keys, min_values, _ = reduce_by_key(self._keys(hashes), values, np.minimum)
        return self._pack(np.full(len(keys), shard), keys, min_values)

    def repeats(self, partials: DataFrame) -> DataFrame:
        """Return global counts for each shard's keys that occur more than once in the corpus."""
        return self._answers(partials, np.add, lambda total, partial: total > 1)

    def lower_minima(self, partials: DataFrame) -> DataFrame:
        """Return the global minimum for each shard's keys, where it is below the local minimum."""
        return self._answers(partials, np.minimum, np.less)

    def totals(self, partials: DataFrame) -> DataFrame:
        """Sum the partial aggregates into one row per ``key`` with its total ``amount``."""

        def sum_bucket(bucket: pa.Table) -> pa.Table:
            _, keys, values = self._unpack(bucket)
            keys, totals, _ = reduce_by_key(keys, values, np.add)
            return pa.table({"key": keys.view(np.int64), "amount": totals})

        return partials.groupBy("bucket").applyInArrow(
            sum_bucket, "key BIGINT, amount BIGINT"
        )

    def answers_from(self, totals: DataFrame, partials: DataFrame) -> DataFrame:
        """Look up each shard's keys in ``totals`` and return the matches as packed rows."""

        def join_bucket(bucket: pa.Table, lookup: pa.Table) -> pa.Table:
            shards, keys, _ = self._unpack(bucket)
            matched, indices = _lookup_keys(
                keys, np.asarray(lookup["key"]).view(np.uint64)
            )
            return self._pack(
                shards[matched], keys[matched], np.asarray(lookup["amount"])[indices]
            )

        bucket = F.shiftrightunsigned("key", self.key_bits - self.bucket_bits).cast(
            "int"
        )
        lookup = totals.withColumn("bucket", bucket).groupBy("bucket")
        return (
            partials.groupBy("bucket")
            .cogroup(lookup)
            .applyInArrow(join_bucket, PARCELS_SCHEMA)
        )

    def read(
        self, packed: pa.Table, hashes: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Look up ``hashes`` in a shard's packed results, using ``default`` for missing keys."""
        _, keys, values = self._unpack(packed)
        matched, indices = _lookup_keys(self._keys(hashes), keys)
        result = np.full(len(hashes), default, np.int64)
        result[matched] = values[indices]
        return result

    def _answers(
        self, partials: DataFrame, ufunc: np.ufunc, should_emit: Callable
    ) -> DataFrame:
        def merge_partials(bucket: pa.Table) -> pa.Table:
            shards, keys, values = self._unpack(bucket)
            _, aggregates, group_ids = reduce_by_key(keys, values, ufunc)
            mask = should_emit(aggregates[group_ids], values)
            return self._pack(shards[mask], keys[mask], aggregates[group_ids[mask]])

        return partials.groupBy("bucket").applyInArrow(merge_partials, PARCELS_SCHEMA)

    @property
    def _shipped_type(self) -> type:
        return np.uint32 if self.key_bits - self.bucket_bits <= 32 else np.uint64

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> (64 - self.key_bits)

    def _pack(
        self, shards: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.Table:
        """Pack each run of entries with the same shard and bucket into one row."""
        buckets = (keys >> (self.key_bits - self.bucket_bits)).view(np.int64)
        runs = run_offsets(buckets << 32 | shards)
        return pa.table(
            {
                "shard": shards[runs[:-1]].astype(np.int32),
                "bucket": buckets[runs[:-1]].astype(np.int32),
                "keys": Ragged(keys.astype(self._shipped_type), runs).to_binary(),
                "amounts": Ragged(values, runs).to_binary(),
            }
        )

    def _unpack(self, packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack rows into parallel arrays of shard ids, keys and values."""
        raw_keys = Ragged.of_binary(packed["keys"], self._shipped_type)
        buckets = np.asarray(packed["bucket"]).astype(np.uint64)
        keys = np.repeat(
            buckets << (self.key_bits - self.bucket_bits), raw_keys.lengths
        )
        shards = np.repeat(np.asarray(packed["shard"]), raw_keys.lengths)
        return (
            shards,
            keys | raw_keys.values,
            Ragged.of_binary(packed["amounts"], np.int64).values,
        )


def get_shard_id(rows: pa.Table) -> int:
    """Return the shard id of the rows passed to a ``Shards.apply`` callback."""
    return rows["shard"][0].as_py()


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, ufunc: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their aggregated values, and each entry's group index."""
    order = np.argsort(keys)
    groups = Ragged(values[order], run_offsets(keys[order]))
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = groups.owners()
    return keys[order[groups.offsets[:-1]]], groups.reduce(ufunc), group_ids


def _lookup_keys(
    keys: np.ndarray, reference_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``reference_keys``, and their indices there."""
    indices = pc.index_in(keys, pa.array(reference_keys))
    return np.asarray(indices.is_valid()), np.asarray(indices.drop_null())
