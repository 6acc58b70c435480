"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).

A fingerprint depends only on the text, so ids, duplicate rows and other columns do not affect it.
Empty input produces no fingerprints, pairs or clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.ragged import Ragged, text_slices
from barwise.llm.words import count_shingles
from barwise.operators.components import connected_components, with_component
from barwise.operators.panel import union_all
from barwise.operators.skew import salted_join, find_hot_keys, with_shard_count
from barwise.sources.workspace import materialise

BITS = 64
SHINGLE_WORDS = 5
RADIUS = 3
BUCKET_SIZE = 1024

# Maps each byte value to the signs of its eight bits: +1 if set, -1 otherwise.
_BYTE_BIT_SIGNS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
_BUCKET_KEY_COLUMNS = ["mask", "key"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text. Similar texts differ in few bits.

    Terms are shingles of lower-cased words; a text shorter than one shingle is a single term. A
    term that occurs ``n`` times has weight ``1 + floor(log2(n))``, so that one repeated line cannot
    dominate. Ties produce a 0 bit, so a null text or one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            terms, counts = count_shingles(texts, shingle_words)
            yield pa.array(
                _compute_simhash(terms, weights=np.frexp(counts)[1].astype(np.float64))
            )

    return simhash(text)


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: about 0.5 for unrelated texts."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_hex(value: Column) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), BITS // 4, "0")


def find_near_pairs(
    df: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of distinct non-null ``fingerprint`` values at most ``radius`` bits apart.

    The result has ``fingerprint_a`` < ``fingerprint_b`` and their Hamming ``distance``.

    When split into ``radius + 1`` blocks, such a pair must match on at least one block. One table
    is therefore built per block, keyed on that block, and only fingerprints with equal keys are
    compared. Buckets larger than ``bucket_size`` are split recursively on the bits not yet in their
    key. This loses no pairs, and the keys get longer as the corpus grows.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError("The radius must be from 0 to log2(bucket_size).")
    pending = (
        df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
        .dropna()
        .distinct()
    )
    bounded_dfs = []
    while True:
        entries = materialise(_block_tables(pending, radius + 1))
        hot_keys = find_hot_keys(entries, _BUCKET_KEY_COLUMNS, bucket_size)
        with_counts = with_shard_count(entries, _BUCKET_KEY_COLUMNS, hot_keys)
        bounded_dfs.append(with_counts.where(F.col("n_shards") == 1))
        oversized = with_counts.where(F.col("n_shards") > 1)
        if oversized.isEmpty():
            break
        pending = oversized.select("fingerprint", "mask").distinct()
    members = F.collect_set("fingerprint").alias("members")
    buckets = union_all(bounded_dfs).groupBy(*_BUCKET_KEY_COLUMNS).agg(members)
    return _pairs_within_radius(
        buckets.where(F.size("members") > 1).select("members"), radius
    ).distinct()


def with_near_duplicate_class(
    df: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each row's near-duplicate cluster.

    Clusters are connected components, with edges between fingerprints at most ``radius`` bits
    apart. ``df`` must have ``doc_id`` and ``fingerprint``, and is scanned more than once. Identical
    fingerprints are deduplicated before the search and never paired. All rows are preserved: a row
    with a null fingerprint forms its own cluster, and a row with a null id joins its fingerprint's
    cluster, if one exists. An existing ``class_id`` is replaced.
    """
    df = df.drop("class_id")
    non_null = df.select("fingerprint", F.col("doc_id").cast("long")).dropna()
    min_ids = materialise(
        non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = (
        find_near_pairs(min_ids, radius, bucket_size)
        .join(min_ids.toDF("fingerprint_a", "doc_a"), "fingerprint_a")
        .join(min_ids.toDF("fingerprint_b", "doc_b"), "fingerprint_b")
    )
    components = connected_components(edges.select("doc_a", "doc_b"))
    clusters = with_component(min_ids, "doc_id", components, "root").drop("doc_id")
    packed = df.select("fingerprint", "doc_id", F.struct("*").alias("row"))
    joined = salted_join(
        packed, clusters, ["fingerprint"], spread_by="doc_id", how="left"
    )
    return joined.select("row.*", F.coalesce("root", "doc_id").alias("class_id"))


def _compute_simhash(terms: Ragged, weights: np.ndarray) -> np.ndarray:
    """Compute each text's SimHash one byte at a time. Integer weights keep the sums exact."""
    n_texts = len(terms.lengths)
    bin_offsets = terms.owners() * 256
    result = np.empty((n_texts, 8), np.uint8)
    for byte_index, byte in enumerate(terms.values.view(np.uint8).reshape(-1, 8).T):
        byte_weights = np.bincount(bin_offsets + byte, weights, n_texts * 256).reshape(
            -1, 256
        )
        result[:, byte_index] = np.packbits(
            byte_weights @ _BYTE_BIT_SIGNS > 0, bitorder="little"
        )
    return result.view(np.int64).ravel()


def _block_tables(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Explode each fingerprint into ``n_blocks`` rows, each adding one block to its ``mask``."""

    def extend_mask(mask: int) -> list[int]:
        unused = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        bounds = [len(unused) * block // n_blocks for block in range(n_blocks + 1)]
        return [
            mask + sum(unused[bounds[block] : bounds[block + 1]])
            for block in range(n_blocks)
        ]

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unique, inverse = np.unique(
                np.asarray(batch["mask"]).view(np.uint64), return_inverse=True
            )
            extended = np.array(
                [extend_mask(mask) for mask in unique.tolist()], np.uint64
            )
            masks = extended[inverse].ravel().view(np.int64)
            values = np.repeat(np.asarray(batch["fingerprint"]), n_blocks)
            yield pa.record_batch(
                {"fingerprint": values, "mask": masks, "key": values & masks}
            )

    return entries.mapInArrow(
        explode_blocks, "fingerprint BIGINT, mask BIGINT, key BIGINT"
    )


def _pairs_within_radius(buckets: DataFrame, radius: int) -> DataFrame:
    """Return the pairs of ``members`` at most ``radius`` bits apart in each bounded bucket."""

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = Ragged.of_lists(batch["members"])
            values = members.values
            positions = members.places()
            right_indices = np.arange(len(values))
            for lag in range(1, members.lengths.max(initial=0)):
                right_indices = right_indices[positions[right_indices] >= lag]
                a = values[right_indices - lag]
                b = values[right_indices]
                distance = np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int32)
                if (within_radius := distance <= radius).any():
                    a, b = a[within_radius], b[within_radius]
                    columns = [
                        np.minimum(a, b),
                        np.maximum(a, b),
                        distance[within_radius],
                    ]
                    yield pa.record_batch(
                        columns, ["fingerprint_a", "fingerprint_b", "distance"]
                    )

    return buckets.mapInArrow(
        compare_members, "fingerprint_a BIGINT, fingerprint_b BIGINT, distance INT"
    )
