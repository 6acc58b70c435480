"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending document frequency, two similar sets must share a shingle in their
prefixes, and must share ``k`` if the prefixes are extended by ``k - 1``. Each document extends its
prefix while the estimated savings in verification outweigh the cost of the longer prefix
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Candidate pairs are generated from
their first match, filtered by prefix overlap, and only then verified against their full sets.

A document's set contains its distinct shingles of lowercased words, compared by 64-bit hash. A text
shorter than the shingle size yields one shingle. A null text or one without words has an empty set
and never matches; rows with a null id never match either. Rows with the same id are treated as one
document with the union of their matches. Columns other than ``doc_id`` and ``text`` are ignored,
long texts are not truncated, and empty input produces no rows.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.ragged import Ragged, text_slices
from barwise.llm.shards import PARCELS_SCHEMA, SHARD_BYTES, Shards, Tally, get_shard_id
from barwise.llm.words import count_shingles
from barwise.operators.components import connected_components, with_component
from barwise.operators.ranking import top_per_group
from barwise.operators.skew import HotKeys, salted_join, find_hot_keys
from barwise.session import reduce_partitions
from barwise.sources.workspace import materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_MAX_MATCHES = 16
_PREFIXES_SCHEMA = "doc_id BIGINT, size BIGINT, matches BIGINT, prefix ARRAY<BIGINT>, shared ARRAY<BIGINT>"


class SimilarPairs(NamedTuple):
    """Self-join result, with identical shingle sets collapsed to one representative."""

    # Maps each ``doc_id`` to its ``representative``, the smallest id with the same set.
    members: DataFrame
    # Pairs of similar representatives, ``doc_a`` < ``doc_b``, and their ``similarity``.
    pairs: DataFrame


class _PrefixIndex(NamedTuple):
    sizes: DataFrame
    members: DataFrame
    # For each representative that may have a match: its set ``size``, the shingles ``shared`` with
    # any other (rarest first), their ``prefix``, and the required number of prefix ``matches``.
    prefixes: DataFrame
    # Skewed join keys: shingles that occur in enough prefixes to need salting.
    hot_shingles: HotKeys
    threshold: Fraction


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Large near-duplicate groups produce many pairs; ``find_similar_groups`` avoids enumerating them.
    """
    index = _build_index(docs, threshold, shingle_words, shard_bytes)
    singleton_groups = index.prefixes.withColumn("group", F.col("doc_id"))
    edges = _verify_candidates(index, _matches_between_groups(index, singleton_groups))
    pairs = edges.groupBy("doc_a", "doc_b").agg(F.max("similarity").alias("similarity"))
    return SimilarPairs(index.members, pairs)


def find_similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's min id).

    Candidates are verified in two passes. The first compares each document only with the most
    central document for each of its prefix shingles, which clusters near duplicates at linear cost.
    The second verifies all candidate pairs not yet connected, so the components are exact.
    """
    index = _build_index(docs, threshold, shingle_words, shard_bytes)
    leader_edges = _verify_candidates(index, _matches_with_leaders(index))
    initial_roots = connected_components(leader_edges.select("doc_a", "doc_b"))
    grouped = with_component(
        index.prefixes.drop("shared"), "doc_id", initial_roots, "group"
    )
    cross_edges = _verify_candidates(index, _matches_between_groups(index, grouped))
    duplicates = index.members.where(F.col("doc_id") != F.col("representative"))
    roots = connected_components(
        cross_edges.select("doc_a", "doc_b").union(initial_roots).union(duplicates)
    )
    return with_component(index.sizes, "doc_id", roots, "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, keep the one whose text sorts last. All null-id rows are kept.
    """
    groups = find_similar_groups(docs, threshold, shingle_words)
    root_ids = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    root_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        root_ids, "doc_id", "left_semi"
    )
    deduplicated = top_per_group(root_docs, ["doc_id"], [F.desc("row.text")], 1).select(
        "row.*"
    )
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def choose_match_count(frequencies: np.ndarray, min_overlap: int) -> int:
    """Return the lowest-cost prefix match count, given a set's ascending shingle frequencies.

    Each prefix shingle collides with every other document containing it. Collisions of the shortest
    prefix estimate the number of candidates, each of which needs a prefix comparison. At most one
    in ``k`` collisions of the prefix for ``k`` matches leads to verification of the full set.
    """
    size = len(frequencies)
    max_misses = len(frequencies) - min_overlap
    collisions = np.cumsum(frequencies - 1.0)[max_misses:][:_MAX_MATCHES]
    matches = np.arange(1, len(collisions) + 1)
    verifications = np.minimum(collisions / matches, collisions[0])
    return int(
        matches[
            np.argmin(collisions[0] * (max_misses + matches) + size * verifications)
        ]
    )


def _build_index(
    docs: DataFrame, threshold: float, shingle_words: int, shard_bytes: int
) -> _PrefixIndex:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word.")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    shards = Shards.of(docs.select(F.col("doc_id").cast("long"), "text"), shard_bytes)
    digests = materialise(_set_digests(shards.rows, shingle_words))
    valid_docs = digests.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = valid_docs.groupBy("digest").agg(
        F.min("doc_id").alias("representative"),
        F.min_by("shard", "doc_id").alias("shard"),
    )
    representatives = materialise(reduce_partitions(representatives))
    # Rows are narrow on both sides, so AQE can split a partition skewed by many duplicates.
    members = valid_docs.join(representatives, "digest").select(
        "doc_id", "representative"
    )
    prefixes = _adaptive_prefixes(
        shards, representatives.drop("digest"), exact_threshold, shingle_words
    )
    prefixes = materialise(prefixes.withColumn("n_shared", F.size("shared")))
    hot_keys = find_hot_keys(_postings(prefixes), ["shingle"])
    return _PrefixIndex(
        digests.select("doc_id", "n_shingles"),
        members,
        prefixes,
        hot_keys,
        exact_threshold,
    )


def _set_digests(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and 128-bit digest of each row's shingle set, for exact deduplication."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets, _ = count_shingles(batch["text"], shingle_words)
            digests = pa.array(
                [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
            )
            columns = [batch["shard"], batch["doc_id"], sets.lengths, digests]
            yield pa.record_batch(columns, ["shard", "doc_id", "n_shingles", "digest"])

    return docs.mapInArrow(
        compute_digests, "shard INT, doc_id BIGINT, n_shingles BIGINT, digest BINARY"
    )


def _adaptive_prefixes(
    shards: Shards, representatives: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compute shingle document frequencies over the representatives and select their prefixes."""
    tally = Tally.compact(shards.count)

    def get_shingle_sets(
        rows: pa.Table, shard_reps: pa.Table
    ) -> tuple[list[int], Ragged]:
        rows = rows.filter(
            pc.is_in(rows["doc_id"], shard_reps["representative"].combine_chunks())
        )
        return (
            rows["doc_id"].to_pylist(),
            count_shingles(rows["text"], shingle_words)[0],
        )

    def count_shard_shingles(rows: pa.Table, shard_reps: pa.Table) -> pa.Table:
        return tally.counts(
            get_shard_id(rows), get_shingle_sets(rows, shard_reps)[1].values
        )

    def select_prefixes(
        rows: pa.Table, shard_reps: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        doc_ids, sets = get_shingle_sets(rows, shard_reps)
        doc_freqs = sets.holding(tally.read(global_counts, sets.values, default=1))
        records = []
        for doc_id, hashes, frequencies in zip(
            doc_ids, sets.rows(), doc_freqs.rows(), strict=True
        ):
            size = len(hashes)
            n_unshared = np.count_nonzero(frequencies == 1)
            min_overlap = max(math.ceil(threshold * size), 1)
            if size - n_unshared < min_overlap:
                continue
            order = np.argsort(frequencies, kind="stable")
            matches = choose_match_count(frequencies[order], min_overlap)
            shared = hashes[order[n_unshared:]].view(np.int64)
            prefix = shared[: len(shared) - min_overlap + matches]
            records.append((doc_id, size, matches, prefix, shared))
        int_type = pa.int64()
        list_type = pa.list_(pa.int64())
        row_type = pa.struct(
            dict(
                doc_id=int_type,
                size=int_type,
                matches=int_type,
                prefix=list_type,
                shared=list_type,
            )
        )
        return pa.Table.from_struct_array(pa.array(records, row_type))

    frequencies = tally.repeats(
        shards.apply(count_shard_shingles, PARCELS_SCHEMA, representatives)
    )
    return shards.apply(select_prefixes, _PREFIXES_SCHEMA, representatives, frequencies)


def _postings(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode prefixes into one posting per ``shingle`` that could be a first match.

    ``holder`` describes the document; its ``rest`` counts the shingles from this position onward.
    """
    min_prefix = F.slice(
        "prefix", 1, (F.size("prefix") - F.col("matches") + 1).cast("int")
    )
    exploded = prefixes.select("*", F.posexplode(min_prefix).alias("place", "shingle"))
    n_remaining = (F.col("n_shared") - F.col("place")).cast("long").alias("rest")
    return exploded.select(
        "shingle", F.struct("doc_id", "size", n_remaining, *extra_cols).alias("holder")
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with the given overlap and summed size meet the Jaccard threshold."""
    p, q = threshold.as_integer_ratio()
    return (p + q) * overlap >= p * size_sum


def _passes_positional_filter(a: str, b: str, threshold: Fraction) -> Column:
    """Check whether two documents could meet the threshold if this shingle is their first match."""
    a, b = F.col(a), F.col(b)
    return _meets_threshold(
        F.least(a["rest"], b["rest"]), a["size"] + b["size"], threshold
    )


def _matches_with_leaders(index: _PrefixIndex) -> DataFrame:
    """Pair each posting with its shingle's leader, which has the lowest share of rarer shingles."""
    postings = _postings(index.prefixes)
    threshold = index.threshold
    leader_order = [
        F.desc(F.col("holder.rest") / F.col("holder.size")),
        F.asc("holder.doc_id"),
    ]
    leaders = top_per_group(postings, ["shingle"], leader_order, 1)
    leaders = leaders.select("shingle", F.col("holder").alias("other"))
    candidates = salted_join(
        postings, leaders, ["shingle"], "holder.doc_id", hot=index.hot_shingles
    )
    ids_differ = F.col("holder.doc_id") != F.col("other.doc_id")
    return candidates.where(
        ids_differ & _passes_positional_filter("holder", "other", threshold)
    )


def _matches_between_groups(index: _PrefixIndex, prefixes: DataFrame) -> DataFrame:
    """Find all candidate first matches between documents with different ``group`` values.

    Most pairs in a posting list are never generated. One document must be outside the shingle's
    largest group, and it is first joined only with the best posting for each set size, to prune
    the sizes that cannot meet the threshold.
    """
    postings = _postings(prefixes, "group")
    hot_keys = index.hot_shingles
    threshold = index.threshold
    group_sizes = postings.groupBy("shingle", "holder.group").count()
    shingle_stats = group_sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.count("*").alias("n_groups"),
    )
    shingle_stats = shingle_stats.where(F.col("n_groups") > 1).drop("n_groups")
    postings = salted_join(
        postings, shingle_stats, ["shingle"], "holder.doc_id", hot=hot_keys
    )
    postings = materialise(reduce_partitions(postings))

    sized_postings = postings.select("shingle", "holder.size", "holder")
    best = F.struct("size", F.max("holder.rest").alias("rest")).alias("best")
    best_per_size = sized_postings.groupBy("shingle", "size").agg(best)
    minority_postings = postings.where(F.col("holder.group") != F.col("largest"))
    minority_postings = minority_postings.select(
        "shingle", F.col("holder").alias("other")
    )
    probes = salted_join(
        minority_postings, best_per_size, ["shingle"], "other.doc_id", hot=hot_keys
    )
    probes = probes.where(_passes_positional_filter("best", "other", threshold)).drop(
        "best"
    )
    candidates = salted_join(
        sized_postings, probes, ["shingle", "size"], spread_by="holder.doc_id"
    )
    groups_differ = F.col("holder.group") != F.col("other.group")
    return candidates.where(
        groups_differ & _passes_positional_filter("holder", "other", threshold)
    )


def _verify_candidates(index: _PrefixIndex, candidates: DataFrame) -> DataFrame:
    """Return the ``holder``/``other`` pairs that meet the threshold, with their similarity."""
    pairs, hot_keys = _candidate_pairs(candidates)
    filtered_pairs = _filter_by_prefix_overlap(index, pairs, hot_keys)
    joined = _join_index_fields(filtered_pairs, index, hot_keys, "a", "size", "shared")
    overlap = F.col("overlap")
    size_sum = F.col("a.size") + F.col("b.size")
    n_common = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    edges = joined.withColumn("overlap", n_common).where(
        _meets_threshold(overlap, size_sum, index.threshold)
    )
    return edges.select(
        "doc_a", "doc_b", (overlap / (size_sum - overlap)).alias("similarity")
    )


def _candidate_pairs(candidates: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the distinct (``doc_a``, ``doc_b``) pairs and the document ids that are hot keys."""
    id_cols = ("holder.doc_id", "other.doc_id")
    pairs = candidates.select(
        F.least(*id_cols).alias("doc_a"), F.greatest(*id_cols).alias("doc_b")
    ).distinct()
    pairs = materialise(reduce_partitions(pairs))
    return pairs, find_hot_keys(
        pairs.select(F.explode(F.array(pairs.columns)).alias("doc")), ["doc"]
    )


def _filter_by_prefix_overlap(
    index: _PrefixIndex, pairs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Keep pairs with the required prefix overlap. Only these carry set ``b`` to the next join."""
    with_a = _join_index_fields(pairs, index, hot_keys, "a", "matches", "prefix")
    joined = _join_index_fields(
        with_a, index, hot_keys, "b", "matches", "prefix", "size", "shared"
    )
    n_matches = F.size(F.array_intersect("a.prefix", "b.prefix"))
    filtered_pairs = joined.where(n_matches >= F.least("a.matches", "b.matches"))
    return filtered_pairs.select(
        "doc_a", "doc_b", F.struct("b.size", "b.shared").alias("b")
    )


def _join_index_fields(
    pairs: DataFrame, index: _PrefixIndex, hot_keys: HotKeys, side: str, *fields: str
) -> DataFrame:
    """Join the index ``fields`` for one side of each pair, as a struct named after ``side``."""
    join_key, salt_col = ("doc_a", "doc_b") if side == "a" else ("doc_b", "doc_a")
    entries = index.prefixes.select(
        F.col("doc_id").alias(join_key), F.struct(*fields).alias(side)
    )
    return salted_join(pairs, entries, [join_key], salt_col, hot=hot_keys)
