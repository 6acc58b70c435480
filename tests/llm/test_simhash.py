"""Tests that fingerprints match a weighted SimHash and block tables find all near duplicates."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwise.llm import simhash
from barwise.llm.words import hash_shingles, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_random_words,
    collect_sorted_rows,
    find_connected_components,
)
from tests.support import make_df

FINGERPRINT_SCHEMA = "doc_id BIGINT, fingerprint BIGINT"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    word_hashes = split_words(pa.array([text], pa.string()), lower_case=True).hashes()
    term_counts = Counter(hash_shingles(word_hashes, 5).values.tolist())
    votes = (
        sum(
            count.bit_length() * (1 if term >> bit & 1 else -1)
            for term, count in term_counts.items()
        )
        for bit in range(64)
    )
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints(n: int) -> list[int]:
    """Generate fingerprints within a few bits of random centres, with a third in one cluster."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(n // 10)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(n)
    )
    assigned_centres = [rng.choice(centres) if k % 3 else centres[0] for k in range(n)]
    return [
        to_signed_int64(centre ^ mask)
        for centre, mask in zip(assigned_centres, flip_masks, strict=True)
    ]


def brute_force_hamming_pairs(fingerprints: list[int], radius: int) -> list[tuple]:
    pairs = (
        (a, b, ((a ^ b) % 2**64).bit_count())
        for a, b in combinations(sorted(set(fingerprints)), 2)
    )
    return [pair for pair in pairs if pair[2] <= radius]


def test_fingerprints_match_reference_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(make_random_words(1, 400, 3)),
        "a b c d e f",
        "a b c d e " * 300_000 + "z",
    ]
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    result_df = make_documents_df(spark, rows, "fingerprint").select(
        "doc_id", simhash.fingerprint("text")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    assert (
        reference_simhash(None)
        == reference_simhash(" ")
        == 0
        != reference_simhash("one")
        == reference_simhash("ONE")
    )


def test_similarity_decreases_as_more_text_changes(spark):
    base_words = make_random_words(1, 4000)
    other_words = make_random_words(2, 4000)
    rows = enumerate(
        " ".join(base_words[n:] + other_words[:n]) for n in (0, 40, 1000, 4000)
    )
    base_fingerprint = simhash.fingerprint(F.lit(" ".join(base_words)))
    similarity_col = simhash.hamming_similarity(
        simhash.fingerprint("text"), base_fingerprint
    )
    similarity_df = make_documents_df(spark, rows).select("doc_id", similarity_col)
    identical, slightly_changed, quarter_changed, unrelated = (
        similarity for _, similarity in collect_sorted_rows(similarity_df)
    )
    assert (
        1 == identical >= slightly_changed > 0.88 > quarter_changed > 0.65 > unrelated
    )


@pytest.mark.parametrize(("radius", "bucket_size"), [(0, 8), (3, 64), (6, 1024)])
def test_block_tables_find_every_pair_with_skewed_buckets(spark, radius, bucket_size):
    fingerprints = make_clustered_fingerprints(900)
    df = make_df(spark, [*enumerate(fingerprints)], FINGERPRINT_SCHEMA)
    pairs_df = simhash.find_near_pairs(df, radius, bucket_size)
    assert collect_sorted_rows(pairs_df) == sort_rows(
        brute_force_hamming_pairs(fingerprints, radius)
    )


def test_classes_match_connected_components_and_preserve_edge_case_rows(spark):
    fingerprints = make_clustered_fingerprints(300) + [7] * 2000
    first_doc_ids = {
        fingerprint: doc_id
        for doc_id, fingerprint in reversed([*enumerate(fingerprints)])
    }
    roots = find_connected_components(
        (first_doc_ids[a], first_doc_ids[b])
        for a, b, _ in brute_force_hamming_pairs(fingerprints, 3)
    )
    rows = [
        *enumerate(fingerprints),
        (0, fingerprints[0]),
        (None, 7),
        (9000, None),
        (None, None),
    ]
    name_collision_df = make_df(spark, rows, FINGERPRINT_SCHEMA).withColumns(
        dict.fromkeys(["root", "row", "salt", "class_id"], F.lit(0))
    )
    exact_classes = (
        (doc_id, fingerprint, first_doc_ids.get(fingerprint, doc_id))
        for doc_id, fingerprint in rows
    )
    expected = (
        (doc_id, fingerprint, 0, 0, 0, roots.get(class_id, class_id))
        for doc_id, fingerprint, class_id in exact_classes
    )
    assert collect_sorted_rows(
        simhash.with_near_duplicate_class(name_collision_df)
    ) == sort_rows(expected)


def test_empty_input(spark):
    docs_df = make_documents_df(spark, []).withColumn(
        "fingerprint", simhash.fingerprint("text")
    )
    assert collect_sorted_rows(simhash.with_near_duplicate_class(docs_df)) == []
