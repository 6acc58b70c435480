"""Tests that the Jaccard join finds the same pairs and groups as a brute-force comparison."""

import random

import numpy as np
import pytest

from barwise.llm import jaccard, queries
from barwise.operators.components import connected_components, with_component
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    brute_force_jaccard_pairs,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    make_shingles,
    find_connected_components,
)
from tests.support import get_sample_dir


def expected_groups(rows, percent=75, width=5):
    roots = find_connected_components(brute_force_jaccard_pairs(rows, percent, width))
    return sort_rows(
        (n, len(set(make_shingles(text, width))), roots.get(n, n)) for n, text in rows
    )


def make_near_duplicate_texts(n_rows: int) -> list[tuple[int, str]]:
    """Generate texts by slightly editing earlier ones, so many pairs lie near any threshold."""
    rng = random.Random(3)
    texts = [
        make_random_words(seed, rng.randint(1, 30), n_distinct=60) for seed in range(15)
    ]
    while len(texts) < n_rows:
        sampled_words = [word for word in rng.choice(texts) if rng.random() > 0.15]
        texts.append(
            sampled_words
            + make_random_words(len(texts), rng.randint(0, 5), n_distinct=60)
        )
    return list(
        zip(
            rng.sample(range(-n_rows, n_rows), n_rows),
            map(" ".join, texts),
            strict=True,
        )
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, percent):
    rows = make_near_duplicate_texts(400)
    result = jaccard.find_similar_pairs(
        make_documents_df(spark, rows), percent / 100, 1, shard_bytes=2000
    )
    canonical_ids = {}
    for doc_id, text in sorted(rows):
        canonical_ids.setdefault(frozenset(text.split()), doc_id)
    expected_members = [
        (n, canonical_ids[frozenset(text.split())]) for n, text in rows if text
    ]
    assert collect_sorted_rows(result.members) == sort_rows(expected_members)
    expected_pairs = brute_force_jaccard_pairs(
        sorted(row for row in rows if row[0] in canonical_ids.values()), percent, 1
    )
    assert collect_sorted_rows(result.pairs.select("doc_a", "doc_b")) == sort_rows(
        expected_pairs
    )


def test_groups_include_transitive_matches(spark):
    rows = make_near_duplicate_texts(600)
    result_df = jaccard.find_similar_groups(
        make_documents_df(spark, rows), 0.7, 1, shard_bytes=2000
    )
    assert collect_sorted_rows(result_df) == expected_groups(rows, 70, 1)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(seed: int, n_words: int) -> str:
        return " ".join(make_random_words(seed, n_words))

    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, make_text(1, 104)),
            (21, make_text(1, 79)),
            (22, make_text(2, 104)),
            (23, make_text(2, 78)),
        ],
        *[(30, make_text(3, 200_000)), (31, make_text(3, 199_000).upper())],
        *[
            (None, make_text(1, 104)),
            (40, make_text(4, 9)),
            (40, make_text(4, 9)),
            (41, ""),
            (42, None),
        ],
        *[
            (50, make_text(5, 9)),
            (51, make_text(6, 9)),
            (52, make_text(5, 9)),
            (52, make_text(6, 9)),
        ],
    ]
    docs_df = make_documents_df(
        spark, rows, "shard", "component_id", "n_shingles", "digest", "row"
    )
    actual = collect_sorted_rows(jaccard.find_similar_groups(docs_df))
    assert actual == expected_groups(rows)
    groups = {doc_id: group for doc_id, _, group in actual}
    assert [groups[n] for n in (4, 21, 23, 31, 41, 51, None)] == [
        3,
        20,
        23,
        30,
        41,
        50,
        None,
    ]


def test_pair_count_stays_linear_with_large_group_near_misses_and_shared_template(
    spark,
):
    base = make_random_words(1, 120)
    template = make_random_words(2, 84)
    n = 1500
    near_duplicates = [
        [*base[: k % 120], f"edit{k}", *base[k % 120 + 1 :]] for k in range(n)
    ]
    templated = [template + make_random_words(10 + k, 20) for k in range(n)]
    near_misses = [
        base[:103] + [f"end{k}-{position}" for position in range(17)] for k in range(n)
    ]
    docs_df = make_documents_df(
        spark, enumerate(map(" ".join, near_duplicates + templated + near_misses))
    )
    index = jaccard._build_index(docs_df, 0.75, 5, jaccard.SHARD_BYTES)
    initial_pairs_df = jaccard._verify_candidates(
        index, jaccard._matches_with_leaders(index)
    )
    assert initial_pairs_df.count() < 10 * n
    components_df = connected_components(initial_pairs_df.select("doc_a", "doc_b"))
    assert collect_sorted_rows(components_df) == sort_rows((k, 0) for k in range(1, n))
    grouped_df = with_component(index.prefixes, "doc_id", components_df, "group")
    assert jaccard._matches_between_groups(index, grouped_df).count() == 0


def test_prefix_overlap_filter_prunes_most_false_positives(spark):
    rows = [
        (n, " ".join(make_random_words(n, 80, n_distinct=3000))) for n in range(300)
    ]
    index = jaccard._build_index(
        make_documents_df(spark, rows), 0.75, 1, jaccard.SHARD_BYTES
    )
    singletons_df = index.prefixes.withColumn("group", index.prefixes["doc_id"])
    candidates_df, hot_docs = jaccard._candidate_pairs(
        jaccard._matches_between_groups(index, singletons_df)
    )
    filtered_df = jaccard._filter_by_prefix_overlap(index, candidates_df, hot_docs)
    assert (
        candidates_df.count() > 1000
        and filtered_df.count() < candidates_df.count() / 10
    )


def test_prefix_extends_while_shingles_are_rare():
    rare, common = np.full(400, 2), np.full(400, 5000)
    assert jaccard.choose_match_count(np.r_[rare[:101], common[:299]], 300) == 1
    assert jaccard.choose_match_count(np.r_[rare[:104], common[:296]], 300) == 4
    assert jaccard.choose_match_count(rare, 300) > 8
    assert jaccard.choose_match_count(rare[:1], 1) == 1


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert (
        collect_sorted_rows(jaccard.find_similar_groups(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_similar_groups(make_documents_df(spark, []), threshold=0)


def test_job_matches_reference_on_sample_data(spark):
    expected = expected_groups(load_sample_rows("documents", "doc_id", "text"))
    assert (
        collect_sorted_rows(
            queries.near_duplicate_groups(spark, get_sample_dir("sf0.01"))
        )
        == expected
    )
