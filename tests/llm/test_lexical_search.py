"""Tests that FP-tree search matches brute-force BM25 ranking while scoring fewer documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm import queries
from barwise.llm.fp_tree import FAN_OUT, FpTree, TopKDocuments, Vectors
from barwise.llm.lexical_search import Bm25, top_documents
from barwise.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_documents_df,
    sort_rows,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    terms_of,
)
from tests.support import get_sample_dir


def brute_force_ranking(
    docs: list[tuple], items: list[tuple], k: int, k1=8, b=75
) -> list[tuple]:
    term_freqs = [
        (n, Counter(terms_of(text)))
        for n, text in docs
        if n is not None and terms_of(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    norms = [
        100 - b + b * counts.total() * n_docs // n_terms for _, counts in term_freqs
    ]
    results = []
    for item_id, text in items:
        idf_weights = [
            (
                term,
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                ),
            )
            for term in terms_of(text)
        ]
        scores = [
            (
                -sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t, w in idf_weights
                    if tf[t]
                ),
                n,
            )
            for (n, tf), norm in zip(term_freqs, norms, strict=True)
        ]
        top_k = sorted(pair for pair in scores if pair[0])[:k]
        results += [
            (item_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, start=1)
        ]
    return sort_rows(results)


def make_vectors(rows: list[dict[int, int]]) -> Vectors:
    terms = Ragged.of_lists(
        pa.array([sorted(row) for row in rows], pa.list_(pa.int32()))
    )
    return Vectors(
        terms, np.array([row[term] for row in rows for term in sorted(row)], np.int32)
    )


def search_and_verify(
    docs: list[dict], norms: list[int], items: list[dict], k: int
) -> TopKDocuments:
    """Search a single tree and check its top-k results against brute-force scoring."""
    doc_ids = np.random.default_rng(0).permutation(len(docs)) - 3
    gain = Bm25().gain
    n_terms = 1 + max(term for row in docs + items for term in row)
    top_k = TopKDocuments(len(items), k)
    tree = FpTree(make_vectors(docs), np.array(norms), doc_ids, n_terms)
    tree.search(make_vectors(items), gain, top_k)
    counts, weights = (
        np.array([[row.get(term, 0) for term in range(n_terms)] for row in rows])
        for rows in (docs, items)
    )
    for item, scores in enumerate(weights @ gain(counts, np.array(norms)[:, None]).T):
        top_indices = [n for n in np.lexsort((doc_ids, -scores))[:k] if scores[n]]
        assert top_k.scores[item].tolist() == [
            *scores[top_indices],
            *[0] * (k - len(top_indices)),
        ]
        assert (
            top_k.doc_ids[item, : len(top_indices)].tolist()
            == doc_ids[top_indices].tolist()
        )
    return top_k


def sparse_vectors(min_size: int):
    return st.dictionaries(st.integers(0, 6), st.integers(1, 3), min_size=min_size)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(sparse_vectors(1), st.integers(25, 27)), min_size=1, max_size=40
    ),
    st.integers(1, 9),
    st.lists(sparse_vectors(0), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_branch_and_bound_matches_brute_force_with_ties(rows, n_copies, items, k):
    docs, norms = zip(*rows * n_copies, strict=True)
    search_and_verify(list(docs), list(norms), items, k)


def test_prunes_branches_for_unrelated_topics():
    rng = random.Random(2)

    def make_topic_vector(topic: int) -> dict[int, int]:
        topic_terms = rng.sample(range(40 + 30 * topic, 70 + 30 * topic), 10)
        return {term: rng.randint(1, 4) for term in (0, 1 + topic, *topic_terms)}

    docs = [make_topic_vector(n % 30) for n in range(3000)]
    items = [make_topic_vector(n) for n in range(30)]
    top_k = search_and_verify(docs, [rng.randint(60, 140) for _ in docs], items, 10)
    assert top_k.n_scored < 0.15 * len(docs) * len(items)


def test_prunes_duplicates_by_doc_id_tiebreak():
    top_k = search_and_verify([{0: 1, 1: 2}] * 5000, [100] * 5000, [{1: 7}], 3)
    assert top_k.n_scored < 20 * FAN_OUT


def test_handles_deep_tree_of_nested_prefixes():
    docs = [dict.fromkeys(range(n), 1) for n in range(1, 1200)]
    search_and_verify(
        docs, [25 + n for n in range(len(docs))], [{0: 1}, {1100: 2, 5: 1}], 4
    )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 3000, "tree_terms": 300}])
def test_edge_case_ranking_is_independent_of_block_and_tree_size(spark, sizes):
    rows = [
        (n - 50, " ".join(make_random_words(n, n % 30, n_distinct=40)))
        for n in range(300)
    ]
    rows += [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2**62, " ".join(make_random_words(1, 200_000, n_distinct=500))),
        (None, "one w1"),
        (1003, "one"),
    ]
    items = [
        (f"q{n}", " ".join(make_random_words(500 + n, 8, n_distinct=45)))
        for n in range(12)
    ]
    items += [(f"odd{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        ("lost", "unheard-of")
    ]
    docs_df = make_documents_df(
        spark, rows, "score", "terms", "length", "item_id"
    ).repartition(3)
    items_df = make_benchmark_df(
        spark, [*items, items[0], ("q1", "a"), (None, "one")], "STRING"
    )
    result_df = top_documents(docs_df, items_df, 5, **sizes)
    assert collect_sorted_rows(result_df) == brute_force_ranking(rows, items, 5)


def test_bm25_matches_hand_computed_score_and_supports_custom_parameters(spark):
    rows = [(1, "Cat cat dog"), (2, "dog"), (3, "?!")]
    items = [(1, "cat, CAT"), (2, "dog cat")]
    docs_df = make_documents_df(spark, rows)
    items_df = make_benchmark_df(spark, items)
    # Two documents contain terms, four in total, so "cat" has an IDF weight of floor(1000 ln 2) and
    # the first document has a length norm of 25 + 112. The query contains the term twice.
    assert collect_sorted_rows(top_documents(docs_df, items_df, 1))[0] == (
        1,
        1,
        1,
        2 * 693 * (2 * 10**9 // 3096),
    )
    result_df = top_documents(docs_df, items_df, 2, Bm25(k1=0, b=100))
    assert collect_sorted_rows(result_df) == brute_force_ranking(
        rows, items, 2, k1=0, b=100
    )


def test_length_norms_do_not_overflow_in_a_huge_corpus():
    norms = Bm25().norms(np.array([10**8]), n_docs=10**11, n_terms=10**14)
    assert norms.tolist() == [25 + 75 * 10**5]


def test_handles_empty_tables_and_rejects_invalid_k(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    items_df = make_benchmark_df(spark, [(1, "some")])
    assert collect_sorted_rows(top_documents(docs_df.limit(0), items_df, 3)) == []
    assert collect_sorted_rows(top_documents(docs_df, items_df.limit(0), 3)) == []
    with pytest.raises(ValueError, match="k must be positive"):
        top_documents(docs_df, items_df, 0)


def test_job_matches_reference_on_sample_data(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    items = load_sample_rows("benchmark", "item_id", "text")
    result_df = queries.benchmark_neighbours(spark, get_sample_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted_rows(result_df) == brute_force_ranking(rows, items, 10)
