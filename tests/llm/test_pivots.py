"""Tests that pivot search matches brute force and prunes most pairs on clustered vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import pivots, queries
from tests.llm.support import sort_rows, collect_sorted_rows, load_sample_rows
from tests.support import make_df, get_sample_dir


def brute_force_top_k(
    query_vectors: dict, candidates: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        neg_scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not skip_own_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sort_rows(results)


def vectors(spark, rows, element_type="BIGINT"):
    return make_df(spark, list(rows), f"vec_id BIGINT, embedding ARRAY<{element_type}>")


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_ties_and_duplicates_across_small_blocks(spark, skip_own_id):
    candidates = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (600, 3)).tolist(), -100)
    )
    candidates |= {1000 + n: [2, 2, 2] for n in range(300)}
    query_vectors = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 7 == 0
    }
    input_dfs = (vectors(spark, side.items()) for side in (query_vectors, candidates))
    result_df = pivots.top_inner_products(*input_dfs, 4, skip_own_id, block_rows=50)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_vectors, candidates, 4, skip_own_id
    )


def test_clustered_vectors_need_few_evaluations():
    rng = np.random.default_rng(2)
    points = rng.normal(0, 100, (40, 24)).repeat(100, axis=0) + rng.normal(
        size=(4000, 24)
    )
    pivot_distances = pivots.distances_to(
        pivots.select_farthest_pivots(points, 32), points
    )
    block = pivots.Block(np.arange(4000), points, pivot_distances)
    result = pivots.search_block(
        pivots.Block(*(column[::40] for column in block)), block, 5, False
    )
    top_k = np.argsort(-points[::40] @ points.T)[:, :5]
    expected = {(40 * query, row) for query, rows in enumerate(top_k) for row in rows}
    assert set(zip(result.query_ids, result.ids, strict=True)) == expected
    assert result.n_evaluated < 0.1 * 100 * 4000


def test_clustered_queries_skip_most_blocks(spark, monkeypatch):
    def search_spy(cells, visits, *args):
        visit_fractions.append(
            visits.count() / len(query_vectors) / sum(cells.n_blocks)
        )
        return original_search(cells, visits, *args)

    rng = np.random.default_rng(3)
    original_search = pivots._Cells.search
    visit_fractions = []
    centres = rng.integers(-99, 99, (25, 24)).repeat(40, axis=0)
    candidates = dict(enumerate((centres + rng.integers(0, 3, centres.shape)).tolist()))
    query_vectors = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 10 == 0
    }
    monkeypatch.setattr(pivots._Cells, "search", search_spy)
    input_dfs = (vectors(spark, side.items()) for side in (query_vectors, candidates))
    result_df = pivots.top_inner_products(*input_dfs, 3, block_rows=25)
    assert (
        collect_sorted_rows(result_df)
        == brute_force_top_k(query_vectors, candidates, 3)
        and sum(visit_fractions) < 0.15
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [0.5, -0.001],
        2: [0.0, 0.0],
        3: [],
        4: [1.0],
        5: [1.0, 2.0, 3.0],
        6: [9.0, 9.0],
    }
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    df = vectors(
        spark,
        [*valid_vectors.items(), *invalid_rows, (6, [9.0, 9.0]), (6, [1.0])],
        "FLOAT",
    )
    df = df.withColumns(
        dict.fromkeys(["score", "rank", "block", "distances"], F.lit("x"))
    )
    df = df.withColumn("embedding", pivots.quantise_vector(F.col("embedding"), 256))
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_rows(
        pivots.top_inner_products(df, df, 9)
    ) == brute_force_top_k(quantised, quantised, 9)


def test_handles_doubles_and_scores_beyond_double_precision(spark):
    double_vectors = {1: [0.5, 0.25], 2: [1.5, -2.0], 3: [0.125, 4.0]}
    df = vectors(spark, double_vectors.items(), "DOUBLE")
    assert collect_sorted_rows(
        pivots.top_inner_products(df, df, 1)
    ) == brute_force_top_k(double_vectors, double_vectors, 1)
    candidates_df = vectors(spark, [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**40, 0])])
    result_df = pivots.top_inner_products(
        vectors(spark, [(0, [2**31, 1])]), candidates_df, 2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**62 + 1),
    ]


def test_empty_inputs(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for input_dfs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert collect_sorted_rows(pivots.top_inner_products(*input_dfs, 5)) == []


def test_job_on_sample_data(spark):
    rows = load_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    candidates = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    expected = brute_force_top_k(
        {vec_id: vector for vec_id, vector in candidates.items() if vec_id % 50 == 0},
        candidates,
        5,
    )
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, get_sample_dir("sf0.1")))
        == expected
    )
