"""Tests that packing places every token exactly once and produces nearly full sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwise.llm import packing_plan, queries
from barwise.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_rows,
    load_sample_rows,
    get_tokenizer_path,
)
from tests.support import get_sample_dir

TOKENIZER = "byte_bpe_50k.json"
histograms = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40
).map(lambda counts: np.array([0, *counts]))


def encode_documents(rows: list[tuple]) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    }


def check_pieces(
    pieces: list[tuple], rows: list[tuple], window: int = 1024
) -> list[int]:
    """Assert that the pieces exactly cover the documents and sequences; return sequence sizes."""
    token_ids = encode_documents(rows)
    doc_counts = Counter(doc_id for doc_id, _ in rows)
    sizes = defaultdict(int)
    coverage = {
        doc_id: np.zeros(len(tokens), int) for doc_id, tokens in token_ids.items()
    }
    sorted_pieces = sorted(pieces, key=lambda piece: piece[5:7])
    for (
        doc_id,
        start,
        length,
        checksum,
        n_tokens,
        sequence_id,
        offset,
        *packed,
    ) in sorted_pieces:
        assert length > 0 and start + length <= n_tokens == len(token_ids[doc_id])
        assert offset == sizes[sequence_id]
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert all(
            data == token_ids[doc_id][start : start + length].tobytes()
            for data in packed
        )
        coverage[doc_id][start : start + length] += 1
        sizes[sequence_id] += length
    assert all(
        (counts == doc_counts[doc_id]).all() for doc_id, counts in coverage.items()
    )
    assert list(sizes) == list(range(len(sizes))) and max(sizes.values()) <= window
    return list(sizes.values())


def test_full_combinations_lists_all_ways_to_fill_window():
    expected = {
        (9 - b - c, b, c) for c in range(9) for b in range(c, 9) if 9 - b - c >= b
    }
    assert sorted(map(tuple, packing_plan.full_combinations(9))) == sorted(expected)


@settings(deadline=None)
@given(histograms)
def test_least_squares_meets_optimality_conditions(histogram):
    combinations = packing_plan.full_combinations(len(histogram) - 1)
    matrix = np.array(
        [np.bincount(row, minlength=len(histogram))[1:] for row in combinations]
    )
    repeats = packing_plan.non_negative_least_squares(
        combinations, histogram.astype(float)
    )
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    tolerance = 2e-3 + 2e-6 * histogram.max()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() <= tolerance
        and (neg_gradient[repeats > 0] >= -tolerance).all()
    )


@settings(deadline=None)
@given(histograms)
def test_patterns_use_every_piece_once_and_fit_window(histogram):
    used_counts = np.zeros_like(histogram)
    for lengths, repeats in packing_plan.plan_patterns(histogram):
        assert repeats > 0 and sum(lengths) < len(histogram)
        np.add.at(used_counts, list(lengths), repeats)
    assert used_counts.tolist() == histogram.tolist()


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 1200, 600
    assert packing_plan.plan_patterns(histogram) == [((4, 3, 3), 600)]
    assert sum(repeats for _, repeats in packing_plan.pack_best_fit(histogram)) == 700


def test_packs_edge_case_rows_and_skewed_lengths(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "word " * 300_000, " a" * 1023, " a" * 1024]),
        (None, "no id"),
    ]
    rows += [(3, "one"), *((100 + n, " a" * 600) for n in range(500))]
    docs_df = make_documents_df(spark, rows, "length", "ids", "task", "rank", "offset")
    sizes = check_pieces(collect_sorted_rows(queries.packed_pieces(docs_df)), rows)
    assert min(sizes[:-1]) >= 0.98 * 1024


def test_sequences_contain_whole_documents_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    rows = [(1, " a" * 7), (2, " b" * 10), (3, " c" * 8), (4, " d" * 2)]
    docs_df = make_documents_df(spark, rows)
    pieces_df = pack_documents(
        docs_df, get_tokenizer_path(TOKENIZER), 0, window=12, padding_share=1
    )
    token_ids = {
        doc_id: tokens.tolist() for doc_id, tokens in encode_documents(rows).items()
    }
    actual = collect_sorted_rows(
        assemble_sequences(pieces_df, pad_id=9, window=12).drop("sequence_id")
    )
    assert {
        tuple(doc_ids): (np.frombuffer(data, "<u4").tolist(), lengths)
        for data, doc_ids, lengths in actual
    } == {
        (1,): (token_ids[1], [8]),
        (2,): ([*token_ids[2], 9], [11]),
        (3, 4): (token_ids[3] + token_ids[4], [9, 3]),
    }


def test_empty_input(spark):
    assert (
        collect_sorted_rows(queries.packed_pieces(make_documents_df(spark, []))) == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_on_sample_data(spark, scale):
    rows = load_sample_rows("documents", "doc_id", "text", scale=scale)
    sizes = check_pieces(
        collect_sorted_rows(queries.packed_sequences(spark, get_sample_dir(scale))),
        rows,
    )
    assert np.mean(sizes[:-1]) > 0.995 * 1024
