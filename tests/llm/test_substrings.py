"""Tests that passage deduplication matches a brute-force comparison of all windows."""

import hashlib
from datetime import datetime

import pytest

from barwise.llm import queries
from barwise.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    remove_duplicate_spans,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    words_of,
)
from tests.support import make_df, get_sample_dir


def assert_matches_brute_force(spark, rows, window=13, **options):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    )
    result_rows = collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "passages.n_words", "passages.n_removed")
    )
    expected = [
        (
            doc_id,
            remaining_words,
            len(words_of(text)),
            len(words_of(text)) - len(remaining_words),
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_duplicate_spans(rows, window), strict=True
        )
    ]
    actual = (
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in result_rows
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_difference_cover_is_complete_and_small():
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5
    assert difference_cover(7) == [0, 1, 3]


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    texts = [
        " ".join(
            make_random_words(seed * 2 + side, offset)
            + make_random_words(-seed, length)
            + [f"end{seed}-{side}"]
        )
        for length in (12, 13)
        for seed, offsets in enumerate(
            [(a, b) for a in range(8) for b in range(8)], 10**length
        )
        for side, offset in enumerate(offsets)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))


@pytest.mark.parametrize(
    ("window", "period"), [(13, None), (13, 13), (9, 4), (1, None)]
)
def test_two_word_vocabulary_with_many_random_matches(spark, window, period):
    rows = [
        (n * 7 % 101 - 50, " ".join(make_random_words(n, n, n_distinct=2)))
        for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, window, period=period, shard_bytes=1000)


def test_handles_edge_case_rows_and_heavily_duplicated_passage(spark):
    passage = " ".join(make_random_words(1, 60))
    long_text = " ".join(make_random_words(2, 400_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + n, f"own{n} {passage} tail{n}") for n in range(3000)),
        (100, passage),
        (None, passage),
        (None, passage.upper()),
        (None, passage.upper()),
        (-5, long_text),
        (2**62, f"{long_text[:999_999]} changed {long_text[999_999:]}"),
    ]
    assert_matches_brute_force(spark, rows)


def test_removes_only_repeated_passage_and_preserves_columns(spark):
    timestamp = datetime(2024, 1, 2)
    schema = "shard STRING, doc_id INT, row ARRAY<INT>, text STRING, passages INT, n TIMESTAMP_NTZ"
    texts = ["a b c", " x\n\ny a b\tc\n z\t a b c ", "a b c a b c", None]
    docs_df = make_df(
        spark,
        [("s", n, [n], text, 0, timestamp) for n, text in enumerate(texts)],
        schema,
    )
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert cleaned_df.drop("passages").dtypes == docs_df.drop("passages").dtypes
    expected_texts = ["a b c", " x\n\ny z\t ", "", None]
    assert collect_sorted_rows(cleaned_df.drop("passages")) == [
        ("s", n, [n], text, timestamp) for n, text in enumerate(expected_texts)
    ]
    spans = [
        row[1]
        for row in collect_sorted_rows(cleaned_df.select("doc_id", "passages.removed"))
    ]
    assert spans[1] == [{"start": 2, "end": 5}, {"start": 6, "end": 9}]
    assert (spans[0], spans[2], spans[3]) == ([], [{"start": 0, "end": 6}], [])


def test_handles_empty_input_and_rejects_invalid_period(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(make_documents_df(spark, []), window=5, period=6)


def test_job_on_sample_data_scans_documents_once(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for (doc_id, text), remaining_words in zip(
            rows, remove_duplicate_spans(rows), strict=True
        )
        for n_words in [len(words_of(text))]
    ]
    result_df = queries.repeated_passages(spark, get_sample_dir("sf0.01"))
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
