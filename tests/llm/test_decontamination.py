"""Tests that decontamination flags the same words as a brute-force n-gram search."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm import decontamination, queries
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
from tests.support import make_df, get_sample_dir

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def brute_force_hits(
    texts: list[str | None], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return each text's word count, contaminated word count and matching benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(terms_of, texts):
        hit_positions, item_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        results.append((len(words), len(hit_positions), sorted(item_ids - {None})))
    return results


def scan_texts(texts: list[str | None], items: list[tuple], window: int) -> list[tuple]:
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(item_id=n, text=text) for n, text in items], schema
    )
    column = pa.array(["cut off", *texts], pa.string())[1:]
    reports = decontamination.WindowSet.of(table, window).scan(
        column, pa.array([[]] * len(texts), SPANS_TYPE)
    )
    return [
        (row["n_words"], row["n_hit"], sorted(row["item_ids"]))
        for row in reports.to_pylist()
    ]


def collect_contamination_stats(marked_df) -> list[tuple]:
    fields = (f"contamination.{name}" for name in ("n_words", "n_hit", "item_ids"))
    return collect_sorted_rows(marked_df.select("doc_id", *fields))


short_texts = st.none() | st.text("aAbé1 ,_\n", max_size=25)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(short_texts, min_size=1),
    st.lists(st.tuples(st.none() | st.integers(0, 5), short_texts), max_size=6),
    st.integers(1, 4),
)
def test_scan_matches_brute_force(texts, items, window):
    assert scan_texts(texts, items, window) == brute_force_hits(texts, items, window)


def test_hash_collisions_do_not_affect_hits(monkeypatch):
    def hash_to_one_bit(hashes, starts, width):
        return hashes[starts] & np.uint64(2**63)

    monkeypatch.setattr(decontamination, "hash_windows", hash_to_one_bit)
    texts = [" ".join(make_random_words(seed, 40, n_distinct=6)) for seed in range(30)]
    items = [
        (seed, " ".join(make_random_words(seed, 6, n_distinct=6)))
        for seed in range(100, 110)
    ]
    expected = brute_force_hits(texts, items, 4)
    assert scan_texts(texts, items, 4) == expected and {0} < {
        n_hit for _, n_hit, _ in expected
    }


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 2500])
def test_edge_case_results_are_independent_of_block_size(spark, block_bytes):
    passage = make_random_words(1, 40)
    items = [(n, " ".join(passage[4 * n : 4 * n + 12])) for n in range(8)]
    items += [(20 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    items += [items[0], (0, "A second text"), (None, "nameless item"), (9, items[1][1])]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a second text!"),
        (7, "one"),
        (7, "one"),
    ]
    rows += [
        (50, " ".join([*make_random_words(2, 200_000), *passage]).upper()),
        (51, "The nameless-item"),
    ]
    rows += [
        (52, " ".join(passage[:5])),
        (53, " ".join(passage[5:14])),
        (54, "second text"),
    ]
    docs_df = make_documents_df(
        spark, rows, "contamination", "row", "found", "new", "a.b"
    )
    marked_df = decontamination.mark_contamination(
        docs_df, make_benchmark_df(spark, items), block_bytes=block_bytes
    )
    expected = brute_force_hits([text for _, text in rows], items)
    assert marked_df.columns == docs_df.columns
    assert collect_contamination_stats(marked_df) == sort_rows(
        (n, *hits) for (n, _), hits in zip(rows, expected)
    )
    assert expected[-5:] == [
        (200_040, 40, [*range(8), 9]),
        (3, 2, []),
        (5, 0, []),
        (9, 0, []),
        (2, 0, []),
    ]


def test_removes_contaminated_spans_and_drops_rows_above_max_share(spark):
    # Synthetic test data: these questions are not from a real benchmark.
    items_df = make_benchmark_df(
        spark, [("q1", "Où est le chat?"), ("q2", "two plus two")], "STRING"
    )
    rows = [
        (1, "É1 é2 é3 é4:  OÙ, où EST\nle-chat! é5 é6 é7 (two plus two)", 0),
        (2, "Two plus two, yes", 0),
        (3, "two  plus three ", 0),
        (4, None, None),
    ]
    docs_df = make_df(spark, rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    cleaned_row = (1, "É1 é2 é3 é4:  OÙ, ! é5 é6 é7 ()", 31)
    for max_share, expected in (
        (0, []),
        (0.5, [cleaned_row]),
        (1, [cleaned_row, (2, ", yes", 5)]),
    ):
        cleaned_df = decontamination.decontaminate(
            docs_df, items_df, max_share=max_share
        )
        assert collect_sorted_rows(cleaned_df) == expected + rows[2:]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 60])
def test_recheck_drops_rows_where_span_removal_creates_new_match(spark, block_bytes):
    # Synthetic test data: these questions are not from a real benchmark.
    items_df = make_benchmark_df(
        spark, [(1, "name the red planet"), (2, "two plus two")]
    )
    rows = [
        (1, "Name the (two plus two) red planet"),
        (2, "Name the (two plus two) planet"),
    ]
    rows += [(3, "name the planet"), (None, None)]
    docs_df = make_df(spark, rows, "row BIGINT, text STRING")
    options = {"max_share": 1, "block_bytes": block_bytes}
    assert (1, "Name the () red planet") in collect_sorted_rows(
        decontamination.decontaminate(docs_df, items_df, **options)
    )
    cleaned_df = decontamination.decontaminate(
        docs_df, items_df, recheck=True, **options
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df) == sort_rows(
        [(2, "Name the () planet"), *rows[2:]]
    )


def test_window_set_deduplicates_windows_shared_by_items():
    rng = random.Random(1)
    prefix = "choose the one best answer to the question that follows below"
    texts = [f"{prefix} q{rng.randrange(10**9)}" for _ in range(500)]
    items = pa.table({"item_id": range(500), "text": texts})
    (table,) = decontamination.WindowSet.of(items, 10).tables
    assert len(table.hashes) == 502 and np.diff(table.chains).max() < 8
    assert scan_texts([prefix], list(enumerate(texts)), 10) == [(11, 11, [*range(500)])]


def test_handles_empty_tables_and_rejects_invalid_window(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    items_df = make_benchmark_df(spark, [(1, "some")])
    assert collect_contamination_stats(
        decontamination.mark_contamination(docs_df, items_df.limit(0))
    ) == [(1, 2, 0, [])]
    assert (
        collect_sorted_rows(decontamination.decontaminate(docs_df.limit(0), items_df))
        == []
    )
    with pytest.raises(ValueError, match="window"):
        decontamination.mark_contamination(docs_df, items_df, window=0)


def test_jobs_match_reference_on_sample_data(spark, capsys):
    data_dir = get_sample_dir("sf0.01")
    rows = load_sample_rows("documents", "doc_id", "text")
    hits = brute_force_hits(
        [text for _, text in rows], load_sample_rows("benchmark", "item_id", "text")
    )
    expected, remaining_word_counts = [], {}
    for (doc_id, _), (n_words, n_hit, item_ids) in zip(rows, hits, strict=True):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
        remaining_word_counts |= (
            {doc_id: n_words - n_hit} if 2 * n_hit <= n_words else {}
        )
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir)
    ) == sort_rows(expected)
    assert 0 < sum(row[-1] for row in expected) < len(rows) / 4

    cleaned_df = queries.decontaminated_documents(spark, data_dir)
    assert {
        n: len(terms_of(text)) for n, text, *_ in collect_sorted_rows(cleaned_df)
    } == remaining_word_counts
    queries.decontaminated_documents(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
