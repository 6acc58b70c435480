"""Tests for the corpus pipeline: each stage on edge-case rows, and end to end on sample data."""

import pytest

import corpus_pipeline
from barwise.llm import queries
from barwise.sources.workspace import materialise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    brute_force_jaccard_pairs,
    remove_duplicate_spans,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    find_connected_components,
    words_of,
)
from tests.llm.test_packing import check_pieces
from tests.support import make_df, get_sample_dir

SCHEMA = "doc_id BIGINT, text STRING, n_chars BIGINT, row INT, passages INT, score INT, `a.b` INT"


def with_other_columns(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, len(text) if text else None, 1, None, 3, 4)
        for doc_id, text in rows
    ]


def test_each_stage_receives_previous_stage_output(spark, monkeypatch):
    data_dir = get_sample_dir("sf0.01")
    stage_inputs = []

    def spy_on(stage):
        def record_and_run(spark, docs_df, sf_dir):
            assert (
                docs_df.inputFiles()
                and docs_df.where("n_chars <> length(text)").isEmpty()
            )
            stage_inputs.append(
                (docs_df.dtypes, collect_sorted_rows(docs_df.select("doc_id", "text")))
            )
            return stage(spark, docs_df, sf_dir)

        return record_and_run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, data_dir))
    expected_dtypes = queries.read_table(spark, data_dir, "documents").dtypes
    assert [dtypes for dtypes, _ in stage_inputs] == [expected_dtypes] * 4
    _, filtered, deduplicated, cleaned = (rows for _, rows in stage_inputs)

    accepted_ids = {
        doc_id
        for doc_id, *_, prediction in collect_sorted_rows(
            queries.quality_scores(spark, data_dir)
        )
        if prediction
    }
    all_rows = load_sample_rows("documents", "doc_id", "text")
    assert filtered == sort_rows(row for row in all_rows if row[0] in accepted_ids)
    roots = find_connected_components(brute_force_jaccard_pairs(filtered))
    assert (
        deduplicated
        == [
            (doc_id, text)
            for doc_id, text in filtered
            if roots.get(doc_id, doc_id) == doc_id
        ]
        != filtered
    )
    expected_words = [
        (doc_id, words)
        for (doc_id, _), words in zip(
            deduplicated, remove_duplicate_spans(deduplicated), strict=True
        )
        if words
    ]
    assert [
        (doc_id, words_of(text)) for doc_id, text in cleaned
    ] == expected_words and cleaned != deduplicated
    check_pieces(pieces, cleaned)


def test_every_stage_handles_edge_case_rows(spark):
    passage = " ".join(make_random_words(1, 60))
    data_dir = get_sample_dir("sf0.001")
    long_text = " ".join(make_random_words(2, 200_000))
    rows = [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1003, "one"),
        (None, "one"),
        (None, "one"),
        (2000, f"{long_text} {passage}"),
    ]
    rows += [(2001, passage), (2002, " ".join([*make_random_words(3, 60), passage]))]
    docs_df = make_df(spark, with_other_columns(rows), SCHEMA)

    deduplicated = [row for row in rows if row[0] not in (1004, 1005)]
    deduplicated.remove((1003, "one"))
    cleaned = [*deduplicated[:-2], (2002, " ".join(make_random_words(3, 60)) + " ")]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, (rows, deduplicated, cleaned), strict=False
    ):
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert collect_sorted_rows(docs_df) == sort_rows(with_other_columns(expected))
    check_pieces(
        collect_sorted_rows(
            corpus_pipeline.pack_into_sequences(spark, docs_df, data_dir)
        ),
        cleaned,
    )


def test_quality_stage_filters_edge_case_rows_by_text_only(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = load_sample_rows("documents", "doc_id", "text")
    text_by_id = dict(rows)
    labels = load_sample_rows("labels", "doc_id", "quality")
    low_quality, high_quality = (
        [text_by_id[doc_id] for doc_id, label in labels if label == target][:20]
        for target in (0, 1)
    )
    edge_case_rows = [
        (doc_id, text)
        for doc_id in (None, -1)
        for text in (*low_quality, *high_quality, None, "")
    ]
    docs_df = make_df(spark, with_other_columns(rows + edge_case_rows), SCHEMA)
    filtered = collect_sorted_rows(
        corpus_pipeline.keep_good_documents(spark, docs_df, data_dir)
    )
    null_id_texts, duplicate_id_texts = (
        {row[1] for row in filtered if row[0] == doc_id} for doc_id in (None, -1)
    )
    assert (
        null_id_texts == duplicate_id_texts >= set(high_quality)
        and len(null_id_texts & set(low_quality)) <= 2
    )
    assert (None in null_id_texts) == ("" in null_id_texts)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, stage):
    assert (
        collect_sorted_rows(
            stage(spark, make_df(spark, [], SCHEMA), get_sample_dir("sf0.001"))
        )
        == []
    )
