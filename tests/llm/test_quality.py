"""Tests for the factorisation machine's arithmetic and the classifier's held-out accuracy."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwise.llm import quality, queries
from barwise.llm.factorisation import FactorisationMachine, SparseRows
from barwise.llm.quality import fit_quality_model
from barwise.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    make_shingles,
)
from tests.support import make_arrow_table, make_df, get_sample_dir

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_linear_time_scores_and_gradients_match_pairwise_reference():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (6, 4))
    values = rng.normal(size=7)
    rows = SparseRows(
        Ragged.of_lengths(np.array([0, 2, 3, 5, 1, 2, 3]), [4, 0, 3]), values
    )
    labels = np.array([1, 0, 0])

    def reference_probabilities(weights: np.ndarray) -> np.ndarray:
        terms = rows.features.holding(
            weights[rows.features.values] * values[:, None]
        ).rows()
        logits = [
            t[:, 0].sum() + sum(a @ b for a, b in combinations(t[:, 1:], 2))
            for t in terms
        ]
        return 1 / (1 + np.exp(-np.array(logits)))

    def log_loss(weights: np.ndarray) -> float:
        return -np.log(np.abs(1 - labels - reference_probabilities(weights))).sum()

    model = FactorisationMachine(parameters)
    np.testing.assert_allclose(
        model.probabilities(rows), reference_probabilities(parameters)
    )
    perturbation = rng.normal(0, 1e-7, parameters.shape)
    active_features, gradients = model.gradient(rows, labels)
    loss_delta = log_loss(parameters + perturbation) - log_loss(parameters)
    assert (gradients * perturbation[active_features]).sum() == pytest.approx(
        loss_delta, rel=1e-4
    )


def test_fit_uses_every_example_even_when_one_step_is_requested():
    n = 1000
    rows = SparseRows(Ragged.of_lengths(np.arange(n), [1] * n), np.ones(n, np.float32))
    negative_model, positive_model = (
        FactorisationMachine.fit(rows, np.full(n, y), n, 2, steps=1) for y in (0, 1)
    )
    assert (
        positive_model.probabilities(rows) > negative_model.probabilities(rows)
    ).all()


def test_features_match_reference_counts():
    texts = [*EDGE_CASE_TEXTS, "a b a B a b a b, c!"]
    features = quality._extract_features(
        pa.record_batch({"text": texts, "tags": [[0]] * len(texts)})
    )
    for text, actual in zip(texts, pa.table(features).to_pylist(), strict=True):
        data, word_counts = (text or "").encode(), Counter(make_shingles(text, 1))
        n_words, n_bytes = max(word_counts.total(), 1), max(len(data), 1)
        ratios = [
            sum(byte in byte_class for byte in data) / n_bytes
            for byte_class in quality._BYTE_CLASSES
        ]
        for width in (1, 2, 5):
            repeats = [
                count - 1 for count in Counter(make_shingles(text, width)).values()
            ]
            ratios += [sum(repeats) / n_words, max(repeats, default=0) / n_words]
        log_sizes = [math.log(n_words), math.log(n_bytes / n_words)]
        assert actual["statistics"] == pytest.approx(
            [*log_sizes, *map(math.sqrt, ratios)]
        )
        weights = sorted(math.sqrt(count / n_words) for count in word_counts.values())
        assert sorted(actual["weights"]) == pytest.approx(weights)


def test_learns_xor_feature_interaction(spark):
    rows = [(n, ["alpha", "beta"][n % 2], ["x", None][n // 2 % 2]) for n in range(400)]
    docs_df = make_df(spark, rows, "doc_id BIGINT, text STRING, site STRING")
    labels = [(n, (n + n // 2) % 2) for n in range(400)]
    model = fit_quality_model(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), ["site"], max_examples=200
    )
    predictions_df = docs_df.select("doc_id", (model.score() > 0.5).cast("int"))
    assert sorted(collect_sorted_rows(predictions_df)) == labels


def test_edge_case_rows_get_probability_based_only_on_text(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(make_random_words(1, 100_000))]),
        (None, "one"),
        (3, "one"),
    ]
    docs_df = make_documents_df(spark, rows, "label", "tags", "score", "lot")
    labels = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 0),
        (4, None),
        (None, 1),
        (6, 1),
        (13, 1),
        (99, 1),
    ]
    model = fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA), ["tags"])
    scores = collect_sorted_rows(docs_df.select("text", model.score()))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = make_documents_df(spark, [])
    model = fit_quality_model(empty_df, make_df(spark, [(1, 1)], LABEL_SCHEMA))
    assert set(collect_sorted_rows(docs_df.select(model.score()))) == {(0.5,)}
    assert collect_sorted_rows(empty_df.select(model.score())) == []


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(load_sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    rows = collect_sorted_rows(queries.quality_scores(spark, get_sample_dir("sf0.1")))
    assert all(
        held_out == is_held_out(doc_id) and prediction == (score >= 0.3)
        for doc_id, held_out, score, prediction in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        is_correct = [
            prediction == label
            for doc_id, held_out, _, prediction in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_and_other_columns_do_not_affect_scores(spark, tmp_path):
    docs = load_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    labels = load_sample_rows("labels", "doc_id", "quality", scale="sf0.001")
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels]
    text_only_table = make_arrow_table(docs[::-1], "doc_id BIGINT, text STRING")
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    pq.write_table(
        make_arrow_table(flipped_labels, "doc_id BIGINT, quality INT"),
        tmp_path / "labels.parquet",
    )
    expected = collect_sorted_rows(
        queries.quality_scores(spark, get_sample_dir("sf0.001"))
    )
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == expected
