"""Tests that the HMM recursions match path enumeration and the model predicts held-out text."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from barwise.llm import language_model, queries
from barwise.llm.hmm import Hmm
from barwise.llm.language_model import train_language_model
from barwise.llm.ragged import Ragged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_random_words,
    collect_sorted_rows,
    load_sample_rows,
    words_of,
)
from tests.support import get_sample_dir

SEQUENCES = [[0, 2, 1], [1], [3, 3, 0, 1, 2], [2, 0, 0]]


def tokenize(text: str | None) -> list[str | None]:
    return [*words_of(text, lower_case=True), None]


def assert_counts_and_base(
    actual: list[tuple], rows: list[tuple], train_rows: list[tuple]
) -> None:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    train_counts = [
        (n, [counts[token] for token in tokenize(text)]) for n, text in rows
    ]
    expected = sort_rows(
        (
            n,
            len(row),
            sum(map(bool, row)),
            math.fsum(math.log10((c + 1) / total) for c in row),
        )
        for n, row in train_counts
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )


def test_likelihoods_and_expected_counts_match_path_enumeration():
    rng = np.random.default_rng(1)
    start = rng.dirichlet([1] * 3)
    transitions = rng.dirichlet([1] * 3, 3)
    model = Hmm(start, transitions, rng.dirichlet([1] * 4, 3).T)
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        indices_by_path = [
            [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(np.add(symbols, 4), path),
            ]
            for path in product(range(3), repeat=len(symbols))
        ]
        params = np.vstack([start, transitions, model.emissions])
        path_probs = [
            math.prod(params[index] for index in indices) for indices in indices_by_path
        ]
        likelihoods.append(sum(path_probs))
        for indices, path_prob in zip(indices_by_path, path_probs, strict=True):
            np.add.at(
                counts, tuple(zip(*indices, strict=True)), path_prob / likelihoods[-1]
            )
    sequences = Ragged.of_lengths(np.concatenate(SEQUENCES), [*map(len, SEQUENCES)])
    np.testing.assert_allclose(
        model.log10_likelihoods(sequences), np.log10(likelihoods)
    )
    for tokens_at_once in (1, 25, 1000):
        actual = model.expected_counts(sequences, tokens_at_once)
        np.testing.assert_allclose(actual, counts.ravel(), rtol=1e-5)


@pytest.mark.parametrize("tokens_at_once", [3, 512])
def test_counts_one_start_per_sequence_regardless_of_batch_size(tokens_at_once):
    lengths = [3000, 1, 700, 513]
    model = Hmm.initial(np.full(9, 1 / 9), 4)
    sequences = Ragged.of_lengths(
        np.random.default_rng(2).integers(0, 9, sum(lengths)), lengths
    )
    counts = model.expected_counts(sequences, tokens_at_once)
    np.testing.assert_allclose(
        counts, model.expected_counts(sequences, 10**9), rtol=1e-9
    )
    n_starts = counts[:4].sum()
    n_transitions = counts[4:20].sum()
    assert (n_starts, n_transitions) == pytest.approx(
        (len(lengths), sum(lengths) - len(lengths)), rel=1e-4
    )


def test_scores_match_reference_forward_algorithm(spark):
    train_rows = [
        (n, " ".join(make_random_words(n, 30, n_distinct=900))) for n in range(40)
    ]
    rows = [*train_rows[:3], (50, "never W1 seen"), (51, None)]
    model = train_language_model(
        make_documents_df(spark, train_rows), 4, iterations=2, frequent_tokens=20
    )

    def encode_token(token: str | None) -> int:
        keys = language_model.hash_tokens(pa.array([token], pa.string())).values
        return int(model.alphabet.spell(keys)[0])

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    # Each suffix class gets a pseudocount of one for out-of-vocabulary words.
    symbol_counts = Counter(range(256))
    for token, count in counts.items():
        symbol_counts[encode_token(token)] += count + 1
    expected = []
    for _, text in rows:
        forward_probs = model.chain.start
        for token in tokenize(text):
            token_prob = (counts[token] + 1) / symbol_counts[encode_token(token)]
            forward_probs = (
                forward_probs
                * model.chain.emissions[encode_token(token)]
                * token_prob
                @ model.chain.transitions
            )
        expected.append(math.log10(forward_probs.sum()))
    actual = collect_sorted_rows(model.score(make_documents_df(spark, rows)))
    assert [row[-1] for row in actual] == pytest.approx(expected, rel=1e-10)


def test_em_iterations_increase_likelihood_and_learn_symbol_order():
    sequences = Ragged.of_lengths(np.tile([0, 1], 10**5), [50] * 4000)
    frequencies = np.full(2, 0.5)
    model = Hmm.initial(frequencies, 4)
    log_likelihoods = []
    for _ in range(60):
        model = Hmm.from_counts(model.expected_counts(sequences), frequencies, 4)
        log_likelihoods.append(model.log10_likelihoods(sequences).sum())
    assert (
        np.diff(log_likelihoods).min() > -1
        and log_likelihoods[-1] > 0.2 * log_likelihoods[0]
    )


def test_training_learns_cooccurrence_regardless_of_aggregation_order(
    spark, monkeypatch
):
    docs_df = make_documents_df(
        spark, [(n, ["a b ", "x y "][n % 2] * (20 + n % 5)) for n in range(2000)]
    )
    single_partition_model = train_language_model(docs_df.coalesce(1), iterations=3)
    monkeypatch.setattr(language_model, "_SUMS_PER_TASK", 2)
    tree_aggregated_model = train_language_model(docs_df.repartition(8), iterations=3)
    np.testing.assert_allclose(
        tree_aggregated_model.chain.transitions,
        single_partition_model.chain.transitions,
        rtol=1e-3,
    )
    eval_df = make_documents_df(
        spark, [(1, "a b " * 10 + "x y " * 10), (2, "a x b y " * 10)]
    )
    (*_, base_score, typical_score), (*_, mixed_base_score, mixed_score) = (
        collect_sorted_rows(single_partition_model.score(eval_df))
    )
    assert (
        base_score == pytest.approx(mixed_base_score)
        and 0 > typical_score > base_score > mixed_score
    )


def test_handles_edge_case_rows(spark):
    train_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    rows = [
        *train_rows,
        (50, "never seen"),
        (51, " ".join(make_random_words(1, 100_000))),
    ]
    model = train_language_model(
        make_documents_df(spark, train_rows, "key"), iterations=2
    )
    actual = collect_sorted_rows(
        model.score(
            make_documents_df(spark, rows, "shard", "score"), shard_bytes=10_000
        )
    )
    assert_counts_and_base(actual, rows, train_rows)
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_handles_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(model.score(make_documents_df(spark, []))) == []
    ((*counts, score),) = collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "a b")]))
    )
    assert counts == [1, 3, 0, 0] and -math.inf < score < 0


def test_job_beats_unigram_baseline_on_held_out_texts(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores = queries.language_model_scores(spark, get_sample_dir("sf0.01")).toPandas()
    unigram_stats = scores[["doc_id", "n_tokens", "n_known", "base_score"]]
    assert_counts_and_base(
        sort_rows(unigram_stats.itertuples(False, None)), rows, train_rows
    )
    assert set(scores[~scores["held_out"]]["doc_id"]) == {n for n, _ in train_rows}
    assert set(scores["train_tokens"]) == {
        sum(len(tokenize(text)) for _, text in train_rows)
    }
    held_out = scores[scores["held_out"]]
    gains = held_out["score"] - held_out["base_score"]
    assert gains.sum() > 0.2 * held_out["n_tokens"].sum() and (gains > 0).mean() > 0.9
