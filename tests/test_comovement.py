"""Check peers, clusters, the spanning forest and the market factor against brute-force results."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from barwise.models import factor
from barwise.operators import graph, peers
from barwise.operators.components import connected_components
from barwise.plans import market
from barwise.plans.loading import load_histories
from tests.awkward import write_tables
from tests.support import (
    make_bar_rows,
    make_df,
    compute_daily_returns,
    load_watchlist_tickers,
)


def compute_correlation_matrix(data_dir):
    return compute_daily_returns(data_dir).corr(min_periods=60).round(3)


def build_watchlist_edges(data_dir):
    matrix = compute_correlation_matrix(data_dir)
    watchlists = load_watchlist_tickers(data_dir, matrix.index).values()
    pairs = {pair for tickers in watchlists for pair in combinations(tickers, 2)}
    return [(a, b, matrix.at[a, b]) for a, b in pairs if not np.isnan(matrix.at[a, b])]


def build_spanning_forest(tickers, edges):
    """Return the maximum spanning forest and each ticker's component using Kruskal's algorithm."""
    labels, forest = {ticker: ticker for ticker in tickers}, []
    for a, b, weight in sorted(edges, key=lambda edge: (-edge[2], *edge[:2])):
        min_label, max_label = sorted([labels[a], labels[b]])
        if min_label != max_label:
            forest.append((a, b, weight))
            labels = {
                ticker: min_label if label == max_label else label
                for ticker, label in labels.items()
            }
    sizes = Counter(labels.values())
    return sorted(forest), sorted(
        (ticker, label, sizes[label]) for ticker, label in labels.items()
    )


def test_spanning_forest_matches_reference(spark, data_dir):
    forest, _ = build_spanning_forest(
        compute_daily_returns(data_dir), build_watchlist_edges(data_dir)
    )
    assert (
        sorted(market.correlation_spanning_forest(spark, data_dir).collect()) == forest
    )


def test_clusters_match_reference(spark, data_dir):
    edges = [edge for edge in build_watchlist_edges(data_dir) if edge[2] >= 0.5]
    _, components = build_spanning_forest(compute_daily_returns(data_dir), edges)
    assert sorted(market.correlation_clusters(spark, data_dir).collect()) == components


def test_iterative_contraction_handles_path_star_and_random_graphs(spark):
    rng = np.random.default_rng(5)
    tickers = [f"T{n:03}" for n in range(150)]
    path_edges = {(tickers[n], tickers[n + 1]): n / 100 for n in range(12)}
    star_edges = {(tickers[20], ticker): 0.5 for ticker in tickers[21:60]}
    random_edges = {
        tuple(
            sorted(rng.choice(tickers[60:], 2, replace=False).tolist())
        ): rng.integers(5)
        / 5
        for _ in range(200)
    }
    edges = [
        (*pair, weight)
        for pair, weight in {**path_edges, **star_edges, **random_edges}.items()
    ]
    edges_df = make_df(
        spark, edges, "ticker_a STRING, ticker_b STRING, correlation DOUBLE"
    )
    tickers_df = make_df(spark, [(ticker,) for ticker in tickers], "ticker STRING")

    forest, components = build_spanning_forest(tickers, edges)
    assert sorted(graph.build_maximum_spanning_forest(edges_df).collect()) == forest
    assert (
        sorted(graph.find_connected_groups(tickers_df, edges_df).collect())
        == components
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(1).permutation(2000).tolist()
    edges = [
        *pairwise(path),
        *((7000, n) for n in range(5000, 7000)),
        (-1, -1),
        (-2, -3),
    ]
    edges_df = make_df(spark, edges + edges[:10], "a BIGINT, b BIGINT").repartition(8)
    path_labels = [(n, 0) for n in range(1, 2000)]
    star_labels = [(n, 5000) for n in range(5001, 7001)]
    assert sorted(connected_components(edges_df).collect()) == [
        (-2, -3),
        *path_labels,
        *star_labels,
    ]


def check_approximate_peers(peers_df, data_dir):
    matrix = compute_correlation_matrix(data_dir)
    rows = peers_df.collect()
    assert len({(ticker, peer) for ticker, peer, _ in rows}) == len(rows)
    for ticker, peer, correlation in rows:
        assert ticker != peer and correlation == matrix.at[ticker, peer] >= 0.7
    assert max(Counter(row["ticker"] for row in rows).values()) <= 5
    expected_count = ((matrix >= 0.7).sum() - 1).clip(0, 5).sum()
    assert len(rows) >= 0.95 * expected_count


def test_approximate_peers_have_no_false_positives_and_high_recall(spark, data_dir):
    check_approximate_peers(market.approx_correlated_peers(spark, data_dir), data_dir)


def test_oversized_buckets_do_not_drop_peers(spark, tmp_path):
    rng = np.random.default_rng(8)
    shared_closes, *paired_closes = 100 * np.cumprod(
        1 + rng.normal(0, 0.02, (41, 120)), axis=1
    )
    series = {f"COPY{n}": shared_closes for n in range(40)}
    series |= {
        f"{prefix}{n}": closes
        for n, closes in enumerate(paired_closes)
        for prefix in "AB"
    }
    data_dir = write_tables(tmp_path, {"price_bars": make_bar_rows(series)})

    peers_df = peers.find_approximate_peers(
        load_histories(spark, data_dir), block_size=10
    )
    check_approximate_peers(peers_df, data_dir)
    assert peers_df.count() == 40 * 5 + 80


@pytest.mark.parametrize("max_width", [1000, 40])
def test_market_factor_is_leading_eigenvector(spark, data_dir, max_width):
    returns = compute_daily_returns(data_dir)
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    z = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(z.T @ z)

    result = factor.compute_leading_factor(
        load_histories(spark, data_dir), max_width
    ).toPandas()
    result = result.sort_values("ticker")
    assert result["ticker"].tolist() == returns.columns.tolist()
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(result["loading"], expected, atol=1e-7)
    np.testing.assert_allclose(
        result["explained_share"], eigenvalues[-1] / (z * z).sum()
    )
