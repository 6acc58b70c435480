"""Check that estimates prune most pairs from the exact peer search without changing its result."""

import numpy as np
import pyarrow as pa
import pytest

from barwise.kernels import estimates, pearson
from barwise.kernels.best_peers import best_peers

N_DAYS = 150


def search(returns: np.ndarray, block_size: int) -> set[tuple]:
    days = pa.array(range(N_DAYS), pa.date32()).to_pylist()
    tickers = [f"T{n:03}" for n in range(len(returns))]
    series = pa.record_batch(
        {"ticker": tickers, "dates": [days] * len(returns), "values": list(returns)}
    )
    series = series.take(np.random.default_rng(0).permutation(len(returns)))
    blocks = [
        series[start : start + block_size]
        for start in range(0, len(returns), block_size)
    ]
    result = pa.Table.from_batches(list(best_peers(series, blocks, 5, 60, block_size)))
    return {tuple(row.values()) for row in result.to_pylist()}


def brute_force_top_peers(returns: np.ndarray) -> set[tuple]:
    correlations, n_dates = pearson.pearson(returns, returns, 60)
    np.fill_diagonal(correlations, np.nan)
    return {
        (f"T{i:03}", f"T{j:03}", n_dates[i, j], correlations[i, j])
        for i, row in enumerate(correlations)
        for j in np.argsort(-row, kind="stable")[:5]
        if not np.isnan(row[j])
    }


@pytest.mark.parametrize("block_size", [3, 50, 200])
def test_search_handles_ties_gaps_outliers_and_constant_prices(block_size):
    rng = np.random.default_rng(1)
    returns = rng.normal(0, 0.01, (120, N_DAYS)) + rng.normal(0, 0.01, N_DAYS)
    returns[:12] = returns[0] + rng.normal(0, 4e-4, (12, N_DAYS))
    returns[12:24, 3] = 10.0 ** np.arange(2, 38, 3)
    returns[24:30, 40:] = 0
    returns[30:36, 40:] = 0.05 + rng.normal(0, 1e-9, (6, N_DAYS - 40))
    returns[36:70, :50] = returns[60:80, 105:] = np.nan
    returns[80:100][rng.random((20, N_DAYS)) < 0.3] = np.nan
    assert search(returns, block_size) == brute_force_top_peers(returns)


def test_pruning_skips_most_exact_correlations(monkeypatch):
    def spy_in_full(left, right, days, i, j, min_dates):
        pair_counts.append(len(i))
        return original_in_full(left, right, days, i, j, min_dates)

    pair_counts = []
    original_in_full = estimates.in_full
    monkeypatch.setattr(estimates, "in_full", spy_in_full)
    returns = np.random.default_rng(2).normal(0, 0.01, (600, N_DAYS))
    assert search(returns, 200) == brute_force_top_peers(returns)
    assert sum(pair_counts) < 0.03 * len(returns) ** 2
