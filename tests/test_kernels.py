"""Property-based tests of the NumPy kernels against naive reference implementations."""

import statistics

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from barwise.kernels import allocation, pearson, smoothing

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
matrix_shapes = array_shapes(min_dims=2, max_dims=2, max_side=9)


@deterministic_settings
@given(
    series=st.lists(
        st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=9), min_size=1, max_size=6
    ),
    batch_size=st.integers(1, 7),
)
def test_smoothing_is_independent_of_batch_boundaries(series, batch_size):
    bars = [
        {"position": n, "close": x}
        for closes in series
        for n, x in enumerate(closes, 1)
    ]
    batches = pa.Table.from_pylist(bars).to_batches(batch_size)
    aligned_batches = smoothing.rebatch_by_series(iter(batches), size=4)
    actual = np.concatenate(
        [smoothing.exponential_averages(batch, [9])[0] for batch in aligned_batches]
    )

    expected = []
    for closes in series:
        ema = closes[0]
        for close in closes:
            ema += 0.2 * (close - ema)
            expected.append(ema)
    assert actual.tolist() == expected


@deterministic_settings
@given(
    arrays(
        float,
        matrix_shapes,
        elements=st.sampled_from([np.nan, 0, 0.1, 0.1 + 1e-9, -0.02, 99]),
    )
)
def test_pearson_handles_gaps_constants_and_near_constants(matrix):
    correlations, n_dates = pearson.pearson(matrix, matrix, min_dates=3)
    for (i, j), correlation in np.ndenumerate(correlations):
        overlap_mask = ~np.isnan(matrix[i] + matrix[j])
        x = matrix[i, overlap_mask].tolist()
        y = matrix[j, overlap_mask].tolist()
        assert n_dates[i, j] == len(x)
        if len(x) < 3 or len(set(x)) == 1 or len(set(y)) == 1:
            assert np.isnan(correlation)
        else:
            assert abs(correlation - statistics.correlation(x, y)) <= 0.000501


@deterministic_settings
@given(
    arrays(
        float,
        matrix_shapes,
        elements=st.sampled_from([0, 1e-3, -1e-3, 0.02, -0.01, 4.0]),
    )
)
def test_minimum_variance_weights_satisfy_optimality_conditions(returns):
    amounts = allocation.solve_optimal_amounts(returns)
    weights = amounts / amounts.sum()
    gradient = returns @ (weights @ returns) + allocation.RIDGE * weights
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-12
    assert gradient.min() >= (1 - 1e-4) * (weights @ gradient)
