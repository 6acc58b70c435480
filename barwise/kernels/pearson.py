"""Pairwise Pearson correlations between the two blocks of series in a tile.

A tile is an Arrow table with ``ticker``, ``dates``, ``values``, ``is_left`` and ``is_right``.
A diagonal tile pairs a block with itself, so its series have both flags set.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barwise.kernels import grids
from barwise.kernels.forest import maximum_spanning_forest

# Correlations are rounded to three decimals.
_ROUNDING_SCALE = 1000
# Below this ratio of variance to mean square, sums of squares suffer catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6
_PAIRS_PER_BATCH = 64


class CorrelationMatrix(NamedTuple):
    """A matrix of correlations between the tile's ``rows`` and ``columns``, NaN where undefined."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_dates: np.ndarray


def pearson(
    left: np.ndarray, right: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rounded pairwise-complete correlations and the observation count for each pair.

    The result is NaN if a pair shares fewer than ``min_dates`` or either side is constant on them.
    """
    (x, mask_x), (y, mask_y) = shift_and_mask(left), shift_and_mask(right)
    n = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_xx = (x * x) @ mask_y.T
    sum_yy = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / n
        sq_dev_y = sum_yy - sum_y**2 / n
        values = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (n >= min_dates) & (sum_xx > 0) & (sum_yy > 0)
    is_unstable = (sq_dev_x < _CANCELLATION_THRESHOLD * sum_xx) | (
        sq_dev_y < _CANCELLATION_THRESHOLD * sum_yy
    )
    for i, j in np.argwhere(is_defined & is_unstable):
        values[i, j] = _two_pass_correlation(left[i], right[j])
    return np.where(
        is_defined, np.rint(values * _ROUNDING_SCALE) / _ROUNDING_SCALE + 0.0, np.nan
    ), n.astype(np.int64)


def shift_and_mask(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rows shifted by their value nearest zero, and a validity mask.

    The shift makes a constant row exactly zero.
    """
    is_valid = ~np.isnan(grid)
    min_abs = np.where(is_valid, np.abs(grid), np.inf).min(
        axis=1, keepdims=True, initial=np.inf
    )
    shift = np.where((grid == min_abs).any(axis=1, keepdims=True), min_abs, -min_abs)
    return np.where(is_valid, grid - shift, 0.0), is_valid.astype(float)


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    overlap = grids.complete_columns(np.stack([x, y]))
    return np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan


def _symmetric_correlations(
    tile: pa.Table, grid: np.ndarray, min_dates: int
) -> Iterator[CorrelationMatrix]:
    """Yield the left-by-right correlation matrix, plus its transpose for off-diagonal tiles."""
    has_ticker = tile["ticker"].is_valid().to_numpy()
    left = np.flatnonzero(has_ticker & tile["is_left"].to_numpy())
    right = np.flatnonzero(has_ticker & tile["is_right"].to_numpy())
    values, n_dates = pearson(grid[left], grid[right], min_dates)
    yield CorrelationMatrix(left, right, values, n_dates)
    if not np.array_equal(left, right):
        yield CorrelationMatrix(right, left, values.T, n_dates.T)


def _cells_to_table(
    tile: pa.Table, matrix: CorrelationMatrix, i: np.ndarray, j: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "ticker_a": tile["ticker"].take(matrix.rows[i]),
            "ticker_b": tile["ticker"].take(matrix.columns[j]),
            "n_dates": matrix.n_dates[i, j],
            "correlation": pa.array(matrix.values[i, j], from_pandas=True),
        }
    )


def _watchlist_matrices(tile: pa.Table, ffill: bool) -> Iterator[CorrelationMatrix]:
    _, closes = grids.to_grid(tile["dates"], tile["values"])
    returns = grids.grid_returns(grids.forward_fill(closes) if ffill else closes)
    return _symmetric_correlations(tile, grids.complete_columns(returns), min_dates=2)


def matrix_rows(tile: pa.Table, ffill: bool) -> pa.Table:
    """Compute this tile's partial rows of a watchlist's correlation matrix, using complete dates.

    The tile holds closes. Each partial row has a ticker's ``correlations`` with its ``partners``.
    """
    tile, tables = tile.sort_by("ticker"), []
    tickers = tile["ticker"].combine_chunks()
    for rows, columns, values, n_dates in _watchlist_matrices(tile, ffill):
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(columns)
        partners = tickers.take(np.tile(columns, len(rows)))
        correlations = pa.array(values.ravel(), from_pandas=True)
        partial_rows = {
            "watchlist_id": tile["watchlist_id"].take(rows),
            "ticker": tickers.take(rows),
            "n_dates": n_dates.max(axis=1, initial=0),
            "partners": pa.ListArray.from_arrays(offsets, partners),
            "correlations": pa.ListArray.from_arrays(offsets, correlations),
        }
        tables.append(pa.table(partial_rows)[: values.size])
    return pa.concat_tables(tables)


def pearson_for_pairs(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``pearson`` only for the row pairs given by ``left[i]`` and ``right[j]``."""
    n = np.empty(len(i), np.int64)
    sums = np.empty((5, len(i)))
    for start in range(0, len(i), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        x, y = left[i[batch]], right[j[batch]]
        missing = np.isnan(x) | np.isnan(y)
        first_valid = np.arange(len(x)), missing.argmin(axis=1)
        # Subtract the first shared value so a side that is constant on the overlap is exactly zero.
        for side in (x, y):
            side -= side[first_valid][:, None]
            np.copyto(side, 0, where=missing)
        n[batch] = np.bitwise_count(np.packbits(~missing, axis=1)).sum(axis=1)
        sums[:, batch] = (
            x.sum(1),
            y.sum(1),
            np.vecdot(x, x),
            np.vecdot(y, y),
            np.vecdot(x, y),
        )
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        denominator = np.sqrt((sum_xx - sum_x**2 / n) * (sum_yy - sum_y**2 / n))
        values = (sum_xy - sum_x * sum_y / n) / denominator
    is_defined = (n >= min_dates) & (denominator > 0)
    return (
        np.where(
            is_defined,
            np.rint(values * _ROUNDING_SCALE) / _ROUNDING_SCALE + 0.0,
            np.nan,
        ),
        n,
    )


def tile_spanning_forest(tile: pa.Table, min_corr: float, min_dates: int) -> pa.Table:
    """Return the maximum spanning forest of the tile's correlations, with ``ticker_a < ticker_b``.

    Pruning per tile is safe: a pruned edge is the weakest on some cycle, so it cannot be in the
    forest of any larger graph.
    """
    tile = tile.sort_by("ticker")
    _, returns = grids.to_grid(tile["dates"], tile["values"])
    edges = pa.concat_tables(
        _cells_to_table(
            tile, m, *np.nonzero((m.values >= min_corr) & (m.rows[:, None] < m.columns))
        )
        for m in _symmetric_correlations(tile, returns, min_dates)
    )
    return maximum_spanning_forest(edges)
