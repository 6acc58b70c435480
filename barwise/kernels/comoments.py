"""Monthly and cumulative co-moments for one tile of a watchlist."""

import numpy as np
import pyarrow as pa

from barwise.kernels import grids


def by_month(tile: pa.Table) -> pa.Table:
    """Compute return co-moments per pair of close series and month with at least one complete date.

    Each row has both series' ``mean`` return and centred sum of ``squares``, and their centred sum
    of ``products``, over the ``n_dates`` up to and including that month. It also has those sums for
    the month alone. A constant series has a sum of squares of exactly zero.
    """
    tile = tile.sort_by("ticker")
    days, closes = grids.to_grid(tile["dates"], tile["values"])
    returns = grids.grid_returns(grids.forward_fill(closes))
    is_complete = ~np.isnan(returns).any(axis=0)
    returns = returns[:, is_complete]
    days = days[1:][is_complete].astype("datetime64[D]")
    months, starts, n = np.unique(
        days.astype("M8[M]"), return_index=True, return_counts=True
    )

    first_returns = returns[:, starts]
    shifted = returns - np.repeat(first_returns, n, axis=1)
    shifted_means = np.add.reduceat(shifted, starts, axis=1) / n
    centred = shifted - np.repeat(shifted_means, n, axis=1)
    means = first_returns + shifted_means
    squares = np.add.reduceat(centred**2, starts, axis=1)

    has_ticker = np.asarray(tile["ticker"].is_valid())
    left, right = (
        np.flatnonzero(has_ticker & tile[side]) for side in ("is_left", "is_right")
    )
    i, j = np.nonzero((left[:, None] < right) | (not np.array_equal(left, right)))
    a = np.minimum(left[i], right[j])
    b = np.maximum(left[i], right[j])
    products = np.empty((len(a), len(months)))
    for month_idx, month_centred in enumerate(np.split(centred, starts, axis=1)[1:]):
        products[:, month_idx] = (month_centred[left] @ month_centred[right].T)[i, j]

    # Shift by the first month's mean to avoid catastrophic cancellation and keep constants exact.
    deltas, n_dates = means - means[:, :1], n.cumsum()
    cum_deltas = (n * deltas).cumsum(axis=1)
    cum_means = means[:, :1] + cum_deltas / n_dates
    cum_squares = (squares + n * deltas * deltas).cumsum(
        axis=1
    ) - cum_deltas * cum_deltas / n_dates
    cum_products = (products + n * deltas[a] * deltas[b]).cumsum(axis=1)
    cum_products -= cum_deltas[a] * cum_deltas[b] / n_dates
    return pa.table(
        {
            "watchlist_id": pa.repeat(tile["watchlist_id"][0], products.size),
            "month_start": np.tile(months.astype("datetime64[D]"), len(a)),
            "ticker_a": tile["ticker"].take(np.repeat(a, len(months))),
            "ticker_b": tile["ticker"].take(np.repeat(b, len(months))),
            "n_month_dates": np.tile(n, len(a)),
            "n_dates": np.tile(n_dates, len(a)),
            "month_squares_a": squares[a].ravel(),
            "month_squares_b": squares[b].ravel(),
            "month_products": products.ravel(),
            "mean_a": cum_means[a].ravel(),
            "mean_b": cum_means[b].ravel(),
            "squares_a": cum_squares[a].ravel(),
            "squares_b": cum_squares[b].ravel(),
            "products": cum_products.ravel(),
        }
    )
