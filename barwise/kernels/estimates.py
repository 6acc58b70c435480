"""Single-precision correlation estimates with a known error bound.

Estimates cheaply prune pairs, so that ``in_full`` only computes the remaining candidates. An
estimate is -inf with fewer than ``min_dates`` shared dates, and NaN where the bound does not hold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwise.kernels import grids, pearson

# Correlations that differ by up to this much can be equal after rounding.
_ROUNDING_STEP = 0.001
# A single-precision sum has an error of at most 2**-24 per term, relative to the terms' magnitude.
# An estimate's error is at most twelve times that, provided each side's centred sum of squares is
# at least half of its raw sum of squares.
_ERROR_PER_DATE = 16 * 2.0**-24
# Below this, squares may have underflowed.
_MIN_SPREAD = 1e-20
# At or above this density, computing all of a small matrix is faster than selecting its cells.
_DENSITY_THRESHOLD = 0.1
_SMALL_MATRIX_SIZE = 2**20


class Block:
    """Series aligned on a ``grid``, with single-precision values, squares and distinct date masks.

    Masks are deduplicated, so sums over a mask are computed once for all series that share it.
    ``calendar`` maps each series to its mask.
    """

    def __init__(self, series: pa.RecordBatch) -> None:
        self.tickers = series["ticker"].cast(pa.string())
        self.days, self.grid = grids.to_grid(series["dates"], series["values"])
        values, mask = pearson.shift_and_mask(self.grid)
        packed = np.packbits(mask > 0, axis=1)
        mask_keys = packed.view(f"V{packed.shape[1]}").ravel()
        _, unique_idx, self.calendar = np.unique(
            mask_keys, return_index=True, return_inverse=True
        )
        with np.errstate(invalid="ignore"):
            values = (values / np.abs(values).max(axis=1, keepdims=True)).astype(
                np.float32
            )
        self._rough = values, values * values, mask[unique_idx].astype(np.float32)

    def rough(self, days: np.ndarray) -> list[np.ndarray]:
        """Return the single-precision values, squares and masks for a subset of the block's days."""
        return [grids.select_days(grid, self.days, days) for grid in self._rough]

    def also_in(self, other: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of shared tickers in this block and in ``other``."""
        other_idx = np.asarray(pc.index_in(self.tickers, other.tickers).fill_null(-1))
        return np.flatnonzero(other_idx >= 0), other_idx[other_idx >= 0]


def error_margin(days: np.ndarray) -> float:
    """Return the gap between estimates that guarantees the lower has a smaller rounded correlation."""
    return _ROUNDING_STEP + 2 * _ERROR_PER_DATE * max(len(days), 64)


def estimate_block_correlations(
    left: Block, right: Block, days: np.ndarray, min_dates: int
) -> np.ndarray:
    """Estimate all pairwise correlations between two blocks over their shared ``days``."""
    (x, xx, mask_x), (y, yy, mask_y) = left.rough(days), right.rough(days)
    n = mask_x @ mask_y.T
    mask_idx_x = left.calendar
    mask_idx_y = right.calendar
    centre_x, scale_x = _centre_and_scale(
        x @ mask_y.T, xx @ mask_y.T, n[mask_idx_x], min_dates
    )
    centre_y, scale_y = _centre_and_scale(
        mask_x @ y.T, mask_x @ yy.T, n.take(mask_idx_y, 1), min_dates
    )
    estimates = x @ y.T
    estimates -= centre_x.take(mask_idx_y, 1) * centre_y[mask_idx_x]
    estimates *= scale_x.take(mask_idx_y, 1)
    estimates *= scale_y[mask_idx_x]
    return estimates


def estimate_pair_correlations(
    left: Block,
    right: Block,
    days: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    min_dates: int,
) -> np.ndarray:
    """Estimate correlations for the given pairs of left row ``i`` and right row ``j``."""
    (x, _, mask_x), (y, yy, mask_y) = left.rough(days), right.rough(days)
    sums = np.empty((6, len(i)), np.float32)
    peer_order = np.argsort(j, kind="stable")
    peers, starts = np.unique(j[peer_order], return_index=True)
    for peer, pair_idx in zip(peers, np.split(peer_order, starts)[1:], strict=True):
        x_rows = x.take(i[pair_idx], 0)
        peer_mask = mask_y[right.calendar[peer]]
        sums[:3, pair_idx] = (
            x_rows @ y[peer],
            x_rows @ peer_mask,
            np.square(x_rows, out=x_rows) @ peer_mask,
        )
        row_masks = mask_x.take(left.calendar[i[pair_idx]], 0)
        sums[3:, pair_idx] = (
            row_masks @ y[peer],
            row_masks @ yy[peer],
            row_masks @ peer_mask,
        )
    products, sum_x, squares_x, sum_y, squares_y, n = sums
    centre_x, scale_x = _centre_and_scale(sum_x, squares_x, n, min_dates)
    centre_y, scale_y = _centre_and_scale(sum_y, squares_y, n, min_dates)
    return (products - centre_x * centre_y) * scale_x * scale_y


def in_full(
    left: Block,
    right: Block,
    days: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    min_dates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact rounded correlation and shared date count for each ``(i, j)`` pair."""
    (rows, i), (columns, j) = (
        np.unique(indices, return_inverse=True) for indices in (i, j)
    )
    x = grids.select_days(left.grid[rows], left.days, days)
    y = grids.select_days(right.grid[columns], right.days, days)
    if len(x) * len(y) > min(len(i) / _DENSITY_THRESHOLD, _SMALL_MATRIX_SIZE):
        return pearson.pearson_for_pairs(x, y, i, j, min_dates)
    correlations, n_dates = pearson.pearson(x, y, min_dates)
    return correlations[i, j], n_dates[i, j]


def _centre_and_scale(
    sums: np.ndarray, squares: np.ndarray, n: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one side's terms in ``corr = (products - centre_x * centre_y) * scale_x * scale_y``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = sums / np.sqrt(n)
        centred_squares = squares - centre * centre
        scale = 1 / np.sqrt(centred_squares)
        too_few_dates = n < min_dates
    scale[centred_squares < squares / 2 + _MIN_SPREAD] = np.nan
    centre[too_few_dates], scale[too_few_dates] = np.inf, 1
    return centre, scale
