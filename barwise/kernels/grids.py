"""Dense series-by-date grids for one block of series, with NaN for missing values.

A block is an Arrow table with ``ticker``, ``dates`` and ``values``. The last two may be compressed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwise.kernels.deflation import deflated, decompress_lists, is_compressed


def to_grid(dates: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of all dates, as epoch days, and a grid with one row per series."""
    dates = decompress_lists(dates, pa.date32())
    values = decompress_lists(values, pa.float64())
    days = pc.list_flatten(dates).cast(pa.int32()).to_numpy()
    min_day = days.min()
    is_present = np.bincount(days - min_day) > 0
    rows = np.repeat(np.arange(len(dates)), pc.list_value_length(dates).to_numpy())
    columns = (np.cumsum(is_present) - 1)[days - min_day]
    grid = np.full((len(dates), is_present.sum()), np.nan)
    grid[rows, columns] = pc.list_flatten(values).to_numpy(zero_copy_only=False)
    return min_day + np.flatnonzero(is_present), grid


def select_days(grid: np.ndarray, days: np.ndarray, subset: np.ndarray) -> np.ndarray:
    """Select the columns for a ``subset`` of the grid's ``days``."""
    return (
        grid
        if len(subset) == len(days)
        else grid.take(np.searchsorted(days, subset), axis=1)
    )


def positions_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each cell's zero-based position within its row, given sorted row indices."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def forward_fill(grid: np.ndarray) -> np.ndarray:
    """Fill each missing value with the last preceding observation in its series."""
    valid_columns = np.where(np.isnan(grid), 0, np.arange(grid.shape[1]))
    return np.take_along_axis(
        grid, np.maximum.accumulate(valid_columns, axis=1), axis=1
    )


def grid_returns(closes: np.ndarray) -> np.ndarray:
    """Compute simple returns between adjacent columns, with NaN after a missing or zero close."""
    prev_closes = closes[:, :-1]
    return closes[:, 1:] / np.where(prev_closes == 0, np.nan, prev_closes) - 1


def complete_columns(grid: np.ndarray) -> np.ndarray:
    """Return the columns with no missing values."""
    return grid[:, ~np.isnan(grid).any(axis=0)]


def summarise_block(block: pa.Table, ffill: bool) -> pa.Table:
    """Reduce a block to a single summary series for selecting complete dates.

    The summary covers all dates in the block. It is NaN where any series is missing, zero where
    any is zero, and one elsewhere, so including it filters out the same dates as the full block.
    """
    days, grid = to_grid(block["dates"], block["values"])
    values = np.abs(np.sign(forward_fill(grid) if ffill else grid)).min(axis=0)
    dates = pa.array([days.astype(np.int32)]).cast(pa.list_(pa.date32()))
    summary = {"dates": dates, "values": pa.array([values])}
    if is_compressed(block["values"]):
        summary = {name: deflated(lists) for name, lists in summary.items()}
    return pa.table(
        {name: summary.get(name, block[name][:1]) for name in block.column_names}
    )
