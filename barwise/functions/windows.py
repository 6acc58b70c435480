"""Per-ticker window specifications. Frames count bars, not calendar days.

All share the same partitioning and ordering, so combining them needs only one sort. Each window
partition has one row per date, so its size is bounded by the date range, not the table size.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def date_ordered_window() -> WindowSpec:
    """Return a per-ticker window ordered by date, for offset and ranking functions."""
    return Window.partitionBy("ticker").orderBy("date")


def full_series_window() -> WindowSpec:
    """Return a window over all of a ticker's bars, including those after the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def expanding_window() -> WindowSpec:
    """Return a window over a ticker's bars up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def rolling_window(n: int) -> WindowSpec:
    """Return a window over the current bar and the ``n - 1`` preceding bars."""
    return date_ordered_window().rowsBetween(1 - n, Window.currentRow)


def rolling_aggregate(
    agg_func: Callable[[Column], Column], x: Column, n: int
) -> Column:
    """Aggregate ``x`` over the last ``n`` bars; NULL unless there are ``n`` non-null values."""
    window = rolling_window(n)
    return F.when(F.count(x).over(window) == n, agg_func(x).over(window))
