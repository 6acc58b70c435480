"""Rolling sums and sums of squared deviations per ticker.

Spark re-aggregates a sliding window frame for every row, so large windows are composed from lagged
subwindow sums: 200 bars from four sums of 50, and 50 from five sums of 10. Unlike subtracting
cumulative sums, this prevents a bad price from corrupting results after it leaves the window.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.windows import date_ordered_window, rolling_aggregate

_MAX_DIRECT_SUM_WIDTH = 10
# Squared deviations below this fraction of the sum of squares are rounding error on constant input.
_EPSILON = 1e-14


def trailing_sum(column: str, width: int) -> Column:
    """Reference a sum column added by ``with_trailing_sums``."""
    return F.col(_sum_name(column, width))


def with_trailing_sums(
    bars: DataFrame, columns: Sequence[str], widths: Iterable[int]
) -> DataFrame:
    """Add a trailing sum per column and width; NULL if the window is incomplete or contains a NULL."""
    required_widths: set[int] = set()
    for width in widths:
        while width not in required_widths:
            required_widths.add(width)
            width = _subwindow_width(width)
    for width in sorted(required_widths):
        bars = bars.withColumns(
            {_sum_name(name, width): _rolling_sum(name, width) for name in columns}
        )
    return bars


def sum_cross_deviations(x: str, y: str, product: str, width: int) -> Column:
    """Compute the sum of ``(x - mean) * (y - mean)`` over a window from three trailing sums."""
    return (
        trailing_sum(product, width)
        - trailing_sum(x, width) * trailing_sum(y, width) / width
    )


def sum_squared_deviations(x: str, square: str, width: int) -> Column:
    """Sum the squared deviations from the window mean, returning exactly 0 if ``x`` is constant.

    Suitable for returns, whose mean is small relative to their spread. Prices would lose precision.
    """
    sum_sq_dev = sum_cross_deviations(x, x, square, width)
    return F.when(sum_sq_dev <= _EPSILON * trailing_sum(square, width), 0.0).otherwise(
        sum_sq_dev
    )


def _sum_name(column: str, width: int) -> str:
    return f"{column}_sum_{width}"


def _subwindow_width(width: int) -> int:
    """Return the subwindow width to compose a sum from, or ``width`` if it is summed directly."""
    candidates = (
        width // n
        for n in (4, 5, 3, 2)
        if width % n == 0 and width // n >= _MAX_DIRECT_SUM_WIDTH
    )
    return next(candidates, width)


def _rolling_sum(column: str, width: int) -> Column:
    sub_width = _subwindow_width(width)
    if sub_width == width:
        return rolling_aggregate(F.sum, F.col(column), width)
    partial_sum = trailing_sum(column, sub_width)
    window = date_ordered_window()
    return sum(
        (
            F.lag(partial_sum, n).over(window)
            for n in range(sub_width, width, sub_width)
        ),
        partial_sum,
    )
