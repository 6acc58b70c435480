"""Series-level metrics, computed from a date-ordered array of closing prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.finance import drawdown, price_return
from barwise.functions.folds import Fold, named_struct, evaluate_once
from barwise.functions.numeric import snap_to_close


def first_element(values: Column) -> Column:
    """Return the first element of an array."""
    return F.get(values, 0)


def nth_from_end(values: Column, n: int = 1) -> Column:
    """Return the ``n``-th element from the end (1-based), or NULL if the array is too short."""
    return F.try_element_at(values, F.lit(-n))


def last_values(values: Column, n: int | Column) -> Column:
    """Return the last ``n`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - n + 1, F.lit(1)), n)


def trailing_return(closes: Column, n_bars: int) -> Column:
    """Compute the return over the last ``n_bars`` closes, which span ``n_bars - 1`` periods."""
    return price_return(nth_from_end(closes), nth_from_end(closes, n_bars))


def total(values: Column) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def trailing_mean(closes: Column, n_bars: int) -> Column:
    """Return the mean of the last ``n_bars`` closes, or NULL if the series is too short."""
    mean = total(last_values(closes, n_bars)) / n_bars
    return F.when(
        F.size(closes) >= n_bars,
        evaluate_once(mean, lambda m: snap_to_close(m, nth_from_end(closes))),
    )


def daily_returns(closes: Column) -> Column:
    """Compute close-to-close returns; NULL for the first bar and after a zero close."""
    prev_closes = F.slice(F.array_prepend(closes, 0.0), 1, F.size(closes))
    return F.zip_with(closes, prev_closes, price_return)


def summary_stats(values: Column) -> Column:
    """Return a struct of count ``n``, ``mean`` and sample standard ``deviation``, ignoring NULLs."""

    def build_stats_struct(non_null: Column, mean: Column) -> Column:
        n = F.size(non_null)
        sum_squares = F.aggregate(
            non_null, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )
        return named_struct(
            n=n, mean=mean, deviation=F.when(n > 1, F.sqrt(sum_squares / (n - 1)))
        )

    def compute_stats(non_null: Column) -> Column:
        # Special-case constant arrays, where summation error would cause a non-zero deviation.
        min_value = F.array_min(non_null)
        raw_mean = F.try_divide(total(non_null), F.size(non_null))
        mean = F.when(min_value == F.array_max(non_null), min_value).otherwise(raw_mean)
        return evaluate_once(mean, lambda m: build_stats_struct(non_null, m))

    return evaluate_once(F.array_compact(values), compute_stats)


def build_drawdown_fold(closes: Column) -> Fold:
    """Build a fold that tracks the running ``peak`` close and maximum drawdown (``worst``).

    Drawdown from a zero peak is undefined.
    """

    def update_state(state: Column, close: Column) -> Column:
        peak = F.greatest(state["peak"], close)
        return named_struct(
            peak=peak, worst=F.least(state["worst"], drawdown(close, peak))
        )

    null_double = F.lit(None).cast("double")
    return Fold(closes, named_struct(peak=null_double, worst=null_double), update_state)
