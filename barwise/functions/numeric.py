"""Numeric cleaning and rounding. Missing values are always NULL, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_LIMIT = 2.0**63


def is_finite(x: Column) -> Column:
    """Check whether ``x`` is finite; false for NULL, NaN and infinities."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return x.isNotNull() & (F.abs(x) < math.inf)


def finite_or_null(x: Column) -> Column:
    """Replace NaN and infinite values with NULL."""
    return F.when(is_finite(x), x)


def to_bigint_or_null(x: Column) -> Column:
    """Truncate ``x`` to a bigint, returning NULL on 64-bit overflow."""
    return F.when((x >= -_BIGINT_LIMIT) & (x < _BIGINT_LIMIT), x.try_cast("bigint"))


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy does, and never return -0.0.

    Spark's ``round`` and ``bround`` use the decimal representation and resolve ties differently.
    """
    scale = 10.0**decimals
    return F.rint(x * scale) / scale + 0.0


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage rounded to two decimal places."""
    return round_half_even(fraction * 100)


def clip_to_limit(x: Column, limit: float) -> Column:
    """Clip ``x`` to ``[-limit, limit]``, preserving NULLs."""
    return F.when(x > limit, limit).when(x < -limit, -limit).otherwise(x)


def exceeds_tolerance(difference: Column, scale: Column, noise: float = 1e-9) -> Column:
    """Check whether a price difference exceeds the tolerance ``noise``, relative to ``scale``."""
    return difference > noise * F.abs(scale)


def snap_to_close(mean: Column, close: Column) -> Column:
    """Return ``close`` if ``mean`` is within floating-point summation error of it, else ``mean``.

    Without this, rounding error could put a constant price above or below its own average.
    """
    return F.when(F.abs(mean - close) <= 1e-14 * F.abs(close), close).otherwise(mean)


def fraction_true(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring NULLs."""
    return F.avg(condition.cast("double"))
