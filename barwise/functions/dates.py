"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.settings import EXCHANGE_UTC_OFFSET, LOOKBACK_DAYS


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a UTC datetime as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(value: date) -> Column:
    """Return the date part of a date or datetime as a literal."""
    return F.make_date(F.lit(value.year), F.lit(value.month), F.lit(value.day))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def trading_date(utc_time: Column) -> Column:
    """Return the exchange-local date of a UTC timestamp."""
    return (utc_time + F.lit(EXCHANGE_UTC_OFFSET)).cast("date")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert via the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def interval_hours(interval: Column) -> Column:
    """Convert a day-time interval to fractional hours."""
    return interval.cast("decimal(20, 6)").cast("double") / 3600


def in_lookback(day: Column, as_of: Column, days: int = LOOKBACK_DAYS) -> Column:
    """Check whether ``day`` is in the lookback window, excluding ``as_of`` (its bar is not final)."""
    return (day >= F.date_sub(as_of, days)) & (day < as_of)


def in_range(day: Column, start: Column, end: Column) -> Column:
    """Check whether ``day`` is between ``start`` and ``end`` inclusive; NULL means unbounded."""
    return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))


def heading_date(day: Column) -> Column:
    """Format a date for headings, such as ``05 Mar 2024``."""
    return F.date_format(day, "dd MMM yyyy")
