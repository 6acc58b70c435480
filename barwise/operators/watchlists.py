"""Watchlist members and their prices, aligned to a shared calendar.

Tickers are matched exactly as entered. Duplicates count once, and tickers without data are dropped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.dates import in_range
from barwise.functions.finance import price_return
from barwise.functions.folds import named_struct
from barwise.operators.skew import (
    explode_shards,
    salted_join,
    find_hot_keys,
    assign_shard,
    with_shard_count,
)
from barwise.session import run_concurrently

MEMBER_KEY = ["watchlist_id", "ticker"]
BLOCK_KEY = ["watchlist_id", "block"]
BLOCK_SIZE = 400

# Number of dates per chunk when transposing a matrix.
_STRIP_SIZE = 32


def deduplicate_members(members: DataFrame) -> DataFrame:
    """Deduplicate each watchlist's tickers, keeping the lowest ``position``."""
    return members.groupBy(*MEMBER_KEY).agg(F.min("position").alias("position"))


def join_to_members(members: DataFrame, per_ticker: DataFrame) -> DataFrame:
    """Join each ticker's row to every watchlist that contains the ticker."""
    return salted_join(
        deduplicate_members(members), per_ticker, ["ticker"], "watchlist_id"
    )


def member_blocks(
    members: DataFrame, series: DataFrame, size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the members' series, with each watchlist hashed into ``n_shards`` blocks of about ``size``.

    A typical watchlist is one ``block``. A very large one has many, which can be processed in parallel.
    """
    # Both steps run a small, independent job to find hot keys, so they can run concurrently.
    member_series, large_watchlists = run_concurrently(
        members.sparkSession,
        lambda: join_to_members(members, series).drop("position"),
        lambda: find_hot_keys(members, ["watchlist_id"], size),
    )
    with_shards = with_shard_count(member_series, ["watchlist_id"], large_watchlists)
    return with_shards.withColumn("block", assign_shard("ticker"))


def get_member_labels(df: DataFrame) -> DataFrame:
    """Return each watchlist's sorted ``tickers``, which label the columns of its matrices."""
    return df.groupBy("watchlist_id").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )


def build_calendars(blocks: DataFrame) -> DataFrame:
    """Build the watchlist-wide ``calendar`` and per-date ``complete`` flags for each block of closes.

    A date is complete if every member has a return after forward-filling closes. A member has no
    return through its first bar, or from the day after a zero close through its next bar.
    """
    intervals = F.arrays_zip(
        F.array_prepend("values", 0.0).alias("close_before"),
        F.concat(F.array(F.lit(None)), "dates").alias("after"),
        F.col("dates").alias("through"),
    )
    merged = blocks.withColumn(
        "lapses", F.filter(intervals, lambda interval: interval["close_before"] == 0)
    )
    for group_cols in (BLOCK_KEY, ["watchlist_id"]):
        merged = merged.groupBy(*group_cols, "n_shards").agg(
            F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"),
            F.array_distinct(F.flatten(F.collect_list("lapses"))).alias("lapses"),
        )

    def is_complete(day: Column) -> Column:
        return ~F.exists(
            "lapses", lambda gap: in_range(day, gap["after"] + 1, gap["through"])
        )

    return (
        merged.withColumn("calendar", F.sort_array("dates"))
        .withColumn("complete", F.transform("calendar", is_complete))
        .select("watchlist_id", explode_shards().alias("block"), "calendar", "complete")
    )


def align_to_shared_calendar(blocks: DataFrame) -> DataFrame:
    """Reindex blocks of closes to their watchlist's calendar, with NULL for missing bars."""
    padded_dates = F.concat("dates", F.array_except("calendar", "dates"))
    padded_values = F.when(
        F.size("dates") == F.size("calendar"), F.col("values")
    ).otherwise(F.sort_array(F.arrays_zip(padded_dates, "values"))["values"])
    return blocks.join(build_calendars(blocks).hint("merge"), BLOCK_KEY).select(
        *BLOCK_KEY,
        "ticker",
        "complete",
        F.col("calendar").alias("dates"),
        padded_values.alias("values"),
    )


def aligned_returns(blocks: DataFrame) -> DataFrame:
    """Compute each member's return on every watchlist date, forward-filling missing closes."""
    days = F.inline(F.arrays_zip("dates", "values", "complete"))
    aligned = align_to_shared_calendar(blocks).select(
        *BLOCK_KEY, "ticker", days.alias("date", "close", "is_complete")
    )
    # The rows are already partitioned by block, so this window does not shuffle the exploded bars.
    ordered_window = Window.partitionBy(*BLOCK_KEY, "ticker").orderBy("date")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_close = F.col("carried")
    close = F.coalesce("close", prev_close)
    return aligned.withColumn(
        "carried", F.last("close", ignorenulls=True).over(preceding_window)
    ).select(
        *MEMBER_KEY,
        "date",
        close.alias("close"),
        (F.col("close").isNull() & prev_close.isNotNull()).alias("is_filled"),
        price_return(close, prev_close).alias("aligned_return"),
        "is_complete",
    )


def close_matrix(blocks: DataFrame) -> DataFrame:
    """Return one row per watchlist and date, with the members' ``closes`` in ticker order.

    The series are shuffled and transposed in chunks of dates rather than bar by bar.
    """
    starts = F.explode(F.sequence(F.lit(1), F.size("dates"), F.lit(_STRIP_SIZE)))
    slices = {name: F.slice(name, "start", _STRIP_SIZE) for name in ("dates", "values")}
    member_chunks = (
        align_to_shared_calendar(blocks).withColumn("start", starts).withColumns(slices)
    )
    watchlist_chunks = member_chunks.groupBy("watchlist_id", "start").agg(
        F.first("dates").alias("dates"),
        F.sort_array(F.collect_list(F.struct("ticker", "values"))).alias("members"),
    )

    def build_row(day: Column, index: Column) -> Column:
        closes = F.transform("members", lambda member: member["values"][index])
        return named_struct(date=day, closes=closes)

    return (
        watchlist_chunks.select(
            "watchlist_id", F.inline(F.transform("dates", build_row))
        )
        .withColumn("n_present", F.size(F.array_compact("closes")).cast("bigint"))
        .withColumn("is_complete", F.col("n_present") == F.size("closes"))
    )
