"""Incremental monthly watchlist correlations, computed without rereading historical bars.

The *co-moments* of a pair over a set of dates are the date count, each side's mean and sum of
squares, and the sum of products. Co-moments of two periods can be merged (Chan, Golub and LeVeque,
"Updating Formulae and a Pairwise Algorithm for Computing Sample Variances", 1979), so a month's
cumulative correlation needs only that month's closes and the co-moments through the previous month.

Calendars and returns match the correlation matrix: closes are forward-filled over gaps, and a date
is included only if every member has a return on it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import month_start
from barwise.functions.folds import named_struct
from barwise.functions.series import first_element, last_values
from barwise.kernels import comoments
from barwise.operators.panel import to_histories
from barwise.operators.skew import (
    salted_join,
    find_hot_keys,
    assign_shard,
    with_shard_count,
)
from barwise.operators.tiles import map_tiles, with_calendar_placeholders
from barwise.operators.watchlists import join_to_members

# A tile has one row per pair and month, so blocks are smaller than for the correlation matrix.
BLOCK_SIZE = 128
PAIRS_PER_TASK = 60_000

_KEY = ("watchlist_id", "month_start", "ticker_a", "ticker_b")
MOMENTS = ("mean_a", "mean_b", "squares_a", "squares_b", "products")
_SCHEMA = """watchlist_id BIGINT, month_start DATE, ticker_a STRING, ticker_b STRING,
    n_month_dates BIGINT, n_dates BIGINT,
    month_squares_a DOUBLE, month_squares_b DOUBLE, month_products DOUBLE"""


def find_outdated_watchlists(
    members: DataFrame,
    month_ends: DataFrame,
    changed_bars: DataFrame,
    processed: DataFrame,
) -> DataFrame:
    """Find what to recompute per watchlist, given the ``members`` and ``months`` already processed.

    ``since`` is the first month in which a member's bar changed, or NULL if none did. Changing the
    membership or a member's first bar changes which dates are included and invalidates all months.
    The result has the new ``members`` hash, the valid ``months`` and the invalidated ones (``void``).
    """
    first_changes = changed_bars.groupBy("ticker").agg(F.min("date").alias("changed"))
    tickers = month_ends.select(
        "ticker", first_element(F.col("ends.date")).alias("listed")
    )
    current = (
        join_to_members(members, tickers.join(first_changes, "ticker", "left"))
        .groupBy("watchlist_id")
        .agg(
            F.sum(F.xxhash64("ticker").cast("decimal(28, 0)")).alias("members_now"),
            *(month_start(F.min(name)).alias(name) for name in ("changed", "listed")),
        )
    )
    same_members = F.col("is_same")
    months = F.col("months_done")
    valid_months = F.filter(
        months,
        lambda month: same_members & ~(month >= F.col("changed")).eqNullSafe(True),
    )
    comparison_cols = {
        "is_same": F.col("members").eqNullSafe(F.col("members_now")),
        "months_done": F.coalesce("months", F.array()),
    }
    return (
        current.join(processed, "watchlist_id", "full")
        .withColumns(comparison_cols)
        .select(
            "watchlist_id",
            F.col("members_now").alias("members"),
            valid_months.alias("months"),
            F.array_except(months, valid_months).alias("void"),
            F.when(same_members, F.col("changed"))
            .otherwise(F.col("listed"))
            .alias("since"),
        )
    )


def get_months_since(ticker_starts: DataFrame) -> DataFrame:
    """Return each ticker's months with bars from ``since`` onward, based on its month ``ends``."""
    month_ends = ticker_starts.select(
        "ticker", "since", F.explode("ends.date").alias("date")
    )
    ends_in_range = month_ends.where(F.col("date") >= F.col("since"))
    return ends_in_range.select(
        "ticker", month_start(F.col("date")).alias("month_start")
    ).distinct()


def get_series_since(ticker_starts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return closes from ``since`` onward, prepending the previous close dated ``since - 1``."""
    since = F.col("since")
    previous_end = last_values(F.filter("ends", lambda end: end["date"] < since), 1)
    seed_bars = F.transform(
        previous_end, lambda end: named_struct(date=since - 1, close=end["close"])
    )
    bars_in_range = F.filter(
        F.coalesce("bars", F.array()), lambda bar: bar["date"] >= since
    )
    joined = ticker_starts.join(to_histories(bars), "ticker", "left")
    return joined.withColumn("bars", F.concat(seed_bars, bars_in_range)).select(
        "ticker",
        since,
        F.col("bars.date").alias("dates"),
        F.col("bars.close").alias("values"),
    )


def compute_monthly_comoments(
    members: DataFrame, series: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute monthly and cumulative co-moments for all member pairs from ``since`` onward.

    A tile holds every month for its pairs, so it accumulates them locally without a shuffle.
    """
    member_series = salted_join(
        members, series, ["ticker", "since"], "watchlist_id"
    ).drop("since")
    hot_keys = find_hot_keys(members, ["watchlist_id"], block_size)
    with_counts = with_shard_count(member_series, ["watchlist_id"], hot_keys)
    blocks = with_calendar_placeholders(
        with_counts.withColumn("block", assign_shard("ticker")), carry=True
    )
    schema = ", ".join([_SCHEMA, *(f"{name} DOUBLE" for name in MOMENTS)])
    sizes = members.groupBy("watchlist_id").count()
    size = F.col("count")
    n_pairs = sizes.agg(F.zeroifnull(F.sum(size * (size + 1) / 2))).first()[0]
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_pairs / PAIRS_PER_TASK), parallelism)
    return map_tiles(blocks, ["watchlist_id"], comoments.by_month, schema, n_tasks)


def accumulate_comoments(
    monthly: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return each month's correlation along with the cumulative correlation and co-moments.

    ``previous`` holds the output for the latest preceding month, for pairs that have one.
    """
    cumulative = monthly if previous is None else _merge_comoments(monthly, previous)
    return cumulative.select(
        *_KEY,
        "n_month_dates",
        _correlation("month_").alias("month_correlation"),
        "n_dates",
        *MOMENTS,
        _correlation().alias("correlation"),
    )


def _merge_comoments(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Merge each pair's ``current`` co-moments with its ``previous`` ones, if any."""
    join_keys = ["watchlist_id", "ticker_a", "ticker_b"]
    prior, n = F.col("past"), F.col("n_dates")
    fraction = n / (n + prior["n_dates"])
    weight = prior["n_dates"] * fraction
    delta_a, delta_b = (F.col(f"mean_{side}") - prior[f"mean_{side}"] for side in "ab")
    increments = {
        "n_dates": n,
        "mean_a": delta_a * fraction,
        "mean_b": delta_b * fraction,
        "squares_a": F.col("squares_a") + weight * delta_a * delta_a,
        "squares_b": F.col("squares_b") + weight * delta_b * delta_b,
        "products": F.col("products") + weight * delta_a * delta_b,
    }
    joined = current.join(
        previous.select(*join_keys, F.struct(*increments).alias("past")),
        join_keys,
        "left",
    )
    return joined.withColumns(
        {name: F.coalesce(prior[name] + increments[name], name) for name in increments}
    )


def _correlation(prefix: str = "") -> Column:
    squares_a, squares_b, products = (
        F.col(prefix + name) for name in ("squares_a", "squares_b", "products")
    )
    return F.when(
        (squares_a > 0) & (squares_b > 0),
        products / F.sqrt(squares_a) / F.sqrt(squares_b),
    )
