"""Data quality checks: missing tickers, duplicates, coverage, gaps, stale prices and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import exceeds_tolerance
from barwise.functions.windows import date_ordered_window
from barwise.operators.frames import (
    is_valid_quote,
    extract_closes,
    get_requested_tickers,
)
from barwise.operators.panel import (
    date_span,
    deduplicate_bars,
    filter_stocks,
    to_bars,
    to_histories,
    to_partitioned_histories,
    union_all,
)
from barwise.operators.ranking import with_sum_below
from barwise.operators.returns import with_daily_return
from barwise.operators.runs import find_long_runs
from barwise.schemas import BAR_KEY
from barwise.settings import BENCHMARK

MIN_STALE_BARS = 5
SPIKE_FACTOR = 5
# Relative tolerance for treating two closes of the same bar as equal.
CLOSE_TOLERANCE = 1e-3


def get_download_status(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Classify each requested ticker as ``ok``, ``empty`` (padding only) or ``missing``.

    ``download_failed`` flags downloads in which no ticker is ``ok``.
    """
    key = ["download_id", "ticker"]
    n_rows = F.col("n_rows")
    date_with_close = F.when(F.col("close").isNotNull(), F.col("date"))
    received = (
        extract_closes(frames)
        .groupBy(*key)
        .agg(
            F.count_distinct(date_with_close).alias("n_rows"),
            *date_span(date_with_close),
        )
    )
    status = F.when(n_rows > 0, "ok").when(n_rows == 0, "empty").otherwise("missing")
    # Each window partition is bounded by the number of tickers in the download.
    any_ok = F.bool_or(status == "ok").over(Window.partitionBy("download_id"))
    requested = get_requested_tickers(downloads).join(received, key, "left")
    return requested.select(
        *key,
        F.zeroifnull(n_rows).alias("n_rows"),
        "first_date",
        "last_date",
        status.alias("status"),
        (~any_ok).alias("download_failed"),
    )


def get_load_status(bars: DataFrame, requested: DataFrame) -> DataFrame:
    """Return row count and date range per ticker. Requested tickers with no bars are ``skipped``."""
    loaded = bars.groupBy("ticker").agg(F.count("*").alias("n_rows"), *date_span())
    tickers = requested.select("ticker").distinct()
    counts = loaded.join(tickers, "ticker", "full").fillna(0, ["n_rows"])
    return counts.withColumn(
        "status", F.when(F.col("n_rows") > 0, "loaded").otherwise("skipped")
    )


def find_duplicate_bars(frames: DataFrame) -> DataFrame:
    """Find duplicate bars, labelled ``repeat`` if their closes match and ``conflict`` otherwise."""
    quotes_by_bar = extract_closes(frames).where(is_valid_quote()).groupBy(*BAR_KEY)
    counts = quotes_by_bar.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("download_id").alias("n_downloads"),
        F.count_distinct("close").alias("n_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    duplicate_type = F.when(F.col("n_closes") == 1, "repeat").otherwise("conflict")
    return counts.where(F.col("n_rows") > 1).withColumn("verdict", duplicate_type)


def compute_coverage(**sources: DataFrame) -> DataFrame:
    """Count each ticker's distinct dates per source (``n_<source>``) and across all sources."""
    tagged = union_all(
        df.select(*BAR_KEY, *(F.lit(other == name).alias(other) for other in sources))
        for name, df in sources.items()
    )
    source_flags = tagged.groupBy(*BAR_KEY).agg(
        *(F.bool_or(name).alias(name) for name in sources)
    )
    return source_flags.groupBy("ticker").agg(
        *(F.count_if(name).alias(f"n_{name}") for name in sources),
        F.count("*").alias("n_dates"),
        *date_span(),
    )


def calendar_gaps(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Find pairs of consecutive stock bars that skip one or more benchmark trading days."""
    trading_day_flag = F.max((F.col("ticker") == benchmark).cast("int"))
    calendar = prices.groupBy("date").agg(
        F.unix_date("date").alias("value"), trading_day_flag.alias("amount")
    )
    # One row per date, so this is small enough to broadcast.
    trading_days = with_sum_below(calendar.withColumn("band", F.year("date"))).select(
        "date",
        F.col("below").alias("before"),
        (F.col("below") + F.col("amount")).alias("through"),
    )
    bars = to_bars(to_partitioned_histories(filter_stocks(prices))).join(
        F.broadcast(trading_days), "date"
    )
    intervals = with_daily_return(bars).select(
        "ticker",
        F.lag("date").over(date_ordered_window()).alias("last_bar_date"),
        F.col("date").alias("next_bar_date"),
        (F.col("before") - F.lag("through").over(date_ordered_window())).alias(
            "n_missing"
        ),
        F.col("daily_return").alias("gap_return"),
    )
    return intervals.where(F.col("n_missing") > 0)


def find_stale_runs(prices: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find runs of at least ``min_bars`` consecutive identical closes for each stock."""
    histories = to_histories(filter_stocks(prices), "volume")
    runs = histories.select(
        "ticker", F.inline(find_long_runs(F.col("bars"), "close", min_bars))
    )
    return runs.select(
        "ticker",
        F.array_min("run.date").alias("start_date"),
        F.array_max("run.date").alias("end_date"),
        F.size("run").cast("bigint").alias("n_bars"),
        F.array_max("run.close").alias("close"),
        F.size(F.filter("run.volume", lambda volume: volume > 0))
        .cast("bigint")
        .alias("n_traded"),
        "is_open",
    )


def suspect_closes(prices: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find likely erroneous closes, with the adjacent closes and the first matching ``reason``.

    A ``spike`` is ``factor`` times above or below both adjacent closes. Checking both excludes real
    crashes, which do not revert.
    """
    close = F.col("close")
    prev_close = F.col("close_before")
    next_close = F.col("close_after")
    lower = F.least(prev_close, next_close)
    upper = F.greatest(prev_close, next_close)
    is_spike = (
        (prev_close > 0)
        & (next_close > 0)
        & ((close >= factor * upper) | (factor * close <= lower))
    )
    range_overshoot = F.greatest(close - F.col("high"), F.col("low") - close)
    reason = (
        F.when(close <= 0, "not_positive")
        .when(is_spike, "spike")
        .when(exceeds_tolerance(range_overshoot, close, noise=1e-6), "outside_range")
    )
    adjacent_closes = {
        "close_before": F.lag(close).over(date_ordered_window()),
        "close_after": F.lead(close).over(date_ordered_window()),
    }
    return (
        to_bars(to_partitioned_histories(prices, "high", "low"))
        .withColumns(adjacent_closes)
        .select("date", "ticker", close, prev_close, next_close, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def reconcile(
    prices: DataFrame, incoming: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Count overlapping and restated closes for each stored ticker that overlaps ``incoming``.

    If the first overlapping bar is restated and older stored bars were not resent, an upsert would
    introduce a false price jump between them. Such tickers are flagged ``needs_refetch``.
    """
    incoming_closes = incoming.select(*BAR_KEY, F.col("close").alias("fresh_close"))
    joined = deduplicate_bars(prices).join(incoming_closes, BAR_KEY, "left")
    close = F.col("close")
    is_shared = F.col("fresh_close").isNotNull()
    is_restated = exceeds_tolerance(
        F.abs(F.col("fresh_close") - close), close, tolerance
    )
    first_shared, first_restated = (
        F.min(F.when(cond, F.col("date"))) for cond in (is_shared, is_restated)
    )
    needs_refetch = first_restated.eqNullSafe(first_shared) & (
        F.min("date") < first_shared
    )
    counts = joined.groupBy("ticker").agg(
        F.count("*").alias("n_stored"),
        F.count_if(is_shared).alias("n_shared"),
        F.count_if(is_restated).alias("n_restated"),
        first_restated.alias("first_restated"),
        needs_refetch.alias("needs_refetch"),
    )
    return counts.where(F.col("n_shared") > 0)


def unknown_tickers(
    prices: DataFrame, members: DataFrame, requests: DataFrame
) -> DataFrame:
    """Find user-entered tickers that have no bars, with their watchlist and request counts.

    ``suggestion`` is the stored ticker that matches after trimming and uppercasing, if unique.
    """
    references = union_all(
        [
            members.select("ticker", "watchlist_id").distinct(),
            requests.select("ticker", "request_id").dropna(),
        ]
    )
    reference_counts = references.groupBy("ticker").agg(
        F.count("watchlist_id").alias("n_watchlists"),
        F.count("request_id").alias("n_requests"),
    )
    known = prices.select("ticker").distinct()
    normalised_ticker = F.upper(F.trim("ticker"))
    suggestions = known.groupBy(normalised_ticker.alias("plain")).agg(
        F.when(F.count("*") == 1, F.min("ticker")).alias("suggestion")
    )
    unknown = reference_counts.join(known, "ticker", "anti").withColumn(
        "plain", normalised_ticker
    )
    return unknown.join(suggestions, "plain", "left").drop("plain")
