"""Data quality checks for price freshness, completeness and validity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import caches, feed, frames, panel, quality, refetches, sketches
from barwise.plans.loading import load_cache_files, load_members
from barwise.schemas import BAR_COLUMNS
from barwise.settings import BENCHMARK, DEFAULT_AS_OF
from barwise.sources.inputs import read_input
from barwise.sources.workspace import materialise

__all__ = [
    "source_freshness",
    "ingest_status",
    "duplicate_key_audit",
    "ticker_coverage",
    "approx_feed_coverage",
    "calendar_gaps",
    "stale_price_runs",
    "suspect_closes",
    "store_reconciliation",
    "refetch_plan",
    "unknown_tickers",
]


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    cache_dir: str | None = None,
) -> DataFrame:
    """Flag watchlists whose cached prices are missing or more than 20 hours old.

    If ``cache_dir`` is set, ages come from the metadata of its files, without opening them.
    """
    watchlists = read_input(spark, data_dir, "watchlists")
    files = load_cache_files(spark, data_dir, cache_dir)
    return caches.check_freshness(watchlists, files, as_of).drop("stored_at")


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each requested ticker in each download."""
    return quality.get_download_status(
        read_input(spark, data_dir, "downloads"),
        read_input(spark, data_dir, "vendor_frames"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate vendor bars and whether their closes match."""
    return quality.find_duplicate_bars(read_input(spark, data_dir, "vendor_frames"))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dates per ticker in the store, the vendor frames and the feed."""
    quotes = frames.extract_closes(read_input(spark, data_dir, "vendor_frames"))
    return quality.compute_coverage(
        store=read_input(spark, data_dir, "price_bars"),
        frames=quotes.where(frames.is_valid_quote()),
        feed=feed.get_valid_records(read_input(spark, data_dir, "vendor_bars")),
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of symbols and bars in the feed."""
    return sketches.estimate_feed_coverage(read_input(spark, data_dir, "vendor_bars"))


def calendar_gaps(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """List gaps in each stock's trading days, where a "daily" return spans several days."""
    return quality.calendar_gaps(read_input(spark, data_dir, "price_bars"), benchmark)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of unchanged closes, which understate volatility and distort indicators."""
    return quality.find_stale_runs(read_input(spark, data_dir, "price_bars"))


def suspect_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored closes that are likely errors. A single one can skew a stock's metrics."""
    return quality.suspect_closes(read_input(spark, data_dir, "price_bars"))


def store_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the store with the feed before a merge, and flag tickers for a full refetch."""
    stored_bars = panel.filter_to_lookback(
        read_input(spark, data_dir, "price_bars"), as_of
    )
    feed_bars = feed.feed_to_bars(read_input(spark, data_dir, "vendor_bars"), as_of)
    return quality.reconcile(stored_bars, feed_bars)


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    benchmark: str = BENCHMARK,
    bridge_days: int = refetches.MAX_MERGE_GAP_DAYS,
    max_tickers: int = refetches.TICKERS_PER_REQUEST,
) -> DataFrame:
    """Plan the downloads needed to repair the store without refetching every history.

    The feed is merged in before the store is checked, so bars already received are not requested.
    Rows with the same ``start_date``, ``end_date`` and ``batch_no`` form one vendor request.
    """
    stored_bars = panel.filter_to_lookback(
        read_input(spark, data_dir, "price_bars"), as_of
    )
    changes = materialise(
        feed.feed_to_changes(read_input(spark, data_dir, "vendor_bars"), as_of)
    )
    merged = materialise(
        feed.merge_bars(feed.build_initial_store(stored_bars), changes).select(
            *BAR_COLUMNS
        )
    )
    reconciled = quality.reconcile(stored_bars, changes)
    members = load_members(spark, data_dir)
    ranges = refetches.find_refetch_ranges(
        merged, reconciled, members, as_of, benchmark
    )
    return refetches.assign_request_batches(
        refetches.merge_ranges(ranges, bridge_days), max_tickers
    )


def unknown_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mistyped or unknown tickers that all other jobs silently drop."""
    table_names = ("price_bars", "watchlist_members", "chart_requests")
    return quality.unknown_tickers(
        *(read_input(spark, data_dir, name) for name in table_names)
    )
