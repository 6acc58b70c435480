"""Freshness checks and refresh logic for the watchlists' cached price files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import interval_hours, timestamp_ntz_literal
from barwise.operators.csv_lines import parse_lines
from barwise.operators.frames import frames_to_bars
from barwise.operators.panel import date_span
from barwise.operators.ranking import latest_per_key
from barwise.schemas import BAR_COLUMNS, BAR_KEY
from barwise.settings import MAX_STORE_AGE

STORE_COLUMNS = ("watchlist_id", *BAR_COLUMNS, "stored_at")


def check_freshness(
    watchlists: DataFrame,
    files: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_STORE_AGE,
) -> DataFrame:
    """Return each watchlist's latest file and age, marked stale if missing or over ``max_age``."""
    latest_files = files.groupBy("watchlist_id").agg(
        F.count("*").alias("n_files"),
        F.max(F.struct("modified_at", "file_id")).alias("newest"),
    )
    stored_at = F.col("newest.modified_at")
    age = timestamp_ntz_literal(as_of) - stored_at
    return watchlists.join(latest_files, "watchlist_id", "left").select(
        "watchlist_id",
        F.zeroifnull("n_files").alias("n_files"),
        "newest.file_id",
        stored_at.alias("stored_at"),
        interval_hours(age).alias("age_hours"),
        (age.isNull() | (age > F.lit(max_age))).alias("is_stale"),
    )


def get_cached_bars(caches: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse bars from the valid lines of each file selected by ``check_freshness``."""
    cached_lines = lines.join(
        caches.select("watchlist_id", "file_id", "stored_at"), "file_id"
    )
    return parse_lines(cached_lines).where("is_good").select(*STORE_COLUMNS, "line_no")


def get_downloaded_bars(
    watchlists: DataFrame, downloads: DataFrame, frames: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the bars in each watchlist's latest download, with no fallback if it is empty."""
    latest = latest_per_key(downloads, ["watchlist_id"], ["fetched_at", "download_id"])
    download_keys = latest.select("watchlist_id", "download_id").join(
        watchlists, "watchlist_id", "semi"
    )
    bars = frames_to_bars(
        frames.join(download_keys, "download_id"), as_of, per=["watchlist_id"]
    )
    return bars.withColumn("stored_at", timestamp_ntz_literal(as_of))


def select_latest_stores(
    caches: DataFrame, cached_bars: DataFrame, rebuilt_bars: DataFrame
) -> DataFrame:
    """Select each watchlist's bars from its cache file or rebuilt store, whichever is newer.

    Bars within a file are deduplicated, keeping the last line.
    """
    file_times = caches.select("watchlist_id", F.col("stored_at").alias("file_time"))
    is_newer = F.col("file_time").isNull() | (F.col("stored_at") > F.col("file_time"))
    newer_bars = (
        rebuilt_bars.join(file_times, "watchlist_id")
        .where(is_newer)
        .select(*STORE_COLUMNS)
    )
    retained_bars = cached_bars.join(
        newer_bars.select("watchlist_id").distinct(), "watchlist_id", "anti"
    )
    deduplicated = latest_per_key(
        retained_bars, ["watchlist_id", *BAR_KEY], ["line_no"]
    )
    return newer_bars.unionByName(deduplicated.select(*STORE_COLUMNS))


def build_serving_report(caches: DataFrame, served_bars: DataFrame) -> DataFrame:
    """Report each watchlist's price source and the number of distinct bars served."""
    per_ticker = served_bars.groupBy("watchlist_id", "ticker").agg(
        F.size(F.collect_set("date")).alias("n_bars"), *date_span()
    )
    totals = per_ticker.groupBy("watchlist_id").agg(
        F.sum("n_bars").alias("n_bars"),
        F.count("*").alias("n_tickers"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    served_from = (
        F.when(~F.col("is_stale"), "cache")
        .when(F.col("n_bars") > 0, "vendor")
        .otherwise("failed")
    )
    return (
        caches.join(totals, "watchlist_id", "left")
        .select("watchlist_id", served_from.alias("served_from"), *totals.columns[1:])
        .fillna(0, ["n_bars", "n_tickers"])
    )
