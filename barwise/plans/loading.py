"""Loaders for the inputs shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.panel import (
    to_histories,
    to_partitioned_histories,
    deduplicate_index_bars,
)
from barwise.schemas import BAR_COLUMNS
from barwise.sources import landing
from barwise.sources.buckets import BucketedTable, open_store
from barwise.sources.inputs import read_input


def load_prices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load bars from ``price_bars`` or a job's store, ready to be aggregated into histories.

    Stock bars may still contain duplicates.
    """
    if store_dir:
        return open_store(spark, store_dir).read().select(*BAR_COLUMNS)
    return deduplicate_index_bars(read_input(spark, data_dir, "price_bars"))


def load_histories(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load price histories: one row per ticker with its dates and closes."""
    prices = load_prices(spark, data_dir, store_dir)
    is_bucketed = store_dir and isinstance(open_store(spark, store_dir), BucketedTable)
    return to_histories(prices) if is_bucketed else to_partitioned_histories(prices)


def load_cache_files(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> DataFrame:
    """List the watchlist cache files from ``cache_dir`` if set, otherwise from ``csv_files``."""
    if cache_dir:
        return landing.cache_files(spark, cache_dir)
    return read_input(spark, data_dir, "csv_files")


def load_cache_lines(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> DataFrame:
    """Load the cached CSV lines from ``cache_dir`` if set, otherwise from ``csv_lines``."""
    if cache_dir:
        return landing.cache_lines(spark, cache_dir)
    return read_input(spark, data_dir, "csv_lines")


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tickers in each watchlist."""
    return read_input(spark, data_dir, "watchlist_members")


def create_single_watchlist(spark: SparkSession, tickers: Sequence[str]) -> DataFrame:
    """Build the member rows of a single watchlist (ID 1) from the given tickers."""
    indexed_tickers = spark.tvf.posexplode(F.lit(list(tickers))).toDF(
        "offset", "ticker"
    )
    return indexed_tickers.selectExpr(
        "1L AS watchlist_id", "ticker", "offset + 1 AS position"
    )
