"""Conversion of the vendor's wide-format, pre-adjusted responses to the long-format price panel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.numeric import finite_or_null, to_bigint_or_null
from barwise.operators.panel import filter_to_lookback
from barwise.operators.ranking import latest_per_key
from barwise.schemas import BAR_COLUMNS, BAR_KEY
from barwise.settings import LOOKBACK_DAYS


def _unpack(frames: DataFrame, quotes: Column) -> DataFrame:
    bar_cols = {
        "date": F.col("bar_time").cast("date"),
        "ticker": F.col("quote.symbol"),
        "close": finite_or_null(F.col("quote.close")),
    }
    return frames.select(
        "*", F.posexplode(quotes).alias("quote_no", "quote")
    ).withColumns(bar_cols)


def is_valid_quote() -> Column:
    """Whether a quote has a ticker and a close. Its other numeric fields are optional."""
    return (F.col("ticker") != "") & F.col("close").isNotNull()


def extract_closes(frames: DataFrame) -> DataFrame:
    """Extract each quote's ``date``, ``ticker`` and ``close``. Padding rows have a NULL close."""
    # Selecting the two fields before exploding lets the scan prune the other four.
    fields = (F.col("quotes")[name].alias(name) for name in ("symbol", "close"))
    return _unpack(frames, F.arrays_zip(*fields)).select(
        "download_id", "date", "ticker", "close"
    )


def extract_bars(frames: DataFrame) -> DataFrame:
    """Return one row per quote, with all panel columns and its index in the frame (``quote_no``)."""
    bar_cols = {
        name: finite_or_null(F.col("quote")[name]) for name in ("open", "high", "low")
    }
    bar_cols["volume"] = to_bigint_or_null(F.col("quote.volume"))
    return (
        _unpack(frames, F.col("quotes")).withColumns(bar_cols).drop("quotes", "quote")
    )


def frames_to_bars(
    frames: DataFrame,
    as_of: date,
    per: Sequence[str] = (),
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the latest valid quote for each bar in the lookback window, within each ``per`` group.

    Overlapping downloads conflict after a split or dividend, so the latest fetch takes precedence.
    """
    candidates = filter_to_lookback(
        extract_bars(frames).where(is_valid_quote()), as_of, lookback_days
    )
    latest = latest_per_key(
        candidates, [*per, *BAR_KEY], ["fetched_at", "frame_id", "quote_no"]
    )
    return latest.select(*per, *BAR_COLUMNS)


def files_to_bars(
    frames: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Like ``frames_to_bars`` for frames read from files, keeping ``download_id`` and ``fetched_at``."""
    candidates = filter_to_lookback(
        extract_bars(frames).where(is_valid_quote()), as_of, lookback_days
    )
    latest = latest_per_key(
        candidates, BAR_KEY, ["fetched_at", "frame_id", "file_name"]
    )
    return latest.select(*BAR_COLUMNS, "download_id", "fetched_at")


def get_file_status(frames: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return the load status, quote count and any error for each source file in ``file_names``."""
    file_stats = frames.groupBy("file_name").agg(
        F.max("fetched_at").alias("modified_at"),
        F.sum(F.array_size("quotes.close")).alias("n_quotes"),
        F.max("error").alias("error"),
    )
    error = F.coalesce(
        "error", F.when(F.col("modified_at").isNull(), "The file has no bytes.")
    )
    status = F.when(error.isNotNull(), "unreadable").when(
        F.col("n_quotes") > 0, "loaded"
    )
    return (
        file_names.distinct()
        .join(file_stats, "file_name", "left")
        .select(
            "file_name",
            "modified_at",
            status.otherwise("empty").alias("status"),
            F.zeroifnull("n_quotes").alias("n_quotes"),
            error.alias("error"),
        )
    )


def get_requested_tickers(downloads: DataFrame) -> DataFrame:
    """Return the distinct tickers requested by each download."""
    distinct_tickers = F.array_distinct(F.array_compact("tickers"))
    return downloads.select("download_id", F.explode(distinct_tickers).alias("ticker"))
