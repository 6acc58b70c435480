"""Plan vendor refetch requests from data quality findings, keeping their number and size low.

A *finding* is a ``ticker``, a ``reason`` and a date range from ``start_date`` to ``end_date``
(exclusive, as in a download). A ticker has at most a few findings per date, so per-ticker window
partitions are bounded by the number of dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.dates import day_of
from barwise.operators import quality
from barwise.operators.panel import union_all
from barwise.operators.ranking import with_sum_below
from barwise.settings import BENCHMARK, LOOKBACK_DAYS

# Refetching up to this many days of valid data is cheaper than making another request.
MAX_MERGE_GAP_DAYS = 30
TICKERS_PER_REQUEST = 50

_RANGE_COLUMNS = ["start_date", "end_date"]


def find_refetch_ranges(
    prices: DataFrame,
    reconciled: DataFrame,
    members: DataFrame,
    as_of: date,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Find the date ranges of stored prices to refetch, with a reason for each.

    The reasons are a ``gap`` over trading days, a ``suspect`` close, a history that ``reconciled``
    shows to be partly ``restated``, and a watchlist ticker that is ``behind`` the benchmark.
    Tickers on no watchlist may have been delisted, so they are not requested past their last bar.
    """

    def to_findings(
        df: DataFrame, reason: str, start: Column | str, end: Column | str
    ) -> DataFrame:
        return df.select("ticker", F.lit(reason), start, end).toDF(
            "ticker", "reason", *_RANGE_COLUMNS
        )

    (last_benchmark_date,) = (
        prices.where(F.col("ticker") == benchmark).agg(F.max("date")).first()
    )
    last_bar_dates = prices.groupBy("ticker").agg(F.max("date").alias("last_bar_date"))
    lagging = last_bar_dates.where(
        F.col("last_bar_date") < F.lit(last_benchmark_date).cast("date")
    )
    lagging = lagging.join(members.select("ticker").distinct(), "ticker", "semi")
    restated = reconciled.where("needs_refetch")
    as_of_date = day_of(as_of)
    gap_start = F.date_add("last_bar_date", 1)
    return union_all(
        [
            to_findings(
                quality.calendar_gaps(prices, benchmark),
                "gap",
                gap_start,
                "next_bar_date",
            ),
            to_findings(
                quality.suspect_closes(prices), "suspect", "date", F.date_add("date", 1)
            ),
            to_findings(
                restated, "restated", F.date_sub(as_of_date, LOOKBACK_DAYS), as_of_date
            ),
            to_findings(lagging, "behind", gap_start, as_of_date),
        ]
    )


def merge_ranges(
    findings: DataFrame, bridge_days: int = MAX_MERGE_GAP_DAYS
) -> DataFrame:
    """Merge each ticker's findings that overlap or are at most ``bridge_days`` apart.

    Each range has ``n_findings`` and comma-separated ``reasons``. Duplicate findings count once.
    """
    ticker_window = Window.partitionBy("ticker").orderBy(*_RANGE_COLUMNS, "reason")
    prev_max_end = F.max("end_date").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = F.datediff("start_date", prev_max_end) > bridge_days
    flagged = findings.distinct().withColumn("is_apart", starts_new_range)
    numbered = flagged.withColumn(
        "range_no", F.count_if("is_apart").over(ticker_window)
    )
    ranges = numbered.groupBy("ticker", "range_no").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count("*").alias("n_findings"),
        F.array_join(F.sort_array(F.collect_set("reason")), ",").alias("reasons"),
    )
    return ranges.drop("range_no")


def assign_request_batches(
    ranges: DataFrame, max_tickers: int = TICKERS_PER_REQUEST
) -> DataFrame:
    """Add a 1-based ``batch_no`` that batches tickers with the same date range, in ticker order.

    After an outage all tickers share one range, so the numbering is distributed across tasks.
    """
    if max_tickers < 1:
        raise ValueError("A request needs room for at least one ticker.")
    levels = ranges.withColumns(
        {"value": F.col("ticker"), "amount": F.lit(1).cast("bigint")}
    )
    batch_no = F.call_function("div", F.zeroifnull("below"), F.lit(max_tickers)) + 1
    return with_sum_below(levels, _RANGE_COLUMNS).select(
        *_RANGE_COLUMNS, batch_no.alias("batch_no"), "ticker", "n_findings", "reasons"
    )
