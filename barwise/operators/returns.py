"""Per-ticker returns: daily, cumulative, monthly, trailing and relative to the benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions import series
from barwise.functions.dates import month_start
from barwise.functions.finance import (
    compound_return,
    excess_return,
    price_return,
    rebase_price,
)
from barwise.functions.numeric import to_percent
from barwise.functions.windows import date_ordered_window, expanding_window
from barwise.operators.panel import filter_tickers, filter_stocks, to_bars, to_series
from barwise.settings import BARS_PER_YEAR, BENCHMARK, MIN_SHARED_RETURNS
from barwise.sources.workspace import materialise

# Number of closes in each trailing period.
TRAILING_PERIODS = {"1m": 21, "3m": 63, "6m": 126, "1y": BARS_PER_YEAR}


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``, the return since the ticker's previous bar, regardless of date gaps."""
    prev_close = F.lag("close").over(date_ordered_window())
    return bars.withColumn("daily_return", price_return(F.col("close"), prev_close))


def to_return_bars(histories: DataFrame) -> DataFrame:
    """Explode histories into bars with a ``daily_return`` column."""
    return with_daily_return(to_bars(histories))


def to_return_series(histories: DataFrame) -> DataFrame:
    """Convert histories to series of daily returns."""
    return to_series(histories, series.daily_returns(F.col("bars.close")))


def get_nonconstant_stock_returns(
    histories: DataFrame, min_returns: int = MIN_SHARED_RETURNS
) -> DataFrame:
    """Get return series and their ``moments`` for stocks with enough returns and non-zero variance.

    The series are materialised to shared storage because every caller scans them several times.
    """
    returns = to_return_series(filter_stocks(histories))
    with_stats = materialise(
        returns.withColumn("moments", series.summary_stats(F.col("values")))
    )
    return with_stats.where(
        (F.col("moments.n") >= min_returns) & (F.col("moments.deviation") > 0)
    )


def standardise_values() -> Column:
    """Convert the ``values`` from ``get_nonconstant_stock_returns`` to z-scores."""
    stats = F.col("moments")
    return F.transform("values", lambda x: (x - stats["mean"]) / stats["deviation"])


def forward_return(bars_ahead: int) -> Column:
    """Compute the return from this bar to the one ``bars_ahead`` later, or NULL if there is none."""
    return price_return(
        F.lead("close", bars_ahead).over(date_ordered_window()), F.col("close")
    )


def compute_benchmark_returns(
    histories: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute ``benchmark_return`` for each ``date`` in the benchmark's own trading calendar."""
    bars = to_return_bars(filter_tickers(histories, benchmark))
    return bars.select("date", F.col("daily_return").alias("benchmark_return"))


def with_benchmark(bars: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Join ``benchmark_return`` on date and add ``alpha``. Missing dates are not forward-filled.

    ``benchmark`` has one row per date, so it is small enough to broadcast.
    """
    alpha = excess_return(F.col("daily_return"), F.col("benchmark_return"))
    return bars.join(F.broadcast(benchmark), "date", "left").withColumn("alpha", alpha)


def compute_stock_returns(
    histories: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return stock bars with ``daily_return``, ``benchmark_return`` and ``alpha``."""
    return with_benchmark(
        to_return_bars(filter_stocks(histories)),
        compute_benchmark_returns(histories, benchmark),
    )


def returns_table(histories: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute the daily, cumulative, benchmark and excess return of each stock bar, as fractions.

    The cumulative return is NULL wherever the daily return is, so the first bar has NULL, not 0.
    """
    daily = F.col("daily_return")
    cumulative = F.when(
        daily.isNotNull(), F.product(1 + daily).over(expanding_window()) - 1
    )
    return compute_stock_returns(histories, benchmark).select(
        "date",
        "ticker",
        daily,
        cumulative.alias("cumulative_return"),
        "benchmark_return",
        "alpha",
    )


def rebased_prices(histories: DataFrame) -> DataFrame:
    """Rebase every series, including indexes, to start at 100 for comparison on one chart."""
    with_first_close = histories.withColumn(
        "first_close", series.first_element(F.col("bars"))["close"]
    )
    rebased = rebase_price(F.col("close"), F.col("first_close"))
    return to_bars(with_first_close, "first_close").select(
        "date", "ticker", rebased.alias("rebased")
    )


def monthly_returns(histories: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute each stock's compounded return per calendar month, alongside the benchmark's."""
    month = month_start(F.col("date")).alias("month_start")
    stock_monthly = (
        to_return_bars(filter_stocks(histories))
        .groupBy("ticker", month)
        .agg(
            F.count("daily_return").alias("n_returns"),
            compound_return(F.col("daily_return")).alias("monthly_return"),
        )
    )
    benchmark_monthly = (
        compute_benchmark_returns(histories, benchmark)
        .groupBy(month)
        .agg(compound_return(F.col("benchmark_return")).alias("benchmark_return"))
    )
    joined = stock_monthly.join(F.broadcast(benchmark_monthly), "month_start", "left")
    return joined.select(*stock_monthly.columns, "benchmark_return")


def trailing_returns(histories: DataFrame) -> DataFrame:
    """Compute each ticker's last close and returns over ``TRAILING_PERIODS`` and its full history."""
    closes = F.col("bars.close")
    cumulative_return = price_return(
        series.nth_from_end(closes), series.first_element(closes)
    )
    return histories.select(
        "ticker",
        F.size(closes).cast("bigint").alias("n_bars"),
        series.nth_from_end(F.col("bars"))["date"].alias("last_date"),
        series.nth_from_end(closes).alias("last_close"),
        *(
            to_percent(series.trailing_return(closes, n_bars)).alias(
                f"return_{period}_pct"
            )
            for period, n_bars in TRAILING_PERIODS.items()
        ),
        to_percent(cumulative_return).alias("return_all_pct"),
    )
