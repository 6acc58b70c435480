"""Per-stock volatility and drawdown metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import series
from barwise.functions.finance import annualised_deviation, drawdown
from barwise.functions.windows import (
    date_ordered_window,
    expanding_window,
    full_series_window,
)
from barwise.operators.panel import filter_stocks, to_bars
from barwise.operators.returns import to_return_bars
from barwise.operators.rolling import sum_squared_deviations, with_trailing_sums
from barwise.operators.tracking import StateTracker
from barwise.settings import VOLATILITY_WINDOW

RISK_TRACKER = StateTracker(
    "falls",
    lambda bars: series.build_drawdown_fold(bars["close"]),
    VOLATILITY_WINDOW + 1,
)


def with_rolling_volatility(
    bars: DataFrame, window: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Add ``volatility``: the annualised sample standard deviation of the last ``window`` daily returns."""
    squared = bars.withColumn("square", F.col("daily_return") * F.col("daily_return"))
    stddev = F.sqrt(
        sum_squared_deviations("daily_return", "square", window) / (window - 1)
    )
    with_sums = with_trailing_sums(squared, ["daily_return", "square"], [window])
    return with_sums.select(
        *bars.columns, annualised_deviation(stddev).alias("volatility")
    )


def with_drawdown(bars: DataFrame) -> DataFrame:
    """Add ``peak``, the running maximum close, and the ``drawdown`` from it."""
    with_peak = bars.withColumn("peak", F.max("close").over(expanding_window()))
    return with_peak.withColumn("drawdown", drawdown(F.col("close"), F.col("peak")))


def risk_table(histories: DataFrame) -> DataFrame:
    """Compute rolling volatility, full-period volatility and maximum drawdown to date per stock bar.

    Full-period volatility uses future bars, so it must not feed a forecast (look-ahead bias).
    """
    bars = with_drawdown(to_return_bars(filter_stocks(histories))).withColumns(
        {
            "deviation": F.stddev_samp("daily_return").over(full_series_window()),
            "max_drawdown": F.min("drawdown").over(expanding_window()),
        }
    )
    return with_rolling_volatility(bars).select(
        "date",
        "ticker",
        F.col("volatility").alias("rolling_volatility_30d"),
        annualised_deviation(F.col("deviation")).alias("annualised_volatility"),
        "max_drawdown",
    )


def get_latest_risk(states: DataFrame) -> DataFrame:
    """Return ``RISK_TRACKER`` states with the peak, drawdowns and volatility as of the latest bar."""
    closes = F.col("tail.close")
    return_stats = F.col("recent")
    drawdown_state = F.col("falls")
    stddev = F.when(return_stats["n"] == VOLATILITY_WINDOW, return_stats["deviation"])
    return states.withColumn(
        "recent", series.summary_stats(series.daily_returns(closes))
    ).select(
        "ticker",
        series.nth_from_end(F.col("tail.date")).alias("date"),
        drawdown_state["peak"].alias("peak_close"),
        drawdown(series.nth_from_end(closes), drawdown_state["peak"]).alias("drawdown"),
        drawdown_state["worst"].alias("max_drawdown"),
        annualised_deviation(stddev).alias("rolling_volatility_30d"),
        "falls",
        "tail",
    )


def drawdown_episodes(histories: DataFrame) -> DataFrame:
    """Return each stock's drawdown periods, with the trough and the recovery date, if any."""
    at_peak = F.col("close") >= F.col("peak")
    bars = with_drawdown(to_bars(filter_stocks(histories))).withColumns(
        {
            "peak_date": F.max(F.when(at_peak, F.col("date"))).over(expanding_window()),
            "next_date": F.lead("date").over(date_ordered_window()),
        }
    )
    drawdown_bars = bars.where(~at_peak)
    return drawdown_bars.groupBy("ticker", "peak_date").agg(
        F.max("peak").alias("peak_close"),
        F.min(F.struct("close", "date"))["date"].alias("trough_date"),
        drawdown(F.min("close"), F.max("peak")).alias("depth"),
        F.max_by("next_date", "date").alias("recovery_date"),
        F.count("*").alias("n_bars"),
    )
