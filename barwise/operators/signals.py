"""Technical indicator signals: crossovers, band breaches, RSI zones and scorecard history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import labels
from barwise.functions.folds import named_struct
from barwise.functions.numeric import exceeds_tolerance, fraction_true
from barwise.operators.indicators import (
    with_momentum,
    with_price_overlays,
    with_technicals,
)
from barwise.operators.panel import filter_stocks, to_bars
from barwise.operators.returns import forward_return
from barwise.operators.runs import (
    run_dates,
    find_transition_bars,
    with_run_start_in_place,
)
from barwise.settings import STANDARD_WINDOWS

# RSI thresholds to sweep, and the forward-return horizon (in bars) used to score a signal.
BUY_THRESHOLDS = (30, 40, 50, 60)
SELL_THRESHOLDS = (40, 50, 65, 70)
SIGNAL_HORIZON = 20


def macd_crossovers(histories: DataFrame) -> DataFrame:
    """Return the stock bars where MACD crosses its signal line."""
    bars = with_momentum(to_bars(filter_stocks(histories))).withColumn(
        "trend", labels.macd_trend()
    )
    # The first bar with a signal line has no prior trend, so it cannot be a crossover.
    has_prior_trend = (
        F.col("bar_no") >= STANDARD_WINDOWS.macd_slow + STANDARD_WINDOWS.macd_signal
    )
    runs = with_run_start_in_place(bars.drop("rsi_14", "macd_signal"), "trend")
    crossovers = runs.where(has_prior_trend & (F.col("run_start") == F.col("bar_no")))
    return crossovers.select("date", "ticker", "close", "trend", "macd", "macd_hist")


def moving_average_crosses(histories: DataFrame) -> DataFrame:
    """Return the stock bars where the 50-bar moving average starts or stops exceeding the 200-bar one."""
    short_ma = F.col("ma_50")
    long_ma = F.col("ma_200")
    cross_type = F.when(
        exceeds_tolerance(short_ma - long_ma, long_ma), "golden"
    ).otherwise("death")
    bars_with_ma = with_price_overlays(to_bars(filter_stocks(histories))).where(
        long_ma.isNotNull()
    )
    crossovers = find_transition_bars(
        bars_with_ma.withColumn("cross_type", cross_type), "cross_type"
    )
    return crossovers.select("date", "ticker", "cross_type", short_ma, long_ma)


def bollinger_breaches(histories: DataFrame) -> DataFrame:
    """Return stock closes outside the Bollinger Bands. ``percent_b`` is 0 at the lower band, 1 at the upper."""
    close = F.col("close")
    upper = F.col("bb_upper")
    lower = F.col("bb_lower")
    bars = with_price_overlays(to_bars(filter_stocks(histories)))
    breaches = bars.where(
        exceeds_tolerance(F.greatest(close - upper, lower - close), close)
    )
    side = F.when(close > upper, "upper").otherwise("lower").alias("side")
    percent_b = F.try_divide(close - lower, upper - lower).alias("percent_b")
    return breaches.select("date", "ticker", close, upper, lower, side, percent_b)


def rsi_zones(histories: DataFrame) -> DataFrame:
    """Return each stock bar's RSI zone and the number of consecutive bars in that zone so far."""
    bars = with_momentum(to_bars(filter_stocks(histories)))
    zone = labels.rsi_zone(F.col("rsi_14"))
    with_zone = bars.select(
        "date", "ticker", "bar_no", "rsi_14", zone.alias("rsi_zone")
    )
    with_zone = with_run_start_in_place(with_zone, "rsi_zone")
    run_length = (F.col("bar_no") - F.col("run_start") + 1).cast("bigint")
    return with_zone.select(
        "date", "ticker", "rsi_14", "rsi_zone", run_length.alias("bars_in_zone")
    )


def find_scorecard_runs(histories: DataFrame) -> DataFrame:
    """Group each stock's consecutive bars into runs with the same scorecard signal."""
    bars = with_technicals(to_bars(filter_stocks(histories)), "ma_50")
    scored = bars.select(
        "date", "ticker", "bar_no", labels.scorecard_signal().alias("signal_scorecard")
    )
    return (
        with_run_start_in_place(scored, "signal_scorecard")
        .groupBy("ticker", "run_start", "signal_scorecard")
        .agg(*run_dates(), F.count("*").alias("n_bars"))
        .select("ticker", "start_date", "end_date", "signal_scorecard", "n_bars")
    )


def scorecard_limit_sweep(
    histories: DataFrame,
    buy_thresholds: Sequence[int] = BUY_THRESHOLDS,
    sell_thresholds: Sequence[int] = SELL_THRESHOLDS,
    horizon: int = SIGNAL_HORIZON,
) -> DataFrame:
    """Compute scorecard signal counts, mean forward return and hit rate for each RSI threshold.

    A signal is a hit if the price has moved in the predicted direction ``horizon`` bars later. All
    thresholds are evaluated in one pass, and a threshold with no signals still gets a row.
    """
    rules = F.array(
        *(
            named_struct(side=F.lit(side), rsi_limit=F.lit(threshold))
            for side, thresholds in (("BUY", buy_thresholds), ("SELL", sell_thresholds))
            for threshold in thresholds
        )
    )
    is_buy = F.col("side") == "BUY"
    threshold = F.col("rsi_limit")
    outcome = F.col("outcome")
    is_triggered = F.when(
        is_buy, labels.all_met(labels.buy_conditions(threshold))
    ).otherwise(labels.all_met(labels.sell_conditions(threshold)))
    bars = to_bars(filter_stocks(histories)).withColumn(
        "outcome", forward_return(horizon)
    )
    signals = (
        with_technicals(bars, "ma_50").select("*", F.inline(rules)).where(is_triggered)
    )
    results = signals.groupBy("side", "rsi_limit").agg(
        F.count("*").alias("n_signals"),
        F.count_distinct("ticker").alias("n_stocks"),
        F.count(outcome).alias("n_scored"),
        F.avg(outcome).alias("mean_forward_return"),
        fraction_true(F.when(is_buy, outcome > 0).otherwise(outcome < 0)).alias(
            "hit_rate"
        ),
    )
    all_rules = histories.sparkSession.tvf.inline(rules)
    all_results = all_rules.join(results, ["side", "rsi_limit"], "left")
    return all_results.fillna(0, ["n_signals", "n_stocks", "n_scored"])
