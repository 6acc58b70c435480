"""Per-stock performance, risk and scorecard summaries, and comparisons between stocks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions import momentum, series
from barwise.functions.dates import day_of
from barwise.functions.finance import (
    annualised_deviation,
    annualised_mean,
    sharpe_ratio,
)
from barwise.functions.folds import Fold, named_struct
from barwise.functions.labels import macd_trend, scorecard_signal
from barwise.functions.numeric import to_percent, round_half_even
from barwise.operators.indicators import get_latest_indicators
from barwise.operators.panel import filter_stocks
from barwise.operators.ranking import rank_values, with_max_below
from barwise.settings import (
    BARS_PER_YEAR,
    BUY_BELOW_RSI,
    LOOKBACK_DAYS,
    RISK_FREE_RATE,
    SELL_ABOVE_RSI,
)


def _build_folds() -> dict[str, Fold]:
    """Build the folds over ``closes`` that a summary needs, keyed by output column name."""
    closes = F.col("closes")
    return {
        "drawdowns": series.build_drawdown_fold(closes),
        "momentum": momentum.build_state_fold(closes),
    }


def _with_metrics(df: DataFrame, risk_free: float) -> DataFrame:
    """Add full-period metrics computed from ``closes``, ``returns`` and the fold states."""
    moments = F.col("moments")
    percentages = {
        "return_1y_pct": to_percent(
            series.trailing_return(F.col("closes"), BARS_PER_YEAR)
        ),
        "annualised_return_pct": to_percent(annualised_mean(moments["mean"])),
        "annualised_volatility_pct": to_percent(
            annualised_deviation(moments["deviation"])
        ),
        "max_drawdown_pct": to_percent(F.col("drawdowns.worst")),
    }
    sharpe = sharpe_ratio(
        F.col("annualised_return_pct") / 100,
        F.col("annualised_volatility_pct") / 100,
        risk_free,
    )
    return (
        df.withColumn("moments", series.summary_stats(F.col("returns")))
        .withColumns({"n_returns": moments["n"], **percentages})
        .withColumn("sharpe_ratio", round_half_even(sharpe))
    )


def _build_summaries(
    metrics: DataFrame, buy_below: float, sell_above: float, *extra_cols: str
) -> DataFrame:
    return metrics.withColumns(
        get_latest_indicators(F.col("closes"), F.col("momentum"))
    ).select(
        *extra_cols,
        "ticker",
        round_half_even(F.col("close")).alias("current_price"),
        "return_1y_pct",
        "annualised_volatility_pct",
        "sharpe_ratio",
        "max_drawdown_pct",
        round_half_even(F.col("rsi_14"), 1).alias("current_rsi"),
        macd_trend().alias("macd_signal"),
        scorecard_signal(buy_below, sell_above).alias("signal_scorecard"),
    )


def compute_stock_metrics(
    histories: DataFrame, risk_free: float = RISK_FREE_RATE
) -> DataFrame:
    """Compute each stock's full-period return and risk, as percentages rounded to two decimals.

    The Sharpe ratio uses the rounded percentages so that it can be reproduced from the output.
    """
    states = {name: fold.last() for name, fold in _build_folds().items()}
    closes = filter_stocks(histories).select(
        "ticker", F.col("bars.close").alias("closes")
    )
    with_states = closes.withColumns(
        {"returns": series.daily_returns(F.col("closes")), **states}
    )
    return _with_metrics(with_states, risk_free)


def summary_table(
    histories: DataFrame,
    risk_free: float = RISK_FREE_RATE,
    buy_below: float = BUY_BELOW_RSI,
    sell_above: float = SELL_ABOVE_RSI,
) -> DataFrame:
    """Return each stock's price, one-year return, risk, RSI, trend and BUY, HOLD or SELL signal.

    Labels are computed before rounding. Here ``macd_signal`` holds the trend label.
    """
    return _build_summaries(
        compute_stock_metrics(histories, risk_free), buy_below, sell_above
    )


def _monthly_lookbacks(as_of_dates: Sequence[date]) -> Column:
    """Return the next ``as_of`` and its lookback's ``start`` and ``end`` offsets per month with a bar."""

    def count_bars_before(cutoff: Column) -> Column:
        n_earlier = F.size(F.filter("bars", lambda bar: bar["date"] < cutoff))
        return F.when(
            series.first_element(F.col("bars"))["date"] < cutoff, n_earlier
        ).otherwise(0)

    def lookback_or_null(bar: Column, index: Column) -> Column:
        as_of = F.last_day(bar["date"]) + 1
        next_date = F.get("bars", index + 1)["date"]
        needs_summary = next_date.isNull() | (next_date >= as_of)
        if as_of_dates:
            needs_summary &= as_of.isin(*map(day_of, as_of_dates))
        start = count_bars_before(as_of - LOOKBACK_DAYS)
        return F.when(
            needs_summary, named_struct(as_of=as_of, start=start, end=index + 1)
        )

    return F.array_compact(F.transform("bars", lookback_or_null))


def build_monthly_summaries(
    histories: DataFrame, as_of_dates: Sequence[date] = ()
) -> DataFrame:
    """Build a summary as of the first day after each month in which a stock has a bar.

    Each summary uses only the lookback window before its ``as_of``, and all averages restart there.
    Lookbacks that start at the same bar share one pass. ``as_of_dates`` optionally filters the dates.
    """
    start = F.col("start")
    lookback_groups = (
        filter_stocks(histories)
        .withColumn("lookbacks", _monthly_lookbacks(as_of_dates))
        .withColumn("start", F.explode(F.array_distinct("lookbacks.start")))
        .withColumn(
            "lookbacks",
            F.filter("lookbacks", lambda lookback: lookback["start"] == start),
        )
        .withColumn("closes", F.slice("bars.close", start + 1, F.size("bars")))
        .withColumn("returns", series.daily_returns(F.col("closes")))
    )
    lengths = F.transform("lookbacks.end", lambda end: end - start)
    states = (fold.at(lengths).alias(name) for name, fold in _build_folds().items())
    months = F.arrays_zip(
        F.col("lookbacks.as_of").alias("as_of"), lengths.alias("length"), *states
    )
    lookback_slices = {
        name: F.slice(name, 1, "length") for name in ("closes", "returns")
    }
    with_states = lookback_groups.select(
        "ticker", *lookback_slices, F.inline(months)
    ).withColumns(lookback_slices)
    return _build_summaries(
        _with_metrics(with_states, RISK_FREE_RATE),
        BUY_BELOW_RSI,
        SELL_ABOVE_RSI,
        "as_of",
    )


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two summaries, returning stocks that were added, removed, or changed trend or scorecard."""

    def select_with_prefix(summary: DataFrame, prefix: str) -> DataFrame:
        return summary.select(
            "ticker",
            F.col("macd_signal").alias(f"{prefix}_trend"),
            F.col("signal_scorecard").alias(f"{prefix}_scorecard"),
            F.col("current_price").alias(f"{prefix}_price"),
        )

    labels_changed = (F.col("old_trend") != F.col("new_trend")) | (
        F.col("old_scorecard") != F.col("new_scorecard")
    )
    change_type = (
        F.when(F.col("old_trend").isNull(), "added")
        .when(F.col("new_trend").isNull(), "removed")
        .when(labels_changed, "changed")
    )
    joined = select_with_prefix(old, "old").join(
        select_with_prefix(new, "new"), "ticker", "full"
    )
    diff_cols = (
        f"{prefix}_{name}"
        for name in ("trend", "scorecard", "price")
        for prefix in ("old", "new")
    )
    changes = joined.select("ticker", change_type.alias("change_type"), *diff_cols)
    return changes.where(F.col("change_type").isNotNull())


def with_sharpe_rank(metrics: DataFrame) -> DataFrame:
    """Add ``sharpe_rank``, 1 for the highest ratio. Ties share a rank; NULL ratios rank last."""
    sort_key = F.coalesce(-F.col("sharpe_ratio"), F.lit(float("inf")))
    ranks = rank_values(metrics, sort_key).select(
        "value", (F.col("n_below") + 1).alias("sharpe_rank")
    )
    return metrics.withColumn("value", sort_key).join(ranks, "value").drop("value")


def with_efficient_frontier(metrics: DataFrame) -> DataFrame:
    """Add ``on_frontier``: whether the stock is Pareto-optimal in one-year return and volatility.

    A stock is on the frontier if it has the highest return at its volatility and a higher return
    than every less volatile stock, so a running maximum replaces pairwise comparison. The flag is
    NULL if either metric is missing.
    """
    volatility = F.col("annualised_volatility_pct")
    return_1y = F.col("return_1y_pct")
    best_per_volatility = (
        metrics.where(volatility.isNotNull() & return_1y.isNotNull())
        .groupBy(volatility.alias("value"))
        .agg(F.max(return_1y).alias("amount"))
    )
    running_max = with_max_below(best_per_volatility)
    best_lower_vol_return = F.coalesce("below", F.lit(float("-inf")))
    on_frontier = (return_1y == F.col("amount")) & (return_1y > best_lower_vol_return)
    return metrics.join(running_max, volatility == F.col("value"), "left").select(
        *metrics.columns, on_frontier.alias("on_frontier")
    )
