"""Rules that map indicators to labels. Ties and NULLs never satisfy a condition."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.settings import BUY_BELOW_RSI, OVERBOUGHT_RSI, OVERSOLD_RSI, SELL_ABOVE_RSI

# Columns required by the scorecard in addition to ``close``.
SCORECARD_INDICATORS = ("rsi_14", "macd", "macd_signal", "ma_50")


def buy_conditions(rsi_threshold: float | Column = BUY_BELOW_RSI) -> list[Column]:
    """Return the buy conditions: low RSI, MACD above its signal line, close above the 50-bar MA."""
    return [
        F.col("rsi_14") < rsi_threshold,
        F.col("macd") > F.col("macd_signal"),
        F.col("close") > F.col("ma_50"),
    ]


def sell_conditions(rsi_threshold: float | Column = SELL_ABOVE_RSI) -> list[Column]:
    """Return the sell conditions: high RSI, MACD below its signal line, close below the 50-bar MA."""
    return [
        F.col("rsi_14") > rsi_threshold,
        F.col("macd") < F.col("macd_signal"),
        F.col("close") < F.col("ma_50"),
    ]


def all_met(conditions: list[Column]) -> Column:
    """Check whether all conditions are true."""
    return reduce(operator.and_, conditions)


def count_met(conditions: list[Column]) -> Column:
    """Count the conditions that are true."""
    return reduce(
        operator.add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )


def scorecard_signal(
    buy_below: float = BUY_BELOW_RSI, sell_above: float = SELL_ABOVE_RSI
) -> Column:
    """Return ``BUY`` or ``SELL`` if all three conditions for that side are met, else ``HOLD``."""
    return (
        F.when(all_met(buy_conditions(buy_below)), "BUY")
        .when(all_met(sell_conditions(sell_above)), "SELL")
        .otherwise("HOLD")
    )


def macd_trend() -> Column:
    """Return ``Bullish`` if MACD is above its signal line, otherwise ``Bearish``."""
    return F.when(F.col("macd") > F.col("macd_signal"), "Bullish").otherwise("Bearish")


def rsi_zone(
    rsi: Column, low: float = OVERSOLD_RSI, high: float = OVERBOUGHT_RSI
) -> Column:
    """Classify RSI as ``oversold``, ``overbought`` or ``neutral``, preserving NULLs."""
    return (
        F.when(rsi < low, "oversold")
        .when(rsi > high, "overbought")
        .when(rsi.isNotNull(), "neutral")
    )


def anomaly_label(daily_return: Column) -> Column:
    """Label the direction of a return already flagged as an anomaly."""
    return F.when(daily_return > 0, "Large gain").otherwise("Large drop")
