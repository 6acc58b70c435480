"""Incremental technical indicators, computed from saved state without rereading historical bars.

The *carry state* holds each stock's ``momentum`` state and the trailing bars (``tail``) required
by the longest window.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions import momentum, series
from barwise.functions.folds import Fold
from barwise.operators.indicators import (
    TECHNICALS_COLUMNS,
    with_momentum,
    with_price_overlays,
)
from barwise.operators.panel import to_bars
from barwise.schemas import BAR_KEY
from barwise.settings import LONG_MA_WINDOW

_TAIL_BARS = LONG_MA_WINDOW - 1


def first_carry(histories: DataFrame) -> DataFrame:
    """Build the initial carry state from full histories."""
    return _build_carry_state(histories, momentum.build_state_fold(F.col("bars.close")))


def find_old_bar_keys(prices: DataFrame, carry_state: DataFrame) -> DataFrame:
    """Return keys of bars on or before their stock's last processed date, which ``resume`` skips."""
    watermarks = carry_state.select(
        "ticker", series.nth_from_end(F.col("tail"))["date"].alias("last_done")
    )
    keys = prices.select(BAR_KEY).distinct()
    return (
        keys.join(watermarks, "ticker")
        .where(F.col("date") <= F.col("last_done"))
        .select(BAR_KEY)
    )


def resume(histories: DataFrame, carry_state: DataFrame) -> DataFrame:
    """Append each stock's new bars to its ``n_old`` saved bars; either input may lack the stock."""
    watermark = series.nth_from_end(F.col("tail"))["date"]
    new_bars = F.filter(
        "bars", lambda bar: watermark.isNull() | (bar["date"] > watermark)
    )
    tail = F.coalesce("tail", F.array())
    resumed_cols = {
        "momentum": F.coalesce("momentum", momentum.initial_state(F.col("bars.close"))),
        "n_old": F.size(tail),
        "bars": F.concat(tail, F.coalesce(new_bars, F.array())),
    }
    return (
        histories.join(carry_state, "ticker", "full")
        .withColumns(resumed_cols)
        .drop("tail")
    )


def new_technicals(resumed: DataFrame) -> DataFrame:
    """Compute indicators for the new bars only. Results match a full recomputation."""
    updated_histories = resumed.where(F.size("bars") > F.col("n_old"))
    bars = with_price_overlays(to_bars(updated_histories, "n_old", "momentum"))
    return with_momentum(bars.where(F.col("bar_no") > F.col("n_old"))).select(
        *TECHNICALS_COLUMNS
    )


def next_carry(resumed: DataFrame) -> DataFrame:
    """Return the carry state after processing the new bars."""
    new_closes = F.slice("bars.close", F.col("n_old") + 1, F.size("bars"))
    return _build_carry_state(
        resumed, momentum.build_state_fold(new_closes, F.col("momentum"))
    )


def _build_carry_state(histories: DataFrame, state_fold: Fold) -> DataFrame:
    state_cols = {
        "momentum": state_fold.last(),
        "tail": series.last_values(F.col("bars"), _TAIL_BARS),
    }
    return histories.withColumns(state_cols).drop("bars", "n_old")
