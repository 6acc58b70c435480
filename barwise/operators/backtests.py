"""Per-stock backtests of indicator strategies against a buy-and-hold baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.finance import drawdown
from barwise.functions.folds import named_struct
from barwise.functions.numeric import exceeds_tolerance
from barwise.operators.indicators import with_momentum, with_price_overlays
from barwise.operators.panel import filter_stocks
from barwise.operators.returns import to_return_bars
from barwise.settings import (
    OVERBOUGHT_RSI,
    OVERSOLD_RSI,
    STANDARD_WINDOWS,
    IndicatorWindows,
)

# Common faster-reacting alternatives to the standard indicator settings.
FAST_WINDOWS = IndicatorWindows(
    rsi=7, macd_fast=5, macd_slow=35, macd_signal=5, bollinger=10, band_width=1.5
)


def backtest(
    histories: DataFrame,
    settings: Sequence[IndicatorWindows] = (STANDARD_WINDOWS, FAST_WINDOWS),
) -> DataFrame:
    """Backtest RSI, MACD and Bollinger strategies for each stock and setting.

    A strategy buys at the close when RSI is oversold, MACD is above its signal line or the price is
    below the lower band, and sells on the opposite signal. Transaction costs are ignored.
    """
    bars = to_return_bars(filter_stocks(histories)).select(
        "ticker", "date", "close", "daily_return"
    )
    close, signals = F.col("close"), F.col("signals")
    bars = bars.withColumn("signals", F.array().cast("array<boolean>"))
    strategies = []

    def with_signal(
        indicators: DataFrame, name: str, buy_strength: Column, sell_strength: Column
    ) -> DataFrame:
        """Register a strategy and append to ``signals``: true to buy, false to sell, else null."""
        strategies.append(name)
        is_buy = exceeds_tolerance(buy_strength, close)
        is_sell = exceeds_tolerance(sell_strength, close)
        signal = F.when(is_buy, True).when(is_sell, False)
        return indicators.withColumn("signals", F.concat(signals, F.array(signal)))

    # Compute Bollinger Bands first, because their windows need no shuffle before the Python steps.
    for w in settings:
        name, overlays = (
            f"bollinger_{w.bollinger}_{w.band_width:g}",
            with_price_overlays(bars, w),
        )
        overlays = with_signal(
            overlays, name, F.col("bb_lower") - close, close - F.col("bb_upper")
        )
        bars = overlays.select(bars.columns)
    for w in settings:
        rsi = F.col(f"rsi_{w.rsi}")
        macd_hist = F.col("macd_hist")
        momentum = with_momentum(bars, w)
        momentum = with_signal(
            momentum, f"rsi_{w.rsi}", OVERSOLD_RSI - rsi, rsi - OVERBOUGHT_RSI
        )
        momentum = with_signal(
            momentum,
            f"macd_{w.macd_fast}_{w.macd_slow}_{w.macd_signal}",
            macd_hist,
            -macd_hist,
        )
        bars = momentum.select(bars.columns)

    days = F.sort_array(F.collect_list(F.struct("date", "daily_return", "signals")))
    results = (
        named_struct(
            strategy=F.lit(name),
            account=_simulate_trades(F.col("days"), strategies.index(name)),
        )
        for name in dict.fromkeys(strategies)
    )
    buy_hold_value = F.aggregate(
        "days.daily_return", F.lit(1.0), lambda acc, r: acc * (1 + F.zeroifnull(r))
    )
    per_ticker = bars.groupBy("ticker").agg(days.alias("days"))
    return per_ticker.select(
        "ticker", buy_hold_value.alias("holding"), F.inline(F.array(*results))
    ).select(
        "ticker",
        "strategy",
        "account.n_trades",
        "account.n_bars_held",
        (F.col("account.value") - 1).alias("strategy_return"),
        (F.col("holding") - 1).alias("buy_hold_return"),
        "account.max_drawdown",
    )


def _simulate_trades(days: Column, signal_index: int) -> Column:
    """Return the final account state after trading one signal, starting from a value of 1."""

    def update_account(account: Column, day: Column) -> Column:
        was_long = account["is_owned"]
        is_long = F.coalesce(day["signals"][signal_index], was_long)
        value = account["value"] * (
            1 + F.zeroifnull(F.when(was_long, day["daily_return"]))
        )
        peak = F.greatest(account["peak"], value)
        return named_struct(
            is_owned=is_long,
            n_trades=account["n_trades"] + (is_long & ~was_long).cast("bigint"),
            n_bars_held=account["n_bars_held"] + was_long.cast("bigint"),
            value=value,
            peak=peak,
            max_drawdown=F.least(account["max_drawdown"], drawdown(value, peak)),
        )

    zero, one = F.lit(0).cast("bigint"), F.lit(1.0)
    initial_account = named_struct(
        is_owned=F.lit(False),
        n_trades=zero,
        n_bars_held=zero,
        value=one,
        peak=one,
        max_drawdown=F.lit(0.0),
    )
    return F.aggregate(days, initial_account, update_account)
