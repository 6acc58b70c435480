"""Check configurable indicators and strategy backtests against pandas and loop-based references."""

import pandas as pd
import pytest

from barwise.operators.backtests import FAST_WINDOWS
from barwise.plans import report, signals
from barwise.settings import STANDARD_WINDOWS, IndicatorWindows


def load_stock_closes(data_dir: str) -> dict[str, pd.Series]:
    bars = pd.read_parquet(f"{data_dir}/price_bars.parquet").drop_duplicates(
        ["ticker", "date"]
    )
    stocks = bars[~bars["ticker"].str.startswith("^")].sort_values("date")
    return dict(list(stocks.groupby("ticker")["close"]))


def compute_indicators(close: pd.Series, windows: IndicatorWindows) -> pd.DataFrame:
    def ema(values: pd.Series, span: int) -> pd.Series:
        return values.ewm(span=span, min_periods=span, adjust=False).mean()

    delta = close.diff().fillna(0)
    wilder_params = {
        "alpha": 1 / windows.rsi,
        "min_periods": windows.rsi,
        "adjust": False,
    }
    gain, loss = (
        change.clip(lower=0).ewm(**wilder_params).mean() for change in (delta, -delta)
    )
    macd = ema(close, windows.macd_fast) - ema(close, windows.macd_slow)
    lags = pd.concat([close.shift(n) for n in range(windows.bollinger)], axis=1)
    middle = lags.mean(axis=1, skipna=False)
    offset = windows.band_width * lags.std(axis=1, ddof=0)
    return pd.DataFrame(
        {
            f"rsi_{windows.rsi}": (100 - 100 / (1 + gain / loss)).mask(loss == 0, 100),
            "macd_hist": macd - ema(macd, windows.macd_signal),
            "bb_lower": middle - offset,
            "bb_upper": middle + offset,
        }
    )


def simulate_trades(
    close: pd.Series, buy_signal: pd.Series, sell_signal: pd.Series
) -> tuple:
    growth = (close / close.shift().where(close.shift() != 0)).fillna(1)
    in_position = False
    n_trades = 0
    n_held = 0
    equity = 1
    peak = 1
    max_drawdown = 0
    for factor, buy, sell, tol in zip(
        growth, buy_signal, sell_signal, 1e-9 * close.abs(), strict=True
    ):
        n_held = n_held + in_position
        equity = equity * factor if in_position else equity
        peak = max(peak, equity)
        max_drawdown = min(max_drawdown, equity / peak - 1)
        n_trades += not in_position and buy > tol
        in_position = not sell > tol if in_position else buy > tol
    return n_trades, n_held, equity - 1, growth.prod() - 1, max_drawdown


def test_technicals_support_custom_windows(spark, awkward_dir):
    options = dict(
        rsi_window=3, macd_fast=2, macd_slow=6, macd_signal=4, bollinger_window=7
    )
    table = report.technicals_table(
        spark, awkward_dir, **options, band_width=0.5
    ).toPandas()
    windows = IndicatorWindows(*options.values(), 0.5)
    expected = pd.concat(
        compute_indicators(close, windows)
        for close in load_stock_closes(awkward_dir).values()
    )
    actual = table.sort_values(["ticker", "date"])[expected.columns]
    assert actual.to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-8, nan_ok=True
    )


def test_backtest_matches_reference_simulation(spark, data_dir):
    expected = {}
    for ticker, close in load_stock_closes(data_dir).items():
        for windows, strategies in (
            (STANDARD_WINDOWS, ("rsi_14", "macd_12_26_9", "bollinger_20_2")),
            (FAST_WINDOWS, ("rsi_7", "macd_5_35_5", "bollinger_10_1.5")),
        ):
            rsi, macd_hist, lower, upper = (
                column for _, column in compute_indicators(close, windows).items()
            )
            rules = (
                (30 - rsi, rsi - 70),
                (macd_hist, -macd_hist),
                (lower - close, close - upper),
            )
            for strategy, rule in zip(strategies, rules, strict=True):
                expected[ticker, strategy] = pytest.approx(
                    simulate_trades(close, *rule), abs=1e-9
                )
    actual = signals.indicator_backtest(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected and len(actual) == len(
        expected
    )
