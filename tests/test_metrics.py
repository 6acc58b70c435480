"""Test returns, risk metrics and indicators on series with known expected values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.functions.numeric import round_half_even
from barwise.operators import (
    anomalies,
    briefings,
    correlation,
    indicators,
    returns,
    risk,
    summary,
)
from barwise.operators.panel import to_bars
from tests.support import (
    assert_same_rows,
    collect_columns,
    day,
    make_df,
    make_histories_df,
    make_members_df,
)

RAMP = list(range(101, 361))
SERIES = {
    "TINY": [100, 110, 99, 99, 118.8],
    "SINGLE": [100],
    "FLAT": [29.200001] * 60,
    "RAMP": RAMP,
    "SHORT_OF_A_YEAR": RAMP[:251],
    "ONE_YEAR": RAMP[:252],
    "BUY": [1400] * 10 + [1000] * 49 + [1002],
    "SELL": [600] * 10 + [1000] * 49 + [998],
}


def random_walk(seed: int, length: int = 400) -> np.ndarray:
    return 100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.02, length))


@pytest.fixture(scope="module")
def summaries(spark):
    rows = summary.summary_table(make_histories_df(spark, SERIES)).collect()
    return {row["ticker"]: tuple(row)[1:] for row in rows}


@pytest.mark.parametrize(
    ("ticker", "expected"),
    [
        ("TINY", (118.8, None, 204.94, 6.12, -10, None, "Bearish", "HOLD")),
        ("SINGLE", (100, None, None, None, 0, None, "Bearish", "HOLD")),
        ("FLAT", (29.2, None, 0, None, 0, 100, "Bearish", "HOLD")),
    ],
)
def test_summary_of_short_and_flat_series(summaries, ticker, expected):
    assert summaries[ticker] == expected


def test_one_year_return_spans_252_closes(summaries):
    one_year_returns = [
        summaries[ticker][1] for ticker in ("SHORT_OF_A_YEAR", "ONE_YEAR", "RAMP")
    ]
    assert one_year_returns == [None, 248.51, 230.28]


def test_scorecard_emits_buy_and_sell_signals(summaries):
    assert summaries["BUY"][-3:] == (15.9, "Bullish", "BUY")
    assert summaries["SELL"][-3:] == (84.1, "Bearish", "SELL")


def test_scorecard_thresholds_are_configurable(spark):
    summary_df = summary.summary_table(
        make_histories_df(spark, SERIES), buy_below=15, sell_above=85
    )
    assert {row["signal_scorecard"] for row in summary_df.collect()} == {"HOLD"}


def test_benchmark_return_spans_missing_benchmark_dates(spark):
    histories = make_histories_df(
        spark, {"A": [100, 110, 121], "^OWN": [200, None, 210]}
    )
    actual = collect_columns(returns.returns_table(histories, benchmark="^OWN"), "date")
    assert actual["cumulative_return"] == pytest.approx([None, 0.1, 0.21])
    assert actual["alpha"] == pytest.approx([None, None, 0.05])


def test_return_is_null_after_zero_close(spark):
    actual = collect_columns(
        returns.returns_table(make_histories_df(spark, {"A": [100, 0, 50, 60]})), "date"
    )
    assert actual["daily_return"] == pytest.approx([None, -1, None, 0.2])
    assert actual["cumulative_return"] == [None, -1, None, -1]


def test_large_moves_are_labelled_by_direction(spark):
    histories = make_histories_df(
        spark, {"A": [100] * 10 + [120] * 10 + [90] * 10, "FLAT": [5] * 30}
    )
    assert [tuple(row) for row in anomalies.anomalies_table(histories).collect()] == [
        (day(11), "A", 120, 20, "Large gain"),
        (day(21), "A", 90, -25, "Large drop"),
    ]


@pytest.mark.parametrize(
    ("carry", "expected"), [(True, (6, 0.679)), (False, (4, 0.636))]
)
def test_missing_close_is_forward_filled_or_drops_two_dates(spark, carry, expected):
    closes = {
        "A": [100, 110, 99, 108.9, 98.01, 107.811, 107.811],
        "B": [50, 55, None, 66, 66, 72.6, 65.34],
    }
    cells = correlation.compute_matrix_cells(
        make_histories_df(spark, closes), make_members_df(spark, "AB"), carry
    )
    (cell,) = cells.where("ticker_a < ticker_b").collect()
    assert (cell["n_dates"], cell["correlation"]) == expected


def test_technicals_and_risk_match_pandas_on_long_series(spark):
    close = pd.Series(random_walk(1, length=6000))
    histories = make_histories_df(spark, {"A": close})

    def ema(values, min_periods, **ewm_kwargs):
        return values.ewm(adjust=False, min_periods=min_periods, **ewm_kwargs).mean()

    delta = close.diff().fillna(0)
    gain, loss = (
        ema(change.clip(lower=0), 14, alpha=1 / 14) for change in (delta, -delta)
    )
    macd = ema(close, 12, span=12) - ema(close, 26, span=26)
    expected = {
        "rsi_14": 100 - 100 / (1 + gain / loss),
        "macd": macd,
        "macd_signal": ema(macd, 9, span=9),
        "bb_upper": close.rolling(20).mean() + 2 * close.rolling(20).std(ddof=0),
        "ma_50": close.rolling(50).mean(),
        "ma_200": close.rolling(200).mean(),
        "rolling_volatility_30d": close.pct_change().rolling(30).std() * np.sqrt(252),
        "max_drawdown": (close / close.cummax() - 1).cummin(),
    }
    joined_df = indicators.technicals_table(histories).join(
        risk.risk_table(histories), "date"
    )
    actual = collect_columns(joined_df.select("date", *expected), "date")
    for name, values in expected.items():
        np.testing.assert_allclose(
            np.array(actual[name], float), values, atol=1e-8, err_msg=name
        )


@pytest.mark.parametrize("width", [1, 7, 23, 60, 126])
def test_outlier_outside_window_does_not_affect_moving_average(spark, width):
    closes = np.r_[1e18, random_walk(2)]
    bars = indicators.with_moving_averages(
        to_bars(make_histories_df(spark, {"A": closes})), mean=width
    )
    expected = pd.Series(closes[1:]).rolling(width).mean().dropna()
    np.testing.assert_allclose(
        collect_columns(bars, "date")["mean"][width:], expected, rtol=1e-12
    )


def test_latest_indicators_exactly_match_last_technicals_row(spark):
    lengths = (1, 13, 14, 25, 26, 33, 34, 400)
    histories = make_histories_df(spark, {f"S{n}": random_walk(n, n) for n in lengths})
    columns = ["ticker", "date", "rsi_14", "macd", "macd_signal"]
    latest_df = indicators.screen_stocks(histories).select(columns)
    expected_df = indicators.technicals_table(histories).join(
        latest_df, columns[:2], "semi"
    )
    assert sorted(latest_df.collect()) == sorted(expected_df.select(columns).collect())


def test_relative_metrics_are_scale_invariant(spark):
    def compute_metrics(scale):
        histories = make_histories_df(spark, {"A": random_walk(3) * scale})
        rsi_df = indicators.technicals_table(histories).select("date", "rsi_14")
        return risk.risk_table(histories).join(rsi_df, "date")

    assert_same_rows(compute_metrics(1), compute_metrics(1234.5))


def test_rounding_matches_numpy_on_ties(spark):
    values = np.arange(-3000, 3000) / 1000
    df = make_df(spark, [(value,) for value in values], "x DOUBLE")
    actual = collect_columns(df.withColumn("y", round_half_even(F.col("x"))), "x")["y"]
    assert list(map(str, actual)) == list(map(str, (values.round(2) + 0.0).tolist()))


def test_digest_lines_are_padded_but_not_truncated(spark):
    histories = make_histories_df(
        spark, {"A.NSB": SERIES["TINY"], "VERY^LONG_TICKER.NS": [1234567.25]}
    )
    members = make_members_df(spark, ["VERY^LONG_TICKER.NS", "A.NSB"])
    (row,) = briefings.build_digests(
        summary.summary_table(histories), members
    ).collect()
    assert row["digest"].split("\n") == [
        "VERYLONG_TICKER | Price: ₹1234567.2 | 1Y Return:    nan% | RSI:   nan | MACD: Bearish "
        " | Sharpe:   nan | Volatility:   nan% | Signal: HOLD",
        "AB           | Price: ₹   118.8 | 1Y Return:    nan% | RSI:   nan | MACD: Bearish "
        " | Sharpe:  6.12 | Volatility: 204.9% | Signal: HOLD",
    ]
