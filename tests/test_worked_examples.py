"""Test jobs on small inputs against hand-calculated results."""

import math
from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from barwise.jobs import JOBS
from tests.awkward import NOW, write_tables
from tests.support import make_bar_rows, day

ANNUALISATION_FACTOR = math.sqrt(252)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_job(name, series=None, options=None, **tables):
        rows = {"price_bars": make_bar_rows(series or {}), **tables}
        data_dir = write_tables(tmp_path_factory.mktemp("example"), rows)
        return sorted(
            map(tuple, JOBS[name](spark, data_dir, **options or {}).collect())
        )

    return run_job


def closes(returns) -> list[float]:
    return [*np.cumprod([1.0, *np.add(returns, 1)])]


def members(*watchlists: list[str]) -> list[tuple]:
    numbered = enumerate(watchlists, start=1)
    return [
        (n, name, pos)
        for n, names in numbered
        for pos, name in enumerate(names, start=1)
    ]


def test_drawdown_episodes(run):
    series = {
        "A": [10, 8, 8, 10, 12, None, 9],
        "ZERO": [0, -1, 0],
        "UP": [1, 1, 2],
        "^IDX": [2, 1],
    }
    assert run("drawdown_episodes", series) == [
        ("A", day(1), 10, day(2), approx(-0.2), day(4), 2),
        ("A", day(5), 12, day(7), -0.25, None, 1),
        ("ZERO", day(1), 0, day(2), None, day(3), 1),
    ]


def test_calendar_gaps(run):
    stocks = {
        "A": [10, None, 12, None, None, 18],
        "HOLIDAY": [None, 1, None, 1],
        "ZERO": [0, None, None, 5],
    }
    assert run("calendar_gaps", {**stocks, "^IDX": [1, 1, None, 1, 1, 1, 1]}) == [
        ("A", day(1), day(3), 1, approx(0.2)),
        ("A", day(3), day(6), 2, 0.5),
        ("ZERO", day(1), day(4), 1, None),
    ]
    assert run("calendar_gaps", stocks) == []


def test_rolling_benchmark_beta(run):
    market = np.array([0.25, -0.25] * 30)
    stocks = {"DOUBLE": closes(2 * market), "FLAT": [1] * 61, "MIRROR": closes(-market)}
    stocks["SHORT"] = closes(market[:59])
    assert run("rolling_benchmark_beta", {**stocks, "^IDX": closes(market)}) == [
        (day(61), "DOUBLE", approx(2), approx(1)),
        (day(61), "FLAT", 0, None),
        (day(61), "MIRROR", approx(-1), approx(-1)),
    ]
    zero_variance_market = {"A": closes(market), "^IDX": closes([1] * 60)}
    assert run("rolling_benchmark_beta", zero_variance_market) == [
        (day(61), "A", None, None)
    ]
    assert run("rolling_benchmark_beta", stocks) == []


def test_market_model_fit(run):
    market = np.array([0.02, 0.02, -0.02, -0.02] * 8)
    noise = np.array([0.03, -0.03] * 16)
    stocks = {
        "A": closes(0.001 + 2 * market + noise),
        "FLAT": [1] * 33,
        "NEW": closes(market[:29]),
    }
    assert run("market_model_fit", {**stocks, "^IDX": closes(market)}) == [
        approx(
            (
                "A",
                32,
                2,
                0.001,
                16 / 25,
                0.03 * math.sqrt(32 / 30) * ANNUALISATION_FACTOR,
            )
        ),
        ("FLAT", 32, 0, 0, None, 0),
        ("NEW", 29, None, None, None, None),
    ]
    zero_variance_market = {"A": stocks["A"], "^IDX": closes([1] * 32)}
    assert run("market_model_fit", zero_variance_market) == [
        ("A", 32, None, None, None, None)
    ]


def test_portfolio_risk(run):
    series = {"A": [100, 80, 104], "B": [10, 10], "FLAT": [5, 5, 5], "NEW": [1]}
    member_rows = members(["A", "B", "A", "UNKNOWN"], ["B"], ["FLAT"], ["NEW"])
    volatility = math.sqrt(0.08) * ANNUALISATION_FACTOR
    assert run("portfolio_risk", series, watchlist_members=member_rows) == [
        approx((1, 2, 25.2, volatility, 25.14 / volatility, -0.1)),
        (2, 1, 0, None, None, 0),
        (3, 2, 0, 0, None, 0),
    ]


def test_portfolio_value_at_risk(run):
    series = {"A": closes([-0.1, 0.2, -0.3, 0.0, -0.1, -0.2]), "NEW": [1] * 5}
    options = {"window": 4, "confidence": 0.5}
    member_rows = members(["A"], ["NEW"])
    assert run(
        "portfolio_value_at_risk", series, options, watchlist_members=member_rows
    ) == [
        (1, day(6), approx(-0.1), approx(0.1), approx(0.2), False, 0),
        (1, day(7), approx(-0.2), approx(0.1), approx(0.2), True, 0.5),
    ]


def test_unknown_tickers(run):
    requests = [
        (n, NOW, name, None, None) for n, name in enumerate(["abc", "abc", None, "ABC"])
    ]
    member_rows = members(["abc", "abc", " ABC"], ["abc", "Xy", "GONE"])
    series = dict.fromkeys(["ABC", "XY", "xy"], [1])
    assert run(
        "unknown_tickers",
        series,
        watchlist_members=member_rows,
        chart_requests=requests,
    ) == [
        (" ABC", 1, 0, "ABC"),
        ("GONE", 1, 0, None),
        ("Xy", 1, 0, None),
        ("abc", 2, 2, "ABC"),
    ]


def test_point_in_time_quotes(run):
    def ts(day_num: int) -> datetime:
        return datetime(2024, 1, day_num)

    # (record ID, fetch day, bar day, price). Record 5 has a bar date later than its fetch date.
    records = [
        (1, 3, 2, 10.0),
        (2, 3, 2, 11.0),
        (3, 5, 1, 9.0),
        (4, 7, 2, 12.0),
        (5, 4, 9, 1.0),
    ]
    feed = [
        (n, ts(a), "A", ts(b), *[None] * 4, price, None)
        for n, a, b, price in records * 2
    ]
    lookups = [
        (1, 2, "A"),
        (2, 3, "A"),
        (3, 6, "A"),
        (4, 8, "A"),
        (5, 8, "a"),
        (6, 8, None),
    ]
    requests = [(n, ts(day_num), ticker, None, None) for n, day_num, ticker in lookups]
    assert run("point_in_time_quotes", vendor_bars=feed, chart_requests=requests) == [
        (1, *[None] * 5),
        (2, day(2), 2, 11, 12, True),
        (3, day(2), 2, 11, 12, True),
        (4, day(2), 4, 12, 12, False),
        (5, *[None] * 5),
        (6, *[None] * 5),
    ]


def test_monthly_returns(run):
    gap = [None] * 29
    january = day(1)
    february = day(32)
    series = {
        "A": [*gap, 10, 20, 30, 15],
        "Z": [*gap, None, 0, 5],
        "^IDX": [*gap, None, 4, 5],
    }
    assert run("monthly_returns", series) == [
        ("A", january, 1, 1, None),
        ("A", february, 2, -0.25, 0.25),
        ("Z", january, 0, None, None),
        ("Z", february, 0, None, 0.25),
    ]


def test_trailing_returns(run):
    series = {"A": [0, 50, None, *[1] * 19, 75], "^IDX": [8, *[1] * 18, 9]}
    assert run("trailing_returns", series) == [
        ("A", 22, day(23), 75, 50, None, None, None, None),
        ("^IDX", 20, day(20), 9, None, None, None, None, 12.5),
    ]


def test_date_slice_returns(run):
    slices = [
        ("A", day(2), day(3)),
        ("A", None, None),
        ("A", day(3), day(2)),
        ("^IDX", None, None),
    ]
    requests = [(n, NOW, *date_slice) for n, date_slice in enumerate(slices)]
    series = {"A": [10, 20, 30, 15], "^IDX": [1, 1, None, 2]}
    assert run("date_slice_returns", series, chart_requests=requests) == [
        (0, 2, day(2), day(3), 2, 1),
        (1, 4, day(1), day(4), 0.5, -0.25),
        (2, 0, None, None, None, None),
        (3, 0, None, None, None, None),
    ]


def test_rsi_zones(run):
    zones = run("rsi_zones", {"A": [*[100] * 15, 99, 100]})
    # After the last bar the mean gain is 1/14, and the mean loss 13/14 of that.
    assert [row[2:] for row in zones[12:]] == [
        (None, None, None),
        (100, "overbought", 1),
        (100, "overbought", 2),
        (0, "oversold", 1),
        (approx(100 * 14 / 27), "neutral", 1),
    ]


def test_macd_crossovers(run):
    series = {
        "A": [*[100] * 34, 127],
        "TOO_EARLY": [*[100] * 33, 127, 127],
        "FLAT": [0.1] * 60,
    }
    macd = 27 * 2 / 13 - 2
    expected = (day(35), "A", 127, "Bullish", approx(macd), approx(0.8 * macd))
    assert run("macd_crossovers", series) == [expected]


def test_moving_average_crosses(run):
    series = {"A": [*[100] * 200, 200, 0], "TOO_EARLY": [*[100] * 199, 200, 200]}
    assert run("moving_average_crosses", series) == [
        (day(201), "A", "golden", 102, 100.5),
        (day(202), "A", "death", 100, 100),
    ]


def test_bollinger_breaches(run):
    series = {
        "UP": [*[100] * 19, 120],
        "DOWN": [*[100] * 19, 80],
        "TOUCH": [100] * 16 + [105] * 4,
    }
    offset = 2 * math.sqrt(19)
    down, up = run("bollinger_breaches", series)
    assert down == approx(
        (day(20), "DOWN", 80, 99 + offset, 99 - offset, "lower", 0.5 - 9.5 / offset)
    )
    assert up == approx(
        (day(20), "UP", 120, 101 + offset, 101 - offset, "upper", 0.5 + 9.5 / offset)
    )


def test_rise_after_prolonged_flat_low_triggers_buy_signal(run):
    series = {"A": [*[1400] * 10, *[1000] * 49, None, 1002, *[501] * 20]}
    assert run("scorecard_history", series) == [
        ("A", day(1), day(59), "HOLD", 59),
        ("A", day(61), day(61), "BUY", 1),
        ("A", day(62), day(81), "HOLD", 20),
    ]
    buys = [("BUY", threshold, 1, 1, 1, -0.5, 0) for threshold in (30, 40, 50, 60)]
    sells = [("SELL", threshold, 0, 0, 0, None, None) for threshold in (40, 50, 65, 70)]
    assert run("scorecard_limit_sweep", series) == buys + sells


def test_stale_price_runs(run):
    bars = make_bar_rows(
        {"A": [5, 5, 5, None, 5, 5, *[6] * 4, *[7] * 5], "^IDX": [1] * 5}
    )
    bars[:2] = [(*bars[0][:-1], None), (*bars[1][:-1], 0)]
    assert run("stale_price_runs", price_bars=bars) == [
        ("A", day(1), day(6), 5, 5, 3, False),
        ("A", day(11), day(15), 5, 7, 5, True),
    ]


def test_market_breadth(run):
    gap = [None] * 48
    series = {
        "A": [*[100] * 49, 110],
        "B": [*gap, 10, 5],
        "Z": [*gap, 0, 1],
        "^IDX": [1, 2],
    }
    first, second, *_, last = run("market_breadth", series)
    assert (first, second) == (
        (day(1), 1, 0, 0, None, 0, 0, 0),
        (day(2), 1, 0, 0, 0, 0, 0, 0),
    )
    assert last == (day(50), 3, 1, 1, approx(-0.2), 1, 1, 0)


def test_top_movers(run):
    series = dict.fromkeys("aEDCB", [1, 2]) | {
        "Z": [1, 3],
        "L": [3, 2],
        "F": [1, 1],
        "^I": [1, 9],
    }
    tied = [
        (day(2), "gainer", rank, name, 2, 100)
        for rank, name in enumerate("BCDE", start=2)
    ]
    best = (day(2), "gainer", 1, "Z", 3, 200)
    worst = (day(2), "loser", 1, "L", 2, -33.33)
    assert run("top_movers", series) == [best, *tied, worst]


def test_vendor_frame_audits(run):
    def make_frame(frame_id: int, download_id: int, hour: int, *quotes: tuple) -> tuple:
        padded = [(symbol, None, None, None, close, None) for symbol, close in quotes]
        return frame_id, download_id, NOW, datetime(2024, 1, 2, hour), padded

    frames = [
        make_frame(1, 1, 0, ("A", 1.0), ("B", math.nan), ("a", 3.0), ("a", 3.0)),
        make_frame(2, 1, 23, ("A", 2.0)),
        make_frame(3, 9, 0, ("A", 2.0), ("", 1.0)),
    ]
    downloads = [
        (n, 1, NOW, day(1), day(9), [*names], None)
        for n, names in ((1, "AABC"), (2, "A"))
    ]
    feed = [(1, NOW, "A", datetime(2024, 1, 2, 18, 30), *[1.0] * 6)]
    assert run("duplicate_key_audit", vendor_frames=frames) == [
        ("A", day(2), 3, 2, 2, 1, 2, "conflict"),
        ("a", day(2), 2, 1, 1, 3, 3, "repeat"),
    ]
    assert run("ingest_status", vendor_frames=frames, downloads=downloads) == [
        (1, "A", 1, day(2), day(2), "ok", False),
        (1, "B", 0, None, None, "empty", False),
        (1, "C", 0, None, None, "missing", False),
        (2, "A", 0, None, None, "missing", True),
    ]
    assert run(
        "ticker_coverage", {"A": [1, 1]}, vendor_frames=frames, vendor_bars=feed
    ) == [
        ("A", 2, 1, 1, 3, day(1), day(3)),
        ("a", 0, 1, 0, 1, day(2), day(2)),
    ]
