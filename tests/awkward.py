"""A small edge-case test dataset. All tickers, prices and malformed lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from barwise.schemas import SCHEMAS
from tests.support import make_arrow_table

NOW = datetime(2025, 7, 3, 12)
TICK = timedelta(microseconds=1)
DAYS = [
    d for n in range(760) if (d := date(2023, 6, 1) + timedelta(days=n)).weekday() < 5
]
# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = [
    " pad ",
    "a.ns",
    'Q"U,O',
    "N\nL",
    "CR\rLF\r\n",
    "B\\S",
    "#N",
    "Ｚ.NS",
    "𝐀^.NS",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_VOLUMES = [
    *EDGE_CASE_NUMBERS,
    1200.9,
    2.0**63,
    -(2.0**63),
    2.0**63 - 1024,
    1e30,
]


def _closes() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    market_returns = rng.normal(0, 0.01, len(DAYS))

    def make_random_walk(beta: float = 1.0) -> np.ndarray:
        return 100 * np.cumprod(
            1 + beta * market_returns + rng.normal(0, 0.012, len(DAYS))
        )

    def make_patched_walk(
        indices: slice | list[int] | np.ndarray, value: float | np.ndarray
    ) -> np.ndarray:
        closes = make_random_walk()
        closes[indices] = value
        return closes

    def pad_with_nan(*closes: float) -> np.ndarray:
        return np.r_[closes, np.full(len(DAYS) - len(closes), np.nan)]

    benchmark = 9000 * np.cumprod(1 + market_returns)
    benchmark[[0, 1, 40, 41, 300, -1]], benchmark[100:170], benchmark[400] = (
        np.nan,
        9100.25,
        0,
    )
    base_closes = make_random_walk(2)
    return {
        "^IDX": benchmark,
        "^OTHER": make_random_walk(),
        "TWIN1": base_closes,
        "TWIN2": base_closes * 2,
        "TWIN3": base_closes * 4,
        "CONTRA": make_random_walk(-1.5),
        "FLAT": np.full(len(DAYS), 29.200001),
        "ZERO": np.zeros(len(DAYS)),
        "FROZEN": make_patched_walk(slice(-80, None), 101.1),
        "ZERO_FIRST": make_patched_walk([0], 0),
        "ZERO_RUN": make_patched_walk([200, 201, 202, 350, -1], 0),
        "ZERO_THEN_GAP": make_patched_walk(slice(250, 256), np.r_[0, [np.nan] * 5]),
        "DIPS_BELOW": make_patched_walk([90, 91], -5),
        "NEGATIVE": -make_random_walk(),
        "SPIKE": make_patched_walk([120], 1e4),
        "THIN": make_patched_walk(rng.random(len(DAYS)) < 0.5, np.nan),
        "YOUNG": make_patched_walk(slice(0, -10), np.nan),
        "LISTED": make_patched_walk(slice(0, -252), np.nan),
        "DELISTED": make_patched_walk(slice(251, None), np.nan),
        "LONG_HALT": make_patched_walk(slice(1, -1), np.nan),
        "SINGLE": pad_with_nan(100),
        "DOUBLING": pad_with_nan(*2.0 ** np.arange(-60, 10)),
        "BUY": pad_with_nan(*[1400] * 10, *[1000] * 49, 1002),
        "SELL": pad_with_nan(*[600] * 10, *[1000] * 49, 998),
        "": make_random_walk(),
        **{ticker: make_random_walk(1.5) for ticker in EDGE_CASE_TICKERS},
    }


def _make_price_bars(rng: random.Random) -> list[tuple]:
    def make_bar(day: date, ticker: str, close: float) -> tuple:
        open_high_low = (
            None if rng.random() < 0.1 else close * factor for factor in (1, 1.01, 0.98)
        )
        volume = None if ticker == "YOUNG" else rng.choice([None, 0, 5, 7_000_000_000])
        return day, ticker, *open_high_low, close, volume

    bars = [
        make_bar(day, ticker, close)
        for ticker, closes in _closes().items()
        for day, close in zip(DAYS, closes.tolist(), strict=True)
        if not math.isnan(close)
    ]
    return bars + rng.sample(bars, 500) + 12 * [row for row in bars if row[1] == "^IDX"]


def _random_symbol(rng: random.Random) -> str | None:
    return rng.choice(
        ["^IDX", "^IDX", "TWIN1", "FLAT", "THIN", "NEW", "", None, *EDGE_CASE_TICKERS]
    )


def _random_price(rng: random.Random) -> float | None:
    return rng.choice(
        EDGE_CASE_NUMBERS if rng.random() < 0.25 else [99.5, 101.25, 103.0]
    )


def _random_boundary_date(rng: random.Random) -> datetime:
    return rng.choice([datetime(2023, 7, 1), datetime(2025, 6, 28)]) + timedelta(
        rng.randrange(8)
    )


def _make_vendor_frames(rng: random.Random) -> list[tuple]:
    def make_quote() -> tuple | None:
        ohlcv = (*(_random_price(rng) for _ in range(4)), rng.choice(EDGE_CASE_VOLUMES))
        return None if rng.random() < 0.05 else (_random_symbol(rng), *ohlcv)

    def make_frame(frame_id: int) -> tuple:
        fetched_at = NOW - timedelta(hours=rng.randrange(3))
        bar_time = _random_boundary_date(rng) + timedelta(hours=rng.choice([0, 23]))
        quotes = (
            None
            if frame_id % 20 == 0
            else [make_quote() for _ in range(rng.randrange(8))]
        )
        return frame_id, rng.randrange(1, 30), fetched_at, bar_time, quotes

    return [make_frame(frame_id) for frame_id in range(200)]


def _make_downloads(rng: random.Random) -> list[tuple]:
    def make_download(download_id: int) -> tuple:
        fetched_at = NOW - timedelta(hours=rng.randrange(2))
        tickers = [_random_symbol(rng) for _ in range(rng.randrange(6))] + ["UNKNOWN"]
        return (
            download_id,
            rng.randrange(1, 12),
            fetched_at,
            DAYS[0],
            DAYS[-1],
            tickers,
            None,
        )

    return [make_download(download_id) for download_id in range(3, 33)]


def _make_vendor_bars(rng: random.Random) -> list[tuple]:
    # This time falls in a daylight saving gap and does not exist in the test session's time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    fetch_times = [
        NOW,
        NOW - timedelta(minutes=1),
        NOW - timedelta(days=2),
        dst_gap_time,
    ]
    exchange_midnight = timedelta(hours=18, minutes=30)

    def make_record(record_id: int) -> tuple:
        fetched_at = rng.choice(fetch_times)
        stale_cutoff = fetched_at - timedelta(hours=120)
        edge_case_time = rng.choice(
            [None, fetched_at, stale_cutoff, stale_cutoff - TICK, datetime(2025, 6, 20)]
        )
        regular_time = _random_boundary_date(rng) + rng.choice(
            [exchange_midnight, exchange_midnight - TICK]
        )
        bar_time = edge_case_time if rng.random() < 0.35 else regular_time
        prices = (_random_price(rng) for _ in range(5))
        return (
            record_id,
            fetched_at,
            _random_symbol(rng),
            bar_time,
            *prices,
            rng.choice(EDGE_CASE_VOLUMES),
        )

    records = [
        make_record(record_id)
        for record_id in [*range(-200, 1000), 2**63 - 1, -(2**63)]
    ]
    return records + rng.sample(records, 100) + 600 * records[:1]


def _make_csv_files() -> list[tuple]:
    cutoff = NOW - timedelta(hours=20)
    files = [
        (1, cutoff),
        (2, NOW + TICK),
        (3, cutoff - TICK),
        *((n, NOW) for n in (4, 4, None, 77)),
    ]
    return [
        (n, owner, f"cache/{n}.csv", timestamp)
        for n, (owner, timestamp) in enumerate(files, 1)
    ]


def _make_csv_lines() -> list[tuple]:
    numbers = [
        *"1 -0 1200.0 -7.9 1e3 1.5E+3 2e-3 1e999 1e-999 007 .5 5. +5 5d 0x1p3 NaN Infinity".split(),
        *"n/a ٥ 1e19 9223372036854775807 9223372036854775808 -9223372036854775808.5".split(),
        *("", " 5", "5 ", "5\n"),
    ]
    dates = (
        "2024-02-29|2025-02-29|2025-13-01|2025-6-1|01/06/2025|0000-01-01|2025-06-01 |"
    )
    line_suffixes = [
        ",1,1,1,1,1",
        " a ,1,1,1,1,1",
        '"A",,,,1,',
        "A,1,1,1,1",
        "A,1,1,1,1,12,400",
    ]
    header = "date,ticker,open,high,low,close,volume"
    texts = [
        *(None, "", " ", header, header.upper()),
        *(f"2025-06-02,{suffix}" for suffix in line_suffixes),
        "<html>" + "try again later, " * 800,
        *(f"{text},A,1,1,1,1,1" for text in dates.split("|")),
        *(f"2025-06-03,A,{text},1,1,1,1" for text in numbers),
        *(f"2025-06-04,B,1,1,1,{text},1" for text in numbers),
        *(f"2025-06-05,C,1,1,1,1,{text}" for text in numbers),
    ]
    files = {1: texts, 2: texts[:5], 3: texts[5:40], 5: texts[30:], 99: texts[:9]}
    return [
        (file_id, n, text)
        for file_id, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _make_chart_requests(rng: random.Random) -> list[tuple]:
    bounds = [None, DAYS[0], DAYS[100], DAYS[201], DAYS[-1], date(2030, 1, 1)]
    return [
        (
            n,
            NOW,
            rng.choice([_random_symbol(rng), "ZERO_RUN"]),
            *rng.choices(bounds, k=2),
        )
        for n in range(60)
    ]


def _make_watchlist_members() -> list[tuple]:
    watchlists = {
        1: ["TWIN2", "TWIN1", "CONTRA", "TWIN2", "UNKNOWN", "twin1", "^IDX"],
        2: ["FLAT", "THIN", "LISTED", "ZERO_RUN", "ZERO_THEN_GAP"],
        3: ["DELISTED", "YOUNG"],
        4: ["SINGLE"],
        5: ["UNKNOWN"],
        6: ["", *EDGE_CASE_TICKERS, "TWIN3", "NEW"],
        7: list(_closes()),
        8: ["FLAT"],
        9: ["DOUBLING", "NEGATIVE", "DIPS_BELOW", "SPIKE"],
        10: ["ZERO_THEN_GAP", "ZERO_FIRST", "FROZEN", "^OTHER"],
        99: ["BUY", "SELL", "TWIN3"],
    }
    rows = [
        (key, ticker, 3 * n)
        for key in watchlists
        for n, ticker in enumerate(watchlists[key], 1)
    ]
    return rows + rows[::5]


def tables() -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = random.Random(11)
    benchmarks = ["^IDX", "^OTHER", "^idx", "TWIN1"]
    rows_by_table = {
        "price_bars": _make_price_bars(rng),
        "vendor_frames": _make_vendor_frames(rng),
        "vendor_bars": _make_vendor_bars(rng),
        "downloads": _make_downloads(rng),
        "csv_files": _make_csv_files(),
        "csv_lines": _make_csv_lines(),
        "watchlists": [(n, None, benchmarks[n % 4]) for n in range(1, 14)],
        "watchlist_members": _make_watchlist_members(),
        "chart_requests": _make_chart_requests(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
