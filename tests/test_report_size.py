"""Test that report files and shuffle data are compressed losslessly."""

from datetime import date
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barwise.kernels import deflation
from barwise.operators import correlation, panel
from barwise.plans import report
from barwise.plans.loading import load_members, load_prices
from barwise.schemas import BAR_KEY
from barwise.sources.files import Folder
from tests.awkward import write_tables
from tests.support import assert_same_rows, make_bar_rows, day

N_BARS = 500


@pytest.fixture(scope="module")
def walks_dir(tmp_path_factory):
    # Generate synthetic random-walk prices.
    log_returns = np.random.default_rng(1).normal(0, 0.02, (24, N_BARS))
    closes = {f"S{n}": 100 * np.exp(row.cumsum()) for n, row in enumerate(log_returns)}
    tables = {
        "price_bars": make_bar_rows(closes),
        "watchlist_members": [(1, "S0", 1), (1, "S1", 2)],
    }
    return write_tables(tmp_path_factory.mktemp("walks"), tables)


def assert_lossless_compression(spark, data_dir, output_dir):
    """Assert published returns exactly match Spark's default Parquet output but use less space."""
    paths = output_dir / "report" / "returns", output_dir / "default"
    report.returns_table(spark, data_dir).write.parquet(str(paths[1]))
    actual, expected = (
        pd.read_parquet(p).set_index(BAR_KEY).sort_index() for p in paths
    )
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)
    actual_bytes, default_bytes = (
        sum(f.stat().st_size for f in p.glob("part-*")) for p in paths
    )
    assert actual_bytes < 0.97 * default_bytes


def test_refresh_writes_compressed_tables(spark, walks_dir, tmp_path):
    report.refresh_report(spark, walks_dir, output_dir=str(tmp_path))
    assert_lossless_compression(spark, walks_dir, tmp_path)


@pytest.mark.parametrize("has_links", [True, False])
def test_linked_and_copied_editions_are_compressed(
    spark, walks_dir, tmp_path, monkeypatch, has_links
):
    monkeypatch.setattr(Folder, "has_links", lambda folder: has_links)
    report.report_editions(
        spark, walks_dir, output_dir=str(tmp_path), days=[day(N_BARS + 1)]
    )
    assert_lossless_compression(spark, walks_dir, tmp_path)


def test_editions_reuse_histories_across_overlapping_lookbacks(
    spark, tmp_path, monkeypatch
):
    # Generate synthetic random-walk prices. GONE leaves the lookback window, and NEW enters it.
    spans = {
        "^IDX": (1, 800),
        "A": (1, 800),
        "B": (20, 760),
        "GONE": (1, 30),
        "NEW": (750, 800),
    }
    rng, bars = np.random.default_rng(2), []
    for ticker, (first_day, last_day) in spans.items():
        closes = 100 * np.exp(rng.normal(0, 0.02, last_day - first_day + 1).cumsum())
        for n, close in enumerate(closes, start=first_day):
            bars.append(
                (
                    day(n),
                    ticker,
                    close if n % 7 else None,
                    close + 1,
                    close - 1,
                    close,
                    n,
                )
            )
    members = [(1, "A", 1), (1, "B", 2), (2, "A", 1), (2, "GONE", 2), (2, "NEW", 3)]
    data_dir = write_tables(
        tmp_path, {"price_bars": bars * 2, "watchlist_members": members}
    )
    days = [day(740), day(780)]
    output_dir = str(tmp_path / "out")

    monkeypatch.setattr(panel, "to_histories", spy := Mock(wraps=panel.to_histories))
    report.report_editions(spark, data_dir, output_dir=output_dir, days=days)
    assert spy.call_count == 1

    published = report.open_report(spark, output_dir)
    for edition_no, as_of in enumerate(days, start=1):
        prices = panel.filter_to_lookback(load_prices(spark, data_dir), as_of)
        with report.report_tables(prices, load_members(spark, data_dir)) as builders:
            for name, build in builders.items():
                assert_same_rows(
                    published.read(name, published.required(edition_no)), build(), 0
                )


def test_distant_or_backdated_dates_start_new_group():
    days = [day(n) for n in (1, 2, 2, 730, 731, 732, 400)]
    assert report._group_overlapping_dates(days) == [days[:4], days[4:6], days[6:]]


def test_series_are_compressed_before_watchlist_fan_out(spark, walks_dir, monkeypatch):
    monkeypatch.setattr(
        correlation, "member_blocks", spy := Mock(wraps=correlation.member_blocks)
    )
    report.correlation_matrix(spark, walks_dir)
    series = spy.call_args.args[1].toArrow()
    assert series.nbytes < 8 * N_BARS * len(series)


def test_series_compression_round_trip_is_lossless():
    dates = pa.array([[day(9)], [date.min, day(1), date.max], [], [day(2)]])[1:]
    assert deflation.decompress_lists(deflation.deflated(dates), pa.date32()).equals(
        dates
    )

    values = pa.array(
        [[9.0], [0.1, -0.0, 0.0, None, -np.inf, 5e-324, 1.7e308], [], [-2.5]]
    )[1:]
    decompressed = deflation.decompress_lists(deflation.deflated(values), pa.float64())
    assert decompressed.value_lengths().equals(values.value_lengths())
    assert (
        np.asarray(decompressed.flatten()).tobytes()
        == np.asarray(values.flatten()).tobytes()
    )
