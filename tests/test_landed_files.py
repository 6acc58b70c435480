"""Test ingestion of wide downloads and caches from synthetic files, some deliberately corrupt."""

import math
import os
from datetime import UTC, date, timedelta
from pathlib import Path

import pandas as pd
import pytest

from barwise import cli
from barwise.operators.csv_lines import HEADER
from barwise.plans import audits, ingest, report
from tests.awkward import NOW, write_tables
from tests.support import read_published_table

FIELDS = ["Open", "High", "Low", "Close", "Volume"]
DAYS = pd.DatetimeIndex(["2025-07-01", "2025-07-02"], name="Date")
FIRST, SECOND = (timestamp.date() for timestamp in DAYS)


def make_wide_frame(
    closes: dict[str, list[float]], index: pd.DatetimeIndex = DAYS
) -> pd.DataFrame:
    """Build a wide-format download with every OHLCV field set to the bar's close."""
    columns = {
        (ticker, field): values for ticker, values in closes.items() for field in FIELDS
    }
    return pd.DataFrame(columns, index).rename_axis(columns=["Ticker", "Price"])


def write_landing_file(
    path: Path, content: bytes | str, age: timedelta = timedelta()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime = (NOW - age).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def test_reports_unreadable_files_and_loads_valid_files(
    spark, tmp_path, caplog, monkeypatch
):
    valid_df = make_wide_frame({"A": [1, 2]})
    unreadable_files = {
        "cut.parquet": valid_df.to_parquet()[:-40],
        "garbled.parquet": b"PAR1" + bytes(200) + valid_df.to_parquet()[204:],
        "long.parquet": pd.DataFrame({"ticker": ["A"], "close": [1]}).to_parquet(),
        "page 1.html": "<html>\ntry again later\n</html>",
        "ragged.csv": valid_df.to_csv() + "2025-07-01,1\n",
        "words.csv": valid_df.to_csv().replace("2025-07-02,2", "2025-07-02,two"),
        "dates.csv": valid_df.to_csv().replace("2025-07-02", "02/07/2025"),
        "binary.csv": b"\xff\xfe\x00",
        "zero 0%.csv": "",
    }
    empty_files = {
        "no_rows.csv": valid_df[:0].to_csv(),
        "padding.parquet": (valid_df * math.nan).to_parquet(),
    }
    for name, content in {
        **unreadable_files,
        **empty_files,
        "1.csv": valid_df.to_csv(),
        "_draft": "x",
    }.items():
        write_landing_file(tmp_path / "in" / name, content)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        f"--store-dir={tmp_path}/store",
        f"--as-of={NOW}",
        f"--save={tmp_path}/result",
    ]
    assert cli.main(["load_wide_files", f"{tmp_path}/in", *options]) == 0
    assert pd.read_parquet(tmp_path / "result")["download_id"].tolist() == [1, 1]
    files_df = read_published_table(spark, tmp_path, "store_files")
    statuses = dict(files_df.select("file_name", "status").collect())
    readable_statuses = dict.fromkeys(empty_files, "empty") | {"1.csv": "loaded"}
    assert statuses == dict.fromkeys(unreadable_files, "unreadable") | readable_statuses
    assert "9 files are unreadable, such as binary.csv" in caplog.text


def test_cache_freshness_uses_mtime_and_prices_use_file_contents(
    spark, tmp_path, capsys
):
    cache_dir = tmp_path / "the caches"
    ttl = timedelta(hours=20)
    bar_line = "2025-07-01,É,1,1,1,2.5,9.0"
    write_landing_file(
        cache_dir / "1" / "10.csv",
        f"{HEADER}\n2025-06-30,OLD,1,1,1,1,1\n",
        timedelta(days=3),
    )
    write_landing_file(
        cache_dir / "1" / "11.csv",
        f"\ufeff{HEADER}\r\n{bar_line}\r\n".encode() + b"\xff\r\n",
        ttl,
    )
    write_landing_file(
        cache_dir / "2" / "prices.csv", HEADER, ttl + timedelta(seconds=36)
    )
    write_landing_file(cache_dir / "3" / "30.csv", "")
    write_landing_file(cache_dir / "4.csv", HEADER)
    data_dir = write_tables(
        tmp_path, {"watchlists": [(n, None, "^IDX") for n in (1, 2, 3, 4)]}
    )

    freshness_df = audits.source_freshness(spark, data_dir, cache_dir=str(cache_dir))
    assert sorted(freshness_df.drop("file_id").collect()) == [
        (1, 2, 20, False),
        (2, 1, 20.01, True),
        (3, 0, None, True),
        (4, 0, None, True),
    ]
    freshness_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "modificationTime" in plan and "content" not in plan

    dir_options = {"cache_dir": str(cache_dir), "output_dir": str(tmp_path)}
    prices_df = ingest.watchlist_prices(spark, data_dir, **dir_options)
    assert prices_df.collect() == [
        (1, date(2025, 7, 1), "É", 1, 1, 1, 2.5, 9, NOW - ttl)
    ]
    assert ingest.load_raw_csv(spark, data_dir, **dir_options).count() == 2
