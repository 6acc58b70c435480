"""Streaming output matches batch results regardless of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barwise.jobs import JOBS, sql_statements
from barwise.schemas import SCHEMAS
from barwise.sources.closes import of_same_tickers
from barwise.sources.tables import KeyedTable, Table, open_table
from barwise.streaming import bars, feed, states
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_rows,
    day,
    run_sql,
)

SQL = sql_statements()
SOURCES = {
    **dict.fromkeys(bars.__all__, "price_bars"),
    **dict.fromkeys(feed.__all__, "vendor_bars"),
    "stream_csv_ingest": "csv_lines",
}


def append_input_file(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / file_name)


@pytest.mark.parametrize("name", SOURCES)
def test_output_matches_batch_after_each_run_and_crash_recovery(
    spark, tmp_path, monkeypatch, name
):
    tables = awkward.tables()
    data_dir = tmp_path / "data"
    source, upsert = SOURCES[name], KeyedTable.upsert
    rows = tables[source]

    def run():
        return JOBS[name](
            spark, str(data_dir), output_dir=str(tmp_path), files_per_batch=1
        )

    def upsert_then_crash(table, changes):
        upsert(table, changes)
        if table.path.startswith(str(tmp_path)):
            raise OSError("stopped")

    append_input_file(data_dir, "watchlist_members", tables["watchlist_members"])
    append_input_file(data_dir, source, rows[9::2])
    assert_same_rows(run(), run_sql(SQL[name], data_dir))

    append_input_file(data_dir, source, rows[10::2])
    append_input_file(data_dir, source, rows[:9])
    if source != "csv_lines":
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            run()
    else:
        run()
        # Delete each stream's last commit log entry to simulate a crash just before the commit.
        # For one table, also delete that batch's file sink metadata.
        logs = ("*/checkpoint/commits", "streamed_bars/data/_spark_metadata")
        for log_file in [path for log in logs for path in tmp_path.glob(f"{log}/*2*")]:
            log_file.unlink()
    assert_same_rows(run(), run_sql(SQL[name], data_dir))


def run_and_get_read_partitions(
    spark, name: str, data_dir: Path
) -> set[tuple[str, str]]:
    """Rerun a job, verify its output, and return the (table, partition) pairs its batch read."""

    def load_spy(table, folders, schema):
        reads.update(
            (Path(table.path).name, folder.partition("/")[2]) for folder in folders
        )
        return load(table, folders, schema)

    def upsert_spy(table, changes):
        version = upsert(table, changes)
        reads_at_last_write.update(reads)
        return version

    reads = set()
    reads_at_last_write = set()
    load = Table._load
    upsert = KeyedTable.upsert
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_load", load_spy)
        patch.setattr(KeyedTable, "upsert", upsert_spy)
        result = JOBS[name](spark, str(data_dir), output_dir=str(data_dir / "out"))
    assert_same_rows(result, run_sql(SQL[name], data_dir))
    return reads_at_last_write


def make_monthly_record(record_id: int, symbol: str, day_of_month: int = 2) -> tuple:
    timestamp = datetime(2024, 1 + record_id % 6, day_of_month)
    return record_id, timestamp, symbol, timestamp, *[1.0 + record_id] * 6


def seed_six_months(spark, name: str, data_dir: Path) -> list[str]:
    symbols = ["^IDX", *(f"S{n}" for n in range(30))]
    records = [make_monthly_record(n, symbols[n // 6]) for n in range(6 * len(symbols))]
    append_input_file(
        data_dir,
        "watchlist_members",
        [(1, symbol, n) for n, symbol in enumerate(symbols, 1)],
    )
    append_input_file(
        data_dir, "vendor_bars", [*records, make_monthly_record(600, "HALTED")]
    )
    JOBS[name](spark, str(data_dir), output_dir=str(data_dir / "out"))
    return symbols


@pytest.mark.parametrize("name", ["stream_watchlist_quotes", "stream_feed_health"])
def test_single_record_batch_reads_only_affected_partitions(spark, tmp_path, name):
    seed_six_months(spark, name, tmp_path)
    append_input_file(tmp_path, "vendor_bars", [make_monthly_record(999, "S7")])
    partitions = run_and_get_read_partitions(spark, name, tmp_path)
    # Only the record's own partition is read from each auxiliary table.
    assert 1 <= len(partitions) <= 2 and all(part for _, part in partitions)


def test_excess_returns_read_only_affected_month_partitions(spark, tmp_path):
    def run_and_get_read_months() -> set[int]:
        partitions = run_and_get_read_partitions(spark, name, tmp_path)
        return {
            int(part[-2:]) for table, part in partitions if table != "live_closes_index"
        }

    name = "stream_benchmark_alpha"
    symbols = [*seed_six_months(spark, name, tmp_path), "HALTED"]
    eod_records = [
        make_monthly_record(1001 + 6 * n, symbol, 3) for n, symbol in enumerate(symbols)
    ]
    append_input_file(tmp_path, "vendor_bars", eod_records)
    assert run_and_get_read_months() == {6}
    append_input_file(tmp_path, "vendor_bars", [make_monthly_record(2000, "HALTED")])
    assert run_and_get_read_months() == {3, 6}


@pytest.mark.parametrize(
    ("name", "state_table", "tail_bars"),
    [
        ("stream_indicators", "live_indicators", 50),
        ("stream_running_risk", "live_risk", 31),
        ("stream_anomaly_alerts", "alert_states", 23),
    ],
)
def test_in_order_bars_update_bounded_state_and_late_bars_trigger_replay(
    spark, tmp_path, monkeypatch, name, state_table, tail_bars
):
    def run_and_get_replayed_tickers(*new_bars: tuple) -> set[str]:
        replayed.clear()
        append_input_file(tmp_path, "price_bars", list(new_bars))
        result = JOBS[name](spark, str(tmp_path), output_dir=output, n_buckets=2)
        assert_same_rows(result, run_sql(SQL[name], tmp_path))
        return replayed

    def ticker_lookup_spy(table, df):
        matched_df = of_same_tickers(table, df)
        if table.path.endswith("_closes") and matched_df.inputFiles():
            replayed.update(
                ticker for (ticker,) in matched_df.select("ticker").collect()
            )
            assert replayed
        return matched_df

    replayed, output = set(), str(tmp_path / "out")
    monkeypatch.setattr(states, "of_same_tickers", ticker_lookup_spy)
    a, b, new = (
        make_bar_rows({name: [100 + n * n % 17 for n in range(130)]}) for name in "ABN"
    )
    assert run_and_get_replayed_tickers(*a[:120], *b[:5], *b[6:120]) == set()
    assert run_and_get_replayed_tickers(*a[110:125], *b[120:122], *new[:60]) == set()
    assert run_and_get_replayed_tickers(a[125], b[5], b[122]) == {"B"}
    state_df = open_table(spark, f"{output}/{state_table}").read()
    assert {len(tail) for (tail,) in state_df.select("tail").collect()} == {tail_bars}


def test_batch_writes_only_its_own_alerts_even_after_a_crash(
    spark, tmp_path, monkeypatch
):
    def run_and_get_written_dates() -> list:
        alerts = bars.stream_anomaly_alerts(
            spark, str(tmp_path), output_dir=output, n_buckets=1
        )
        assert_same_rows(alerts, run_sql(SQL["stream_anomaly_alerts"], tmp_path))
        table = open_table(spark, f"{output}/live_alerts")
        return sorted(
            row["date"] for row in table.last_changes(table.current()).collect()
        )

    def crash_before_state_upsert(table, changes):
        if table.path.endswith("alert_states"):
            raise OSError("stopped")
        return upsert(table, changes)

    output = str(tmp_path / "out")
    upsert = KeyedTable.upsert
    rows = make_bar_rows({"A": [100, 101] * 20 + [120, 121, 120, 121, 160, 0, 160]})
    append_input_file(tmp_path, "price_bars", rows[:42])
    assert run_and_get_written_dates() == [day(41)]
    append_input_file(tmp_path, "price_bars", rows[43:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_before_state_upsert)
        run_and_get_written_dates()
    assert run_and_get_written_dates() == [day(45), day(46)]
    # The late bar changes subsequent thresholds but does not affect the earlier alert.
    append_input_file(tmp_path, "price_bars", [rows[42]])
    assert run_and_get_written_dates() == [day(45), day(46)]
    assert (
        open_table(spark, f"{output}/alert_states").read().first()["past"]["raised"]
        == []
    )


def test_late_bar_retracts_alert(spark, tmp_path):
    closes = [100, 101] * 20 + [102.7, 104.4]
    rows = make_bar_rows({"A": closes})
    late_bar = rows.pop(-2)

    def run_and_get_alert_dates():
        alerts = bars.stream_anomaly_alerts(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
        return [alert["date"] for alert in alerts.collect()]

    append_input_file(tmp_path, "price_bars", rows)
    assert run_and_get_alert_dates() == [day(42)]
    append_input_file(tmp_path, "price_bars", [late_bar])
    assert run_and_get_alert_dates() == []


def test_corrected_benchmark_bar_rewrites_only_two_dates(spark, tmp_path):
    def make_record(record_id, symbol, day_of_month, close):
        bar_time = awkward.NOW.replace(2024, 1, day_of_month)
        return record_id, awkward.NOW, symbol, bar_time, *[close] * 6

    output = str(tmp_path / "out")
    keys = [
        (symbol, day_of_month)
        for symbol in ("A", "^IDX")
        for day_of_month in range(1, 7)
    ]
    append_input_file(
        tmp_path,
        "vendor_bars",
        [make_record(i, *key, 100.0) for i, key in enumerate(keys)],
    )
    feed.stream_benchmark_alpha(spark, str(tmp_path), output_dir=output)
    append_input_file(tmp_path, "vendor_bars", [make_record(99, "^IDX", 3, 125.0)])
    alphas = feed.stream_benchmark_alpha(spark, str(tmp_path), output_dir=output)

    assert_same_rows(alphas, run_sql(SQL["stream_benchmark_alpha"], tmp_path))
    table = open_table(spark, f"{output}/live_alpha")
    rewritten = table.last_changes(table.current()).collect()
    assert sorted(row["date"] for row in rewritten) == [day(3), day(4)]


@pytest.mark.parametrize("name", ["stream_running_risk", "stream_csv_ingest"])
def test_empty_source_produces_empty_output(spark, tmp_path, name):
    data_dir = tmp_path / "feed [1]"
    (data_dir / f"{SOURCES[name]}.parquet").mkdir(parents=True)
    assert JOBS[name](spark, str(data_dir)).isEmpty()


def test_polling_job_processes_new_files_until_stopped(spark, tmp_path):
    rows = make_bar_rows({"A": [10, 20]})
    output = str(tmp_path / "out")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while len(list(open_table(spark, f"{output}/live_risk").versions())) < version:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    append_input_file(tmp_path, "price_bars", rows[:1])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            bars.stream_running_risk,
            spark,
            str(tmp_path),
            output_dir=output,
            poll_seconds=1,
        )
        try:
            wait_for_version(1)
            append_input_file(tmp_path, "price_bars", rows[1:])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert job.result().select("date", "peak_close").collect() == [(day(2), 20)]
