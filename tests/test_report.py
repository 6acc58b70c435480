"""Test publishing, resuming and reading the report."""

import gzip
import json
from datetime import date, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
import pytest

from barwise.errors import (
    BackdatedRunError,
    BarwiseError,
    NoBarsError,
    NotPublishedError,
    RunStoppedError,
)
from barwise.jobs import sql_statements
from barwise.plans import dashboard, ingest, report
from barwise.schemas import BAR_COLUMNS
from barwise.sources.files import Folder
from barwise.streaming.feed import stream_store_upsert
from tests.awkward import NOW, write_tables
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    get_file_mtimes,
    read_published_table,
    run_sql,
    get_sample_dir,
)

SQL = sql_statements()


def expected_summary_with_span(prices: pa.Table, risk_free: str = "0.06") -> pa.Table:
    spans_sql = """SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date
        FROM price_bars GROUP BY ticker"""
    summary_sql = SQL["summary_table"].replace("0.06", risk_free)
    return run_sql(
        f"FROM ({spans_sql}) JOIN ({summary_sql}) USING (ticker)", price_bars=prices
    )


@pytest.fixture(scope="module")
def report_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("report"))
    report.build_report(spark, awkward_dir, output_dir=output_dir)
    return output_dir


@pytest.mark.parametrize("name", report.TABLES)
def test_each_published_table_is_readable_by_name(spark, awkward_dir, report_dir, name):
    statement = SQL["correlation_matrix" if name == "correlation" else f"{name}_table"]
    table = report.open_report(spark, report_dir).read(name)
    assert_same_rows(table, run_sql(statement, awkward_dir))


def test_price_and_anomaly_files_are_sorted(spark, report_dir):
    tables = report.open_report(spark, report_dir).read_all()
    for path in tables["prices"].inputFiles():
        assert (
            pd.read_parquet(path)
            .set_index(["ticker", "date"])
            .index.is_monotonic_increasing
        )
    anomalies = pd.concat(
        map(pd.read_parquet, sorted(tables["anomalies"].inputFiles()))
    )
    assert anomalies["date"].is_monotonic_increasing


def test_empty_store_raises_without_publishing(spark, report_dir, tmp_path):
    edition_before = report.open_report(spark, report_dir).current()
    for job in (report.build_report, report.daily_refresh):
        with pytest.raises(NoBarsError):
            job(spark, write_tables(tmp_path, {}), output_dir=report_dir)
    assert report.open_report(spark, report_dir).current() == edition_before


def test_restart_row_counts_match_uninterrupted_runs(spark, awkward_dir, tmp_path):
    options = {"output_dir": str(tmp_path)}
    manifests = report.daily_refresh_restart(spark, awkward_dir, **options)
    today_sql = SQL["fetch_prices"]
    yesterday_sql = today_sql.replace("2023-07-04", "2023-07-03").replace(
        "2025-07-02", "2025-07-01"
    )
    for query, condition in (
        (yesterday_sql, "as_of = '2025-07-02' AND NOT is_current"),
        (today_sql, "as_of = '2025-07-03' AND is_current"),
    ):
        expected = run_sql(
            SQL["build_report"], awkward_dir, price_bars=run_sql(query, awkward_dir)
        )
        assert_same_rows(
            manifests.where(condition).select("table_name", "n_rows"), expected
        )
    assert report.open_report(spark, str(tmp_path)).current().number == 2

    mtimes_before = get_file_mtimes(tmp_path)
    summary = report.daily_refresh(spark, awkward_dir, **options).toArrow()
    assert get_file_mtimes(tmp_path) == mtimes_before

    later_summary = report.daily_refresh(
        spark, awkward_dir, as_of=NOW + timedelta(hours=20), **options
    )
    assert ingest.raw_store(spark, str(tmp_path)).current().number == 2
    assert_same_rows(later_summary, summary)


def test_readers_see_previous_edition_until_publish_completes(spark, tmp_path):
    def build_failing_df():
        return spark.range(1).selectExpr("CAST(raise_error('lost') AS BIGINT) AS id")

    def get_row_counts():
        counts = {name: df.count() for name, df in target.read_all().items()}
        assert counts == {
            name: len(pd.read_parquet(tmp_path / "report" / name)) for name in "ab"
        }
        return counts

    target = report.open_report(spark, str(tmp_path))
    target.publish({"a": lambda: spark.range(1), "b": lambda: spark.range(1)}, "first")
    new_builders = {"a": lambda: spark.range(2), "b": lambda: spark.range(2)}
    with pytest.raises(RunStoppedError):
        target.publish(new_builders, "second", max_tables=1)
    with pytest.raises(Exception, match="lost"):
        target.publish({**new_builders, "b": build_failing_df}, "second")
    assert get_row_counts() == {"a": 1, "b": 1}

    target.publish({**new_builders, "a": build_failing_df}, "second")
    assert get_row_counts() == dict(target.manifest().collect()) == {"a": 2, "b": 2}


def test_publish_recovers_from_failure_between_renames(spark, tmp_path, monkeypatch):
    def fail_on_move_to_target(folder, path):
        if path == target.path:
            raise OSError("stopped")
        original_move_to(folder, path)

    target = report.open_report(spark, str(tmp_path))
    original_move_to = Folder.move_to
    target.publish({"a": lambda: spark.range(1)}, "first")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_on_move_to_target)
        target.publish({"a": lambda: spark.range(2)}, "second")
    assert target.read("a").count() == 2
    assert target.publish({}, "second").number == 2
    assert len(pd.read_parquet(tmp_path / "report" / "a")) == 2


def test_publish_deletes_only_current_run_editions_and_rejects_non_report_dir(
    spark, tmp_path, caplog
):
    builders = {"a": lambda: spark.range(1)}
    report.open_report(spark, str(tmp_path)).publish(builders, "yesterday")
    target = report.open_report(spark, str(tmp_path))
    for name in ("morning", "evening"):
        target.publish(builders, name, keep_editions=1)
    assert [*map(target.is_kept, target.editions())] == [True, False, True]
    old_paths = [
        f"{target.path}_editions/data/{name[:32]}"
        for name in target.required(1).folders
    ]
    *expired_paths, links_path = target.expired_locations(1)
    assert expired_paths == sorted(old_paths) and "/shown/" in links_path
    assert all(f"{location} has expired" in caplog.text for location in old_paths)

    (tmp_path / "other" / "report").mkdir(parents=True)
    with pytest.raises(BarwiseError, match="is not a report"):
        report.open_report(spark, str(tmp_path / "other")).publish(builders, "any")


def test_resume_reuses_store_snapshot_and_requires_matching_run(
    spark, awkward_dir, tmp_path
):
    def refresh(**settings):
        report.daily_refresh(spark, awkward_dir, output_dir=str(tmp_path), **settings)
        return report.open_report(spark, str(tmp_path)).read_all(report.TABLES[:4])

    yesterday = NOW - timedelta(days=1)
    with pytest.raises(RunStoppedError):
        refresh(as_of=yesterday, max_tables=2)
    written_files = {
        path.name for path in tmp_path.glob("report_editions/**/returns/part-*")
    }
    ingest.fetch_prices(spark, awkward_dir, output_dir=str(tmp_path))
    tables = refresh(as_of=yesterday + timedelta(minutes=5))
    assert (
        written_files
        == {path.name for path in tmp_path.glob("report/returns/part-*")}
        != set()
    )
    stock_pdfs = (df.where("ticker NOT LIKE '^%'").toPandas() for df in tables.values())
    stock_dates = [set(pdf["date"]) for pdf in stock_pdfs]
    assert all(
        dates == stock_dates[0] and max(dates) < yesterday.date()
        for dates in stock_dates
    )

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(BackdatedRunError):
        refresh(as_of=NOW - timedelta(days=180))
    assert get_file_mtimes(tmp_path) == mtimes_before

    refresh(as_of=yesterday + timedelta(minutes=5), benchmark="^OTHER")
    metadata = json.loads((tmp_path / "report" / "_edition.json").read_text())
    assert metadata["made_from"]["benchmark"] == "^OTHER"


def test_settings_are_applied_to_store_and_summary(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    bars_sql = f"""FROM ({SQL["fetch_prices"]})
        WHERE date >= '2024-01-10' AND ticker IN (SELECT ticker FROM watchlist_members)"""
    result = report.configured_refresh(spark, data_dir, output_dir=str(tmp_path))
    assert_same_rows(
        result,
        expected_summary_with_span(run_sql(bars_sql, data_dir), risk_free="0.07"),
    )
    store = ingest.raw_store(spark, str(tmp_path))
    assert (
        store.current().number == 2
        and not store.read().where("ticker = '^IDX'").isEmpty()
    )


def test_report_from_store_reflects_feed_upserts(spark, awkward_dir):
    fetched = run_sql(SQL["fetch_prices"], awkward_dir)
    merged = run_sql(SQL["upsert_price_store"], awkward_dir, price_bars=fetched)
    result = report.report_from_store(spark, awkward_dir)
    for run_no, prices in enumerate([fetched, merged], start=1):
        expected = expected_summary_with_span(prices).drop_columns("first_date")
        assert_same_rows(result.where(f"run_no = {run_no}").drop("run_no"), expected)


@pytest.mark.parametrize(
    ("job", "name"),
    [(ingest.fetch_prices, "raw_store"), (stream_store_upsert, "live_prices")],
)
def test_raw_and_live_stores_are_read_without_modification(
    spark, awkward_dir, tmp_path, job, name
):
    bars = job(spark, awkward_dir, output_dir=str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    actual = ingest.load_stored_prices(
        spark, awkward_dir, str(tmp_path / name), str(tmp_path), NOW
    )
    assert_same_rows(actual, bars.select(*BAR_COLUMNS))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_editions_are_published_to_fixed_paths_and_oldest_expires(
    spark, tmp_path, caplog
):
    data_dir = get_sample_dir("sf0.001")
    days = [date(2025, 6, n) for n in (19, 20, 21, 21, 2)]
    days = [date(2001, 1, 1), *days]
    counts = report.report_editions(
        spark, data_dir, output_dir=str(tmp_path), days=days
    ).toArrow()
    assert "2025-06-02 was refused" in caplog.text and len(counts) == 14
    assert len({path.resolve() for path in tmp_path.glob("**/summary")}) == 2
    for day, is_current in ((days[2], False), (days[3], True)):
        bars_sql = f"FROM price_bars WHERE date >= '{day - timedelta(days=730)}' AND date < '{day}'"
        expected = run_sql(
            SQL["build_report"], data_dir, price_bars=run_sql(bars_sql, data_dir)
        )
        counts_sql = f"""SELECT table_name, n_rows FROM counts
            WHERE as_of = '{day}' AND is_current = {is_current}"""
        assert_same_rows(run_sql(counts_sql, counts=counts), expected)
    for name, n_rows in expected.to_pandas().itertuples(index=False):
        assert len(pd.read_parquet(tmp_path / "report" / name)) == n_rows


def test_csv_export_uses_fixed_path(spark, awkward_dir, report_dir, tmp_path):
    dashboard.export_report(spark, get_sample_dir("sf0.001"), output_dir=str(tmp_path))
    counts = dashboard.export_report(
        spark, "", report_dir=report_dir, output_dir=str(tmp_path)
    )
    files = (tmp_path / "csv_report" / "summary").glob("*.csv")
    n_stocks = len(run_sql(SQL["summary_table"], awkward_dir))
    assert sum(len(pd.read_csv(file)) for file in files) == n_stocks
    assert dict(counts.collect())["summary"] == n_stocks


@pytest.mark.parametrize("has_links", [True, False])
def test_export_gzips_tables_over_row_limit_without_truncation(
    spark, report_dir, tmp_path, monkeypatch, has_links
):
    def read_sorted_lines(pattern: str, decode) -> list[bytes]:
        contents = (decode(path.read_bytes()) for path in tmp_path.glob(pattern))
        return sorted(line for content in contents for line in content.splitlines())

    monkeypatch.setattr(Folder, "has_links", lambda folder: has_links)
    export = partial(dashboard.export_report, spark, "", report_dir=report_dir)
    counts = dict(export(output_dir=str(tmp_path / "plain")).collect())
    mixed_counts = export(
        output_dir=str(tmp_path / "mixed"), max_plain_rows=counts["summary"]
    )
    assert dict(mixed_counts.collect()) == counts
    for name, suffix, decode in (
        ("summary", "csv", bytes),
        ("prices", "csv.gz", gzip.decompress),
        ("technicals", "csv.gz", gzip.decompress),
    ):
        plain_lines = read_sorted_lines(f"plain/csv_report/{name}/*.csv", bytes)
        assert len(plain_lines) > counts[name]
        assert (
            read_sorted_lines(f"mixed/csv_report/{name}/*.{suffix}", decode)
            == plain_lines
        )


def test_dashboard_pages_read_from_published_report(
    spark, awkward_dir, report_dir, tmp_path
):
    options = {"report_dir": report_dir, "output_dir": str(tmp_path)}
    dashboard.dashboard_overview(spark, get_sample_dir("sf0.001"), **options)
    dashboard.dashboard_technical_charts(spark, get_sample_dir("sf0.001"), **options)
    chart, picker = (
        read_published_table(spark, tmp_path, n)
        for n in ("rebased_prices", "ticker_picker")
    )
    assert_same_rows(chart, run_sql(SQL["rebased_prices"], awkward_dir))
    assert_same_rows(
        picker, run_sql(SQL["summary_table"], awkward_dir).select(["ticker"])
    )


@pytest.mark.parametrize("name", ["dashboard_overview", "dashboard_technical_charts"])
def test_dashboard_logs_missing_report(spark, awkward_dir, tmp_path, caplog, name):
    result = getattr(dashboard, name)(spark, awkward_dir, report_dir=str(tmp_path))
    assert_same_rows(result, run_sql(SQL[name], awkward_dir)[:0])
    assert "there is no report" in caplog.text


def test_commentary_requires_published_report(spark, awkward_dir, tmp_path):
    with pytest.raises(
        NotPublishedError, match="Run build_report or daily_refresh first"
    ):
        dashboard.commentary_requests(spark, awkward_dir, report_dir=str(tmp_path))


def test_builds_report_from_csv_and_ticker_list(spark, tmp_path):
    closes = {
        "A": [1, 2, 3, 5],
        "B": [2, 4, 6, 10],
        "LEFT_OUT": [1, 2],
        "^OWN": [4, 5, 6, 7],
    }
    pd.DataFrame(make_bar_rows(closes), columns=BAR_COLUMNS).to_csv(
        tmp_path / "bars.csv", index=False
    )
    options = {
        "prices_csv": str(tmp_path / "bars.csv"),
        "tickers": ["B", "A"],
        "benchmark": "^OWN",
    }
    manifest = report.build_report(
        spark, str(tmp_path), output_dir=str(tmp_path), **options
    )

    assert dict(manifest.collect())["prices"] == 12
    tables = report.open_report(spark, str(tmp_path)).read_all()
    assert sorted(tables["correlation"].collect()) == [
        (1, "A", 3, [1, 1]),
        (1, "B", 3, [1, 1]),
    ]
    assert tables["returns"].where("benchmark_return = 0.25").count() == 2
