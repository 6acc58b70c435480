"""Test that a refresh rebuilds only tables with changed inputs, without affecting readers."""

from datetime import datetime

import pandas as pd
import pytest

from barwise.errors import BackdatedRunError, NoBarsError, NotPublishedError
from barwise.jobs import sql_statements
from barwise.plans import dashboard, report
from barwise.sources import fixed_paths
from barwise.sources.files import Folder
from tests import awkward
from tests.awkward import write_tables
from tests.support import assert_same_rows, make_bar_rows, day, run_sql

SQL = sql_statements()
CLOSES = {
    "A": [1, 2, 3, 5],
    "B": [4, 3, 5, 4],
    "LONE": [7, 8],
    "^IDX": [5, 6, 7, 8],
    "^X": [1, 2],
}
MEMBERS = [(1, "A", 1), (1, "B", 2), (2, "A", 1), (2, "UNKNOWN", 2)]


def numbers(spark, **sizes: int) -> dict:
    return {name: lambda size=size: spark.range(size) for name, size in sizes.items()}


def test_input_changes_rebuild_only_dependent_tables(spark, tmp_path):
    def refresh_and_get_rebuilt(
        closes: dict, members: list[tuple], copies: int = 1
    ) -> set[str]:
        tables = {
            "price_bars": make_bar_rows(closes) * copies,
            "watchlist_members": members * copies,
        }
        data_dir = write_tables(tmp_path / "data", tables)
        before = set(tmp_path.glob(table_glob))
        manifest = report.refresh_report(spark, data_dir, output_dir=str(tmp_path))
        for name, df in report.open_report(spark, str(tmp_path)).read_all().items():
            statement = SQL[
                "correlation_matrix" if name == "correlation" else f"{name}_table"
            ]
            assert_same_rows(df, run_sql(statement, data_dir))
        rebuilt = {name for name, is_rebuilt, _ in manifest.collect() if is_rebuilt}
        assert {path.name for path in set(tmp_path.glob(table_glob)) - before} == {
            *rebuilt,
            "manifest",
        }
        return rebuilt

    table_glob = "report_editions/data/*/*"
    assert refresh_and_get_rebuilt(CLOSES, MEMBERS) == set(report.TABLES)
    expected_v1 = run_sql(SQL["stock_fact_sheets"], tmp_path / "data")
    snapshot_df = dashboard.stock_fact_sheets(spark, "", report_dir=str(tmp_path))

    swapped = [(1, "A", 1), (2, "B", 2), (2, "A", 1), (1, "UNKNOWN", 2)]
    assert refresh_and_get_rebuilt(CLOSES, swapped) == {"correlation"}
    closes = CLOSES | {"^X": [1, 3]}
    assert refresh_and_get_rebuilt(closes, swapped) == {"prices"}
    closes |= {"^IDX": [5, 6, 7, 9]}
    assert refresh_and_get_rebuilt(closes, swapped) == {"prices", "returns"}
    closes |= {"LONE": [8, 7]}
    assert refresh_and_get_rebuilt(closes, swapped) == set(report.TABLES) - {
        "correlation"
    }
    reordered = [
        (watchlist, ticker, 9 - position) for watchlist, ticker, position in swapped
    ]
    assert (
        refresh_and_get_rebuilt(dict(reversed(closes.items())), reordered, copies=2)
        == set()
    )

    assert_same_rows(snapshot_df, expected_v1)
    time_travel_df = dashboard.stock_fact_sheets(
        spark, "", report_dir=str(tmp_path), edition=1
    )
    assert_same_rows(time_travel_df, expected_v1)
    with pytest.raises(NoBarsError):
        refresh_and_get_rebuilt({}, MEMBERS)
    with pytest.raises(NotPublishedError, match="editions 1 to 6"):
        dashboard.stock_fact_sheets(spark, "", report_dir=str(tmp_path), edition=7)


def test_daily_refresh_detects_member_and_setting_changes(spark, tmp_path):
    def refresh_and_get_rebuilt(**settings) -> set[str]:
        report.daily_refresh(spark, data_dir, output_dir=str(tmp_path), **settings)
        return {
            row["table_name"]
            for row in target.read("manifest").where("rebuilt").collect()
        }

    tables = awkward.tables()
    target = report.open_report(spark, str(tmp_path))
    data_dir = write_tables(tmp_path / "data", tables)
    assert refresh_and_get_rebuilt() == set(report.TABLES)
    tables["watchlist_members"] += [(500, "THIN", 1), (500, "FLAT", 2)]
    write_tables(tmp_path / "data", tables)
    assert refresh_and_get_rebuilt() == {"correlation"}
    assert target.read("correlation").where("watchlist_id = 500").count() == 2
    assert refresh_and_get_rebuilt(risk_free=0.01) == {"summary"}


def test_backdated_edition_is_rejected_after_undated_edition(spark, tmp_path):
    target = report.open_report(spark, str(tmp_path))
    builders = numbers(spark, a=1)
    target.publish(builders, "dated", datetime(2025, 6, 21))
    target.publish(builders, "undated")
    with pytest.raises(BackdatedRunError):
        target.publish(builders, "older", datetime(2025, 1, 2))


def test_shared_table_is_retained_after_original_edition_expires(spark, tmp_path):
    target = report.open_report(spark, str(tmp_path))
    for size in (1, 2, 3):
        sizes = {"a": 5, "b": size}
        target.publish(numbers(spark, **sizes), size, keep_editions=1, inputs=sizes)
    assert {name: df.count() for name, df in target.read_all().items()} == {
        "a": 5,
        "b": 3,
    }
    remaining_dirs = sorted(
        path.name for path in tmp_path.glob("report_editions/*/*/*/")
    )
    assert remaining_dirs == ["a", "b", "manifest"]


def test_catalog_views_track_latest_edition_and_open_query_keeps_snapshot(
    spark, tmp_path
):
    target = report.open_report(spark, str(tmp_path / "a folder"))
    target.create_views("own_report", target.publish(numbers(spark, a=1, b=0), "first"))
    snapshot_df = spark.sql(
        "SELECT * FROM own_report.a UNION ALL SELECT * FROM own_report.b"
    )
    target.create_views(
        "own_report", target.publish(numbers(spark, a=2, b=1), "second")
    )
    assert sorted(spark.table("own_report.a").collect()) == [(0, 2), (1, 2)]
    assert snapshot_df.collect() == [(0, 1)]


def test_copies_only_changed_tables_without_symlink_support(
    spark, tmp_path, monkeypatch
):
    def list_part_files(name: str) -> set[str]:
        return {path.name for path in tmp_path.glob(f"report/{name}/part-*")}

    monkeypatch.setattr(Folder, "has_links", lambda folder: False)
    versions = []
    for sizes in ({"a": 5, "b": 1}, {"a": 5, "b": 2}):
        report.open_report(spark, str(tmp_path)).publish(
            numbers(spark, **sizes), sizes, inputs=sizes
        )
        assert {
            name: len(pd.read_parquet(tmp_path / "report" / name)) for name in "ab"
        } == sizes
        versions.append((list_part_files("a"), list_part_files("b")))
    assert versions[0][0] == versions[1][0] and versions[0][1] != versions[1][1]
    assert not (tmp_path / "report" / "a").is_symlink()


def test_fixed_paths_can_be_disabled(spark, tmp_path):
    target = report.open_report(spark, str(tmp_path))
    spark.conf.set(fixed_paths.CONFIG_KEY, "false")
    try:
        target.publish(numbers(spark, a=3), "only")
    finally:
        spark.conf.unset(fixed_paths.CONFIG_KEY)
    assert target.read("a").count() == 3 and not (tmp_path / "report").exists()
