"""Check that backfills and incremental loads leave unaffected published data unchanged."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from barwise.plans import history, report
from barwise.sources.inputs import read_input
from barwise.sources.tables import Table
from tests.awkward import DAYS, write_tables
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    day,
    get_file_mtimes,
    make_df,
    read_published_table,
)


def test_single_month_backfill_overwrites_only_its_partition(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    full_df = history.summary_backfill(spark, awkward_dir, output_dir=output_dir)
    rerun_df = history.summary_backfill(
        spark, awkward_dir, output_dir=output_dir, months=[date(2024, 3, 1)]
    )
    assert_same_rows(rerun_df, full_df)
    assert_same_rows(read_published_table(spark, tmp_path, "summary_history"), full_df)
    changed_files = set(full_df.inputFiles()) ^ set(rerun_df.inputFiles())
    assert {path.split("/")[-2] for path in changed_files} == {"as_of=2024-03-01"}


def test_backfill_drops_partition_when_month_has_no_bars(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    months = [date(2024, 3, 1)]
    two_months_dir = write_tables(
        tmp_path / "1", {"price_bars": make_bar_rows({"A": [1] * 40})}
    )
    january_dir = write_tables(
        tmp_path / "2", {"price_bars": make_bar_rows({"A": [1] * 31})}
    )
    assert (
        history.summary_backfill(spark, two_months_dir, output_dir=output_dir).count()
        == 2
    )
    rerun_df = history.summary_backfill(
        spark, january_dir, output_dir=output_dir, months=months
    )
    assert rerun_df.select("as_of").collect() == [(date(2024, 2, 1),)]


def test_reports_late_bars_but_not_duplicates(spark, tmp_path):
    for batch_no, closes in enumerate([[1, None, 3], [1, 2, 3, 4]], start=1):
        batch = make_df(spark, make_bar_rows({"A": closes}), "price_bars")
        history.extend_technicals(batch, batch_no, str(tmp_path))
    assert read_published_table(spark, tmp_path, "late_bars").collect() == [
        ("A", day(2), 2)
    ]


def test_incremental_load_handles_warm_up_duplicates_and_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    prices = read_input(spark, awkward_dir, "price_bars")

    def run_batch(batch_no, start, end):
        batch = prices.where(F.col("date").between(DAYS[start], DAYS[end]))
        return history.extend_technicals(batch, batch_no, str(tmp_path))

    def fail_append(*_, **__):
        raise OSError("stopped")

    initial_df = run_batch(1, 0, 20)
    run_batch(2, 15, 29)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "append", fail_append)
        run_batch(3, 30, 300)
    run_batch(3, 30, 300)
    final_df = run_batch(4, 301, -1)
    assert_same_rows(
        final_df.drop("batch_no"), report.technicals_table(spark, awkward_dir)
    )
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())

    mtimes_before = get_file_mtimes(tmp_path)
    run_batch(4, 301, -1)
    assert get_file_mtimes(tmp_path) == mtimes_before
