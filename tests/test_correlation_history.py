"""Check that incremental correlations match a full recompute and a new day rewrites one month."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions.numeric import round_half_even
from barwise.jobs import sql_statements
from barwise.operators.ranking import latest_per_key
from barwise.plans.correlations import CorrelationHistory
from barwise.schemas import SCHEMAS
from barwise.sources.inputs import read_input
from barwise.sources.tables import GroupedTable, Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bar_rows,
    collect_columns,
    day,
    get_file_mtimes,
    make_df,
    make_members_df,
    run_sql,
)

SQL = sql_statements()


def make_random_walk_bars(**lengths: int) -> list[tuple]:
    rng = np.random.default_rng(3)
    growth = {ticker: rng.normal(1, 0.02, n) for ticker, n in lengths.items()}
    return make_bar_rows(
        {ticker: 100 * np.cumprod(factors) for ticker, factors in growth.items()}
    )


class IncrementalHistoryHarness:
    """Extend a history in separate runs and compare it with a full SQL recompute."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.bars = {}

    def add(self, bars: list[tuple], *watchlists: str) -> None:
        self.bars |= {bar[:2]: bar for bar in bars}
        history = self.history()
        members = make_members_df(self.spark, *watchlists)
        history.extend(make_df(self.spark, bars, "price_bars"), members)
        prices = make_arrow_table(list(self.bars.values()), SCHEMAS["price_bars"])
        self.inputs = {"price_bars": prices, "watchlist_members": members.toArrow()}

    def check(self) -> None:
        assert_same_rows(
            self.history().read(), run_sql(SQL["correlation_history"], **self.inputs)
        )

    def history(self) -> CorrelationHistory:
        return CorrelationHistory(self.spark, str(self.folder))


def test_daily_increment_prunes_partitions_and_replay_writes_nothing(spark, tmp_path):
    def spy_load(table, folders, schema):
        partitions_read.update(
            (Path(table.path).name, folder[-6:]) for folder in folders
        )
        return original_load(table, folders, schema)

    # C was delisted in January, so its last close is forward-filled.
    harness = IncrementalHistoryHarness(spark, tmp_path)
    bars = make_random_walk_bars(A=100, B=100, C=20)
    last_day_bars = [bar for bar in bars if bar[0] == day(100)]
    harness.add([bar for bar in bars if bar not in last_day_bars], "ABC", "BA")
    partitions_read = set()
    original_load = Table._load
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_load", spy_load)
        harness.add(last_day_bars, "ABC", "BA")
    harness.check()
    assert {
        month for name, month in partitions_read if name == "correlation_closes"
    } == {"202404"}
    assert {
        month for name, month in partitions_read if name == "correlation_history"
    } == {"202403", "202404"}
    table = harness.history().table
    changes_df = table.last_changes(table.current())
    assert set(collect_columns(changes_df, "month_start")["month_start"]) == {
        date(2024, 4, 1)
    }

    mtimes_before = get_file_mtimes(tmp_path)
    harness.add(last_day_bars + bars[:3], "ABC", "BA")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_new_listings_corrections_and_membership_changes_restate_history(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(table, changes):
        raise OSError("stopped")

    harness = IncrementalHistoryHarness(spark, tmp_path)
    bars = make_random_walk_bars(A=70, B=70, C=70, D=70, N=70)
    initial_bars = bars[:280]
    new_listing_bars = bars[-5:]
    late_bar = bars.pop(45)
    initial_bars.remove(late_bar)
    harness.add(initial_bars, "AB", "ABN", "CD", "AC", "BD")
    corrected_bar = (day(60), "C", None, None, None, 1.0, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(GroupedTable, "upsert", fail_upsert)
        harness.add(
            [late_bar, corrected_bar, *new_listing_bars], "AB", "ABN", "CD", "AD"
        )
    harness.add([(day(71), "D", None, None, None, 90.0, 1)], "AB", "ABN", "CD", "AD")
    harness.check()
    month_counts = (
        harness.history()
        .read()
        .groupBy("watchlist_id")
        .agg(F.count_distinct("month_start"))
    )
    assert dict(month_counts.collect()) == {1: 3, 2: 1, 3: 3, 4: 3}


def test_cumulative_correlation_can_be_defined_across_zero_variance_months(
    spark, tmp_path
):
    # A doubles twice in January and then stays flat. B stays flat and then triples.
    closes = {"A": [1, 2, 4, 4], "B": [1, 1, 1, 3], "C": [0.1, 0.2, 0.4, 0.8]}
    harness = IncrementalHistoryHarness(spark, tmp_path)
    harness.add(
        make_bar_rows(
            {ticker: [None] * 28 + values for ticker, values in closes.items()}
        ),
        "ABC",
    )
    actual = collect_columns(
        harness.history().read(), "ticker_a", "ticker_b", "month_start"
    )
    assert (actual["n_month_dates"], actual["n_dates"]) == ([2, 1] * 3, [2, 3] * 3)
    assert actual["month_correlation"] == [None] * 6
    assert actual["correlation"] == [None, pytest.approx(-1), *[None] * 4]


def test_latest_blockwise_correlations_match_correlation_matrix(
    spark, awkward_dir, tmp_path
):
    prices = read_input(spark, awkward_dir, "price_bars")
    members = read_input(spark, awkward_dir, "watchlist_members")
    history = CorrelationHistory(spark, str(tmp_path))
    for predicate in ("date < '2024-05-20'", "date >= '2024-05-20'"):
        history.extend(prices.where(predicate), members, block_size=4)
    assert_same_rows(history.read(), run_sql(SQL["correlation_history"], awkward_dir))

    pair_key = ["watchlist_id", "ticker_a", "ticker_b"]
    latest_df = latest_per_key(history.read(), pair_key, ["month_start"]).dropna(
        subset=["correlation"]
    )
    cells_sql = f"""FROM ({SQL["correlation_heatmap"]})
        WHERE ticker_a < ticker_b AND correlation IS NOT NULL"""
    matrix_df = latest_df.select(
        *pair_key, round_half_even(F.col("correlation"), 3).alias("correlation")
    )
    assert_same_rows(matrix_df, run_sql(cells_sql, awkward_dir))


def test_pair_rows_are_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(table, df, column):
        df.explain()
        return Table.write_folder(table, df, column)

    monkeypatch.setattr(GroupedTable, "write_folder", explain_and_write)
    harness = IncrementalHistoryHarness(spark, tmp_path)
    harness.add(make_random_walk_bars(A=100, B=100, C=70), "ABC", "BA")
    downstream_plan, _ = capsys.readouterr().out.split("FlatMapGroupsInArrow", 1)
    assert "Exchange" not in downstream_plan
    harness.check()
