"""Query plans stay efficient, and splitting hot keys or large groups does not change results."""

import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.jobs import JOBS, sql_statements
from barwise.operators import (
    correlation,
    graph,
    panel,
    peers,
    portfolios,
    ranking,
    returns,
    skew,
    versions,
    watchlists,
)
from barwise.plans.loading import load_histories, load_members
from barwise.sources import inputs as input_files
from tests.awkward import write_tables
from tests.support import assert_same_rows, make_bar_rows, day, make_df, run_sql

SQL = sql_statements()


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "sorts", "python_steps"),
    [
        ("summary_table", 0, 0),
        ("trailing_returns", 0, 0),
        ("risk_table", 1, 0),
        ("anomaly_markers", 1, 0),
        ("bollinger_breaches", 1, 0),
        ("technicals_table", 1, 1),
        ("rsi_zones", 1, 2),
        ("macd_crossovers", 1, 2),
    ],
)
def test_per_stock_jobs_use_one_shuffle(
    spark, awkward_dir, plan_of, name, sorts, python_steps
):
    plan = plan_of(panel.filter_stocks(JOBS[name](spark, awkward_dir)))
    assert plan.count("Exchange") == 1 and "partial_collect_set" in plan
    assert (plan.count("- Sort "), plan.count("Arrow")) == (sorts, python_steps)
    assert "ReadSchema: struct<date:date,ticker:string,close:double>" in plan


def test_duplicate_index_bars_are_partitioned_by_date_first(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["trailing_returns"](spark, awkward_dir))
    keys = [
        re.sub(r"#\d+", "", key)
        for key in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert keys == ["ticker", "ticker, date"] and "StringStartsWith(ticker,^)" in plan


def test_typical_correlation_matrix_has_bounded_shuffle_count(
    spark, awkward_dir, plan_of
):
    assert (
        plan_of(JOBS["correlation_matrix"](spark, awkward_dir)).count("Exchange") <= 9
    )


def test_benchmark_uses_filter_pushdown_and_broadcast_join(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["returns_table"](spark, awkward_dir))
    assert "EqualTo(ticker,^IDX)" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "name",
    ["ingest_status", "duplicate_key_audit", "ticker_coverage", "summary_changes"],
)
def test_close_only_jobs_prune_unused_columns(spark, awkward_dir, capsys, name):
    JOBS[name](spark, awkward_dir).explain("formatted")
    schemas = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert schemas and not any("volume" in schema for schema in schemas)


def test_top_movers_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(JOBS["top_movers"](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "correlation_matrix",
        "aligned_returns",
        "date_slice_returns",
        "most_correlated_peers",
    ],
)
def test_pairwise_and_range_jobs_avoid_cross_joins(spark, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "name", ["sharpe_ranking", "risk_return_scatter", "calendar_gaps"]
)
def test_global_ranks_partition_windows_by_band(spark, awkward_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert set(re.findall(r"windowspecdefinition\((\w+)#\d+,", plan)) - {"ticker"} == {
        "band"
    }
    assert not re.search(r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan)


@pytest.mark.parametrize(("max_inline", "max_broadcast"), [(0, 0), (0, 10), (10, 10)])
def test_hot_key_is_salted_across_partitions(
    spark, monkeypatch, max_inline, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_INLINE_KEYS", max_inline)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_broadcast)
    skewed_df = spark.range(3000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id)"))
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("load")
    )
    joined = skew.salted_join(skewed_df, lookup_df, ["key"], "id", rows_per_shard=25)
    assert_same_rows(joined, skewed_df.join(lookup_df, "key"))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.select("key", F.spark_partition_id().alias("task")).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks[tasks["key"] == 0]["task"].value_counts(normalize=True).max() < 0.3


@pytest.mark.parametrize(("rows_per_shard", "is_salted"), [(25, True), (5000, False)])
def test_join_inlines_hot_keys_and_salts_only_if_skewed(
    spark, plan_of, rows_per_shard, is_salted
):
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("nullif(IF(id % 3 = 0, id % 2, id), 1)")
    )
    lookup_df = spark.range(2000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("load")
    )
    joined = skew.salted_join(
        skewed_df, lookup_df, ["key"], "id", rows_per_shard, how="left"
    )
    plan = plan_of(joined)
    assert "Broadcast" not in plan and ("salt" in plan) == is_salted
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return load_histories(spark, awkward_dir), load_members(spark, awkward_dir)


def test_tiled_correlation_matrices_match_sql(inputs, awkward_dir):
    forward_filled = correlation.compute_matrix_cells(*inputs, block_size=2)
    assert_same_rows(
        forward_filled.drop("n_dates"), run_sql(SQL["correlation_heatmap"], awkward_dir)
    )
    matrix_df = correlation.build_correlation_table(*inputs, block_size=2)
    assert_same_rows(matrix_df, run_sql(SQL["correlation_matrix"], awkward_dir))
    unfilled = correlation.compute_matrix_cells(*inputs, carry=False, block_size=2)
    expected = run_sql(SQL["correlation_without_fill"], awkward_dir)
    assert_same_rows(unfilled.where("ticker_a < ticker_b"), expected)


@pytest.mark.parametrize("name", ["aligned_returns", "close_matrix"])
def test_watchlist_blocks_share_one_calendar(inputs, awkward_dir, name):
    histories, members = inputs
    blocks = watchlists.member_blocks(members, panel.to_series(histories), size=2)
    assert_same_rows(getattr(watchlists, name)(blocks), run_sql(SQL[name], awkward_dir))


def test_spanning_forest_is_independent_of_block_size(spark, inputs, awkward_dir):
    histories, members = inputs
    stocks = returns.to_return_series(panel.filter_stocks(histories))
    forest = graph.build_maximum_spanning_forest(
        correlation.build_watchlist_edges(stocks, members, block_size=3)
    )
    assert_same_rows(forest, JOBS["correlation_spanning_forest"](spark, awkward_dir))


def test_peers_are_independent_of_block_size(inputs, awkward_dir):
    actual = peers.find_exact_peers(inputs[0], block_size=2)
    assert_same_rows(actual, run_sql(SQL["most_correlated_peers"], awkward_dir))


def test_band_size_is_bounded_for_tightly_clustered_values(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LEVELS_PER_BAND", 200)
    for n_levels in (2000, 8000):
        levels = spark.range(n_levels).select((1 + F.col("id") / 1e9).alias("value"))
        assert (
            ranking.with_quantile_bands(levels)
            .groupBy("band")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 300
        )


def test_banded_ranks_and_medians_match_spark_builtins(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LEVELS_PER_BAND", 50)
    monkeypatch.setattr(ranking, "_BANDS_PER_TIER", 3)
    rng = np.random.default_rng(4)
    values = np.r_[
        rng.standard_cauchy(999).round(2), [0.0] * 500, -0.0, 1e-300, 1e300, -1e308
    ]
    df = make_df(
        spark, [(n % 2, x) for n, x in enumerate(values)], "side INT, value DOUBLE"
    )
    value = F.col("value")

    ranks = df.join(ranking.rank_values(df, value, ["side"]), ["side", "value"]).drop(
        "n_equal"
    )
    rank = F.rank().over(Window.partitionBy("side").orderBy(value)).cast("bigint")
    assert_same_rows(ranks, df.withColumn("n_below", rank - 1))
    nonzero = df.where(value != 0)
    medians = nonzero.groupBy("side").agg(F.median(value).alias("median"))
    assert_same_rows(ranking.compute_exact_medians(nonzero, value, ["side"]), medians)


def test_hot_key_version_history_is_merged_across_chunks(spark):
    rng = np.random.default_rng(6)
    bar_time = datetime(2025, 6, 1)
    closes = np.r_[rng.integers(1, 3, 60), [7] * 50, rng.integers(1, 3, 60), [7] * 30]
    records = [
        (
            n,
            datetime(2025, 7, 1 + n // 70),
            symbol,
            bar_time,
            *[None] * 4,
            float(close),
            None,
        )
        for n, close in enumerate(closes)
        for symbol in (["BUSY", "BUSY"] if n % 40 else ["QUIET"])
    ]
    feed = make_df(spark, records, "vendor_bars")
    expected = run_sql(SQL["bar_version_history"], vendor_bars=feed.toArrow())
    assert_same_rows(versions.build_version_history(feed, max_records=20), expected)


def test_many_benchmarks_are_joined_without_a_broadcast_hint(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(portfolios, "MAX_BROADCAST_BENCHMARKS", 1)
    name = "benchmark_relative_performance"
    assert_same_rows(JOBS[name](spark, awkward_dir), run_sql(SQL[name], awkward_dir))


def test_stale_prices_are_detected_without_sorting_or_grouping_bars(
    spark, tmp_path, plan_of
):
    closes = {
        "A": [1] * 5 + [2] * 4 + [3, 3, None, 3, 3, 3, 3],
        "B": [7],
        "^I": [1] * 9,
    }
    data_dir = write_tables(tmp_path, {"price_bars": make_bar_rows(closes) * 2})
    runs = JOBS["stale_price_runs"](spark, data_dir)
    assert not re.search(r"\b(Sort|Window|HashAggregate)\b", plan_of(runs))
    assert sorted(runs.collect()) == [
        ("A", day(1), day(5), 5, 1.0, 5, False),
        ("A", day(10), day(16), 6, 3.0, 6, True),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_movers",
        "risk_table",
        "calendar_gaps",
        "suspect_closes",
        "drawdown_episodes",
    ],
)
def test_partition_count_scales_with_input_size(
    spark, awkward_dir, monkeypatch, plan_of, name
):
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    n_bytes = Path(awkward_dir, "price_bars.parquet").stat().st_size
    monkeypatch.setattr(input_files, "FILE_BYTES_PER_TASK", n_bytes / (n_tasks - 0.5))
    result = JOBS[name](spark, awkward_dir)
    assert re.search(
        rf"hashpartitioning\(ticker#\d+, {n_tasks}\), REPARTITION", plan_of(result)
    )
    assert_same_rows(result, run_sql(SQL[name], awkward_dir))
