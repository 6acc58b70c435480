"""Check that jobs with a SQL equivalent match their reference query."""

from datetime import timedelta

import pyarrow as pa
import pytest

from barwise.jobs import JOBS, sql_statements
from barwise.plans import history, performance, report
from tests.support import assert_same_rows, run_sql

SQL = sql_statements()


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(SQL[name], data_dir))


def expected_summary(prices: pa.Table, data_dir: str) -> pa.Table:
    return run_sql(SQL["summary_table"], data_dir, price_bars=prices)


def test_daily_refresh_summarises_fetched_bars(spark, data_dir):
    expected = expected_summary(run_sql(SQL["fetch_prices"], data_dir), data_dir)
    assert_same_rows(report.daily_refresh(spark, data_dir), expected)


def test_backfill_matches_summary_of_each_lookback_window(spark, data_dir):
    months = run_sql(
        "SELECT DISTINCT last_day(date) + 1 AS as_of FROM price_bars", data_dir
    )
    expected = []
    for as_of in months["as_of"].to_pylist():
        lookback_sql = f"""
            SELECT * FROM price_bars
            WHERE date >= '{as_of - timedelta(days=730)}' AND date < '{as_of}'
            QUALIFY last_day(max(date) OVER (PARTITION BY ticker)) + 1 = '{as_of}'"""
        summary = expected_summary(run_sql(lookback_sql, data_dir), data_dir)
        expected.append(summary.add_column(0, "as_of", pa.repeat(as_of, len(summary))))
    assert_same_rows(
        history.summary_backfill(spark, data_dir), pa.concat_tables(expected)
    )


def test_summary_changes_compares_store_before_and_after_upsert(spark, data_dir):
    diff_sql = """
        SELECT ticker,
               CASE WHEN a.ticker IS NULL THEN 'added' WHEN b.ticker IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_type,
               a.macd_signal AS old_trend, b.macd_signal AS new_trend,
               a.signal_scorecard AS old_scorecard, b.signal_scorecard AS new_scorecard,
               a.current_price AS old_price, b.current_price AS new_price
        FROM a FULL JOIN b USING (ticker)
        WHERE (old_trend, old_scorecard) IS DISTINCT FROM (new_trend, new_scorecard)"""
    before = run_sql(SQL["summary_table"], data_dir)
    after = expected_summary(run_sql(SQL["upsert_price_store"], data_dir), data_dir)
    expected = run_sql(diff_sql, data_dir, a=before, b=after)
    assert_same_rows(history.summary_changes(spark, data_dir), expected)


def test_sharpe_ranking_limits_to_top_n(spark, awkward_dir):
    top_sql = f"SELECT * FROM ({SQL['sharpe_ranking']}) WHERE sharpe_rank <= 3"
    top_df = performance.sharpe_ranking(spark, awkward_dir, top=3)
    assert_same_rows(top_df, run_sql(top_sql, awkward_dir))
