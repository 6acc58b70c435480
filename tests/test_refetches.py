"""Test that refetch requests cover exactly the audit findings and respect the batch size limit."""

from collections import defaultdict
from datetime import timedelta

import pytest

from barwise.jobs import sql_statements
from barwise.operators import refetches
from barwise.plans import audits
from barwise.schemas import BAR_COLUMNS
from tests.support import day, make_df, run_sql

SQL = sql_statements()
FINDINGS_SCHEMA = "ticker STRING, reason STRING, start_date DATE, end_date DATE"


def test_merges_nested_and_nearby_ranges_and_batches_in_ticker_order(spark):
    spans = [
        ("gap", 1, 20),
        ("suspect", 2, 3),
        ("gap", 22, 23),
        ("gap", 22, 23),
        ("gap", 26, 27),
    ]
    rows = [("A", reason, day(start), day(end)) for reason, start, end in spans]
    rows += [(ticker, "behind", day(26), day(27)) for ticker in "aCB"]
    ranges = refetches.merge_ranges(
        make_df(spark, rows, FINDINGS_SCHEMA), bridge_days=2
    )
    assert sorted(
        refetches.assign_request_batches(ranges, max_tickers=3).collect()
    ) == [
        (day(1), day(23), 1, "A", 3, "gap,suspect"),
        (day(26), day(27), 1, "A", 1, "gap"),
        (day(26), day(27), 1, "B", 1, "behind"),
        (day(26), day(27), 1, "C", 1, "behind"),
        (day(26), day(27), 2, "a", 1, "behind"),
    ]
    assert refetches.assign_request_batches(ranges.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        refetches.assign_request_batches(ranges, max_tickers=0)


def test_refetch_plan_matches_reference_implementation(spark, data_dir):
    merged = run_sql(SQL["upsert_price_store"], data_dir).select(BAR_COLUMNS)
    reconciled = run_sql(SQL["store_reconciliation"], data_dir)
    findings_sql = f"""
        SELECT ticker, last_bar_date + 1, next_bar_date, 'gap' FROM ({SQL["calendar_gaps"]})
        UNION SELECT ticker, date, date + 1, 'suspect' FROM ({SQL["suspect_closes"]})
        UNION SELECT ticker, DATE '2023-07-04', DATE '2025-07-03', 'restated' FROM reconciled
            WHERE needs_refetch
        UNION SELECT ticker, max(date) + 1, DATE '2025-07-03', 'behind' FROM price_bars
            WHERE ticker IN (SELECT ticker FROM watchlist_members) GROUP BY ticker
            HAVING max(date) < (SELECT max(date) FROM price_bars WHERE ticker = '^IDX')"""
    findings = run_sql(
        findings_sql, data_dir, price_bars=merged, reconciled=reconciled
    ).to_pylist()
    ranges = []
    for ticker, start, end, reason in sorted(tuple(row.values()) for row in findings):
        if (
            not ranges
            or ranges[-1][0] != ticker
            or start - ranges[-1][2] > timedelta(days=30)
        ):
            ranges.append([ticker, start, end, []])
        ranges[-1][2:] = max(ranges[-1][2], end), [*ranges[-1][3], reason]
    expected, ticker_counts = [], defaultdict(int)
    for ticker, start, end, reasons in ranges:
        batch_no = ticker_counts[start, end] // 2 + 1
        reasons_csv = ",".join(sorted(set(reasons)))
        expected.append((start, end, batch_no, ticker, len(reasons), reasons_csv))
        ticker_counts[start, end] += 1
    assert expected
    assert sorted(
        audits.refetch_plan(spark, data_dir, max_tickers=2).collect()
    ) == sorted(expected)
