"""Backfills, incremental updates and change detection for derived tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.dates import day_of
from barwise.operators import continuation, feed, indicators, panel, summary
from barwise.plans.loading import load_histories
from barwise.schemas import BAR_KEY
from barwise.session import cached
from barwise.settings import DEFAULT_AS_OF
from barwise.sources.inputs import read_input
from barwise.sources.tables import KeyedTable, PartitionedTable, Table
from barwise.sources.workspace import materialise, resolve_output_dir

__all__ = ["summary_backfill", "summary_changes", "incremental_technicals"]

log = logging.getLogger(__name__)


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Backfill the summary as of the first day of each month, without look-ahead.

    Returns the ``summary_history`` table, partitioned by ``as_of``. Pass month start dates in
    ``months`` to overwrite only those partitions.
    """
    table = PartitionedTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/summary_history", "as_of"
    )
    summaries = summary.build_monthly_summaries(load_histories(spark, data_dir), months)
    rebalanced = summaries.hint("rebalance", "as_of")
    return table.read(table.replace_partitions(rebalanced, months or None))


def summary_changes(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the stocks that a feed merge adds or removes, or whose trend or scorecard it changes."""
    stored_bars = panel.filter_stocks(read_input(spark, data_dir, "price_bars"))
    changes = panel.filter_stocks(
        feed.feed_to_changes(read_input(spark, data_dir, "vendor_bars"), as_of)
    )
    merged = panel.filter_to_lookback(
        feed.merge_bars(feed.build_initial_store(stored_bars), changes), as_of
    )
    return summary.summary_changes(
        old=summary.summary_table(panel.to_histories(stored_bars)),
        new=summary.summary_table(panel.to_histories(merged)),
    )


def extend_technicals(prices: DataFrame, batch_no: int, output_dir: str) -> DataFrame:
    """Append technicals for a batch of new bars to the table in ``output_dir``, and return it.

    Batch numbers must increase; a batch that was already applied is skipped. The table is
    append-only, so a bar older than its stock's latest bar cannot be added. Unless it is a
    duplicate, it is recorded in the ``late_bars`` table, and that stock needs a rebuild.
    """
    spark = prices.sparkSession
    table = Table(spark, f"{output_dir}/technicals")
    state_table = Table(spark, f"{output_dir}/technicals_carry")
    previous_version = table.current()
    if previous_version and previous_version.facts["batch_no"] >= batch_no:
        return table.read(previous_version)
    histories = panel.to_histories(panel.filter_stocks(prices))
    compute_technicals = indicators.technicals_table
    compute_state = continuation.first_carry
    if previous_version:
        previous_state = state_table.read(
            state_table.version(previous_version.facts["carry"])
        )
        _report_late_bars(
            continuation.find_old_bar_keys(prices, previous_state),
            table,
            batch_no,
            output_dir,
        )
        histories = continuation.resume(histories, previous_state)
        compute_technicals = continuation.new_technicals
        compute_state = continuation.next_carry
    with cached(histories):
        # The append records its state version, so a failure between the two writes is safe.
        state_version = state_table.replace(compute_state(histories))
        new_rows = compute_technicals(histories).withColumn("batch_no", F.lit(batch_no))
        return table.read(
            table.append(new_rows, batch_no=batch_no, carry=state_version.number)
        )


def _report_late_bars(
    old: DataFrame, technicals: Table, batch_no: int, output_dir: str
) -> None:
    old = materialise(old)
    if old.isEmpty():
        return
    duplicate_keys = technicals.read().select(BAR_KEY).join(old, BAR_KEY, "semi")
    late_bars = materialise(
        old.join(duplicate_keys, BAR_KEY, "anti").withColumn(
            "batch_no", F.lit(batch_no)
        )
    )
    if n_late := late_bars.count():
        KeyedTable(old.sparkSession, f"{output_dir}/late_bars", BAR_KEY).upsert(
            late_bars
        )
        log.warning(
            "%s bars of batch %s came too late; see late_bars", n_late, batch_no
        )


def incremental_technicals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    new_from: date = date(2025, 6, 1),
) -> DataFrame:
    """Publish technicals for the bars before ``new_from``, then append the rest incrementally."""
    output_dir = resolve_output_dir(spark, output_dir)
    prices = read_input(spark, data_dir, "price_bars")
    is_new = F.col("date") >= day_of(new_from)
    extend_technicals(prices.where(~is_new), 1, output_dir)
    return extend_technicals(prices.where(is_new), 2, output_dir)
