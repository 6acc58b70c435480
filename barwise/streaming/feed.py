"""Streaming jobs for prices, quotes, excess returns and health metrics from vendor data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.dates import hour_start
from barwise.functions.finance import price_return
from barwise.functions.numeric import to_percent, round_half_even
from barwise.functions.series import nth_from_end
from barwise.functions.windows import date_ordered_window
from barwise.operators import csv_lines, feed, panel, returns, watchlists
from barwise.operators.ranking import latest_per_key, top_per_group
from barwise.operators.skew import salted_join
from barwise.schemas import BAR_KEY
from barwise.session import cached
from barwise.settings import BENCHMARK, MAX_BAR_DELAY
from barwise.sources.closes import TICKER_BUCKETS, MonthlyCloses, of_same_tickers
from barwise.sources.files import Folder
from barwise.sources.inputs import read_input, stream_input
from barwise.sources.tables import KeyedTable, month_partition_expr, ticker_bucket_expr
from barwise.sources.workspace import resolve_output_dir
from barwise.streaming.sinks import append_streams, upsert_stream

__all__ = [
    "stream_csv_ingest",
    "stream_store_upsert",
    "stream_watchlist_quotes",
    "stream_benchmark_alpha",
    "stream_feed_health",
]

_CLOSE_COLUMNS = ("date", "close", *feed.RECORD_ORDER)
_RETURN_COLUMNS = ("date", "ticker", "daily_return")
_HEALTH_COUNTS = ("n_records", "n_unusable", "n_old")


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Parse incoming CSV lines, quarantine malformed ones, and return line counts per file.

    The output tables are ``streamed_bars``, ``streamed_quarantine`` and ``streamed_skips``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    lines = stream_input(spark, data_dir, "csv_lines", files_per_batch)
    parsed = csv_lines.parse_lines(lines)
    valid, quarantined, skipped = append_streams(
        spark,
        {
            f"{output_dir}/streamed_bars": csv_lines.get_valid_bars(parsed),
            f"{output_dir}/streamed_quarantine": csv_lines.get_malformed_lines(parsed),
            f"{output_dir}/streamed_skips": lines.where(csv_lines.is_skipped()).drop(
                "line_text"
            ),
        },
        poll_seconds,
    )
    return csv_lines.count_lines_per_file(
        good=valid, quarantined=quarantined, skipped=skipped
    )


def stream_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert adjusted prices, keeping each bar's latest fetch regardless of arrival order."""
    path = f"{resolve_output_dir(spark, output_dir)}/live_prices"
    store = KeyedTable(spark, path, BAR_KEY, newest_by=feed.RECORD_ORDER)
    records = stream_input(spark, data_dir, "vendor_bars", files_per_batch)
    return upsert_stream(store, records, feed.latest_records, poll_seconds).drop(
        "fetched_at"
    )


def stream_watchlist_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n_buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Incrementally update watchlist cards with each member's latest price and percent change.

    Only each ticker's two latest closes are needed, so only those are stored. Closes and members
    are partitioned into ``n_buckets`` ticker buckets, and a batch reads only the affected buckets.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    partition_expr = ticker_bucket_expr(n_buckets)
    members = KeyedTable(
        spark, resolve_output_dir(spark), watchlists.MEMBER_KEY, part=partition_expr
    )
    members.upsert(
        watchlists.deduplicate_members(read_input(spark, data_dir, "watchlist_members"))
    )
    Folder(spark, members.path).remove_at_exit()
    recent = KeyedTable(
        spark, f"{output_dir}/last_two_closes", key=["ticker"], part=partition_expr
    )
    cards = KeyedTable(spark, f"{output_dir}/live_cards", watchlists.MEMBER_KEY)
    records = stream_input(spark, data_dir, "vendor_bars", files_per_batch)
    return upsert_stream(
        cards, records, partial(_compute_card_updates, recent, members), poll_seconds
    )


def _compute_card_updates(
    recent: KeyedTable, members: KeyedTable, batch: DataFrame
) -> DataFrame:
    closes = feed.latest_records(batch).select("ticker", *_CLOSE_COLUMNS)
    if recent.current():
        stored_closes = of_same_tickers(recent, feed.get_valid_records(batch))
        versions = closes.unionByName(stored_closes.select("ticker", F.inline("bars")))
        closes = latest_per_key(versions, BAR_KEY, feed.RECORD_ORDER)
    last_two_closes = (
        top_per_group(closes, ["ticker"], [F.desc("date")], 2)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list(F.struct(*_CLOSE_COLUMNS))).alias("bars"))
    )
    updated_closes = recent.last_changes(recent.upsert(last_two_closes))
    latest = nth_from_end(F.col("bars"))
    previous = nth_from_end(F.col("bars"), 2)
    affected_members = of_same_tickers(members, updated_closes)
    return salted_join(
        affected_members, updated_closes, ["ticker"], spread_by="watchlist_id"
    ).select(
        *watchlists.MEMBER_KEY,
        latest["date"].alias("date"),
        round_half_even(latest["close"]).alias("current_price"),
        to_percent(price_return(latest["close"], previous["close"])).alias(
            "change_pct"
        ),
    )


def stream_benchmark_alpha(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    benchmark: str = BENCHMARK,
    n_buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Incrementally update each stock's daily returns and excess returns over the benchmark.

    An incoming bar affects its own return and that of the ticker's next bar, so only those rows are
    rewritten. A benchmark bar rewrites all stocks' rows for those two dates. Closes and results are
    partitioned by month, and a batch reads only the affected partitions. The last close before each
    month is looked up in an index with ``n_buckets`` ticker buckets.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    closes = MonthlyCloses(
        spark, f"{output_dir}/live_closes", feed.RECORD_ORDER, n_buckets
    )
    alphas = KeyedTable(
        spark, f"{output_dir}/live_alpha", BAR_KEY, part=month_partition_expr()
    )
    records = stream_input(spark, data_dir, "vendor_bars", files_per_batch)
    compute_updates = partial(_compute_alpha_updates, closes, alphas, benchmark)
    return upsert_stream(alphas, records, compute_updates, poll_seconds)


def _compute_alpha_updates(
    closes: MonthlyCloses, alphas: KeyedTable, benchmark: str, batch: DataFrame
) -> DataFrame:
    with cached(feed.latest_records(batch).select("ticker", *_CLOSE_COLUMNS)) as latest:
        version = closes.add(latest)
    changed_keys = closes.bars.last_changes(version).select(
        *BAR_KEY, F.lit(True).alias("arrived")
    )
    months = closes.months_affected_by(changed_keys)
    affected_closes = closes.read_with_previous(months)
    changed_returns = (
        returns.with_daily_return(affected_closes.join(changed_keys, BAR_KEY, "left"))
        .withColumn(
            "moved", F.col("arrived") | F.lag("arrived").over(date_ordered_window())
        )
        .where("moved")
        .select(*_RETURN_COLUMNS)
    )
    updates = panel.filter_stocks(changed_returns)
    if alphas.current() and not panel.filter_tickers(changed_keys, benchmark).isEmpty():
        dates = panel.filter_tickers(changed_returns, benchmark).select("date")
        stale_alphas = alphas.read_parts_of(dates).join(
            F.broadcast(dates), "date", "semi"
        )
        updates = updates.union(
            stale_alphas.join(updates, BAR_KEY, "anti").select(*_RETURN_COLUMNS)
        )
    benchmark_closes = closes.read_with_previous(
        months.withColumn("ticker", F.lit(benchmark)).distinct()
    )
    benchmark_returns = returns.compute_benchmark_returns(
        panel.to_histories(benchmark_closes), benchmark
    )
    return returns.with_benchmark(updates, benchmark_returns)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update hourly counts of total, invalid and stale feed records.

    A record may be redelivered at any time, so deduplication must track every ID. IDs are stored
    in bitmaps, 64 consecutive IDs per row, and setting a bit is idempotent. Rows are partitioned
    by day, and a batch reads only the affected partitions.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    key = ["window_start", "id_block"]
    partition_expr = "unix_date(CAST(window_start AS DATE))"
    id_blocks = KeyedTable(
        spark, f"{output_dir}/seen_records", key, part=partition_expr
    )
    health_table = KeyedTable(spark, f"{output_dir}/feed_health", key=["window_start"])
    id_bitmaps = _build_id_bitmaps(
        stream_input(spark, data_dir, "vendor_bars", files_per_batch)
    )
    return upsert_stream(
        health_table,
        id_bitmaps,
        partial(_compute_hourly_health_updates, id_blocks),
        poll_seconds,
    )


def _build_id_bitmaps(records: DataFrame) -> DataFrame:
    bitmask = F.expr("shiftleft(1L, pmod(record_id, 64))")
    is_stale = F.col("fetched_at") - F.col("bar_time") > F.lit(MAX_BAR_DELAY)

    def build_bitmap(condition: Column) -> Column:
        return F.bit_or(F.when(condition, bitmask).otherwise(0))

    return records.groupBy(
        hour_start(F.col("fetched_at")).alias("window_start"),
        F.shiftright("record_id", 6).alias("id_block"),
    ).agg(
        F.bit_or(bitmask).alias("n_records"),
        build_bitmap(~feed.is_valid_record()).alias("n_unusable"),
        build_bitmap(is_stale).alias("n_old"),
        F.max("bar_time").alias("newest_bar_time"),
    )


def _compute_hourly_health_updates(
    id_blocks: KeyedTable, changed_blocks: DataFrame
) -> DataFrame:
    version = id_blocks.upsert(changed_blocks)
    affected_hours = id_blocks.last_changes(version).select("window_start").distinct()
    blocks = id_blocks.read_parts_of(affected_hours).join(
        affected_hours, "window_start", "semi"
    )
    return blocks.groupBy("window_start").agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in _HEALTH_COUNTS),
        F.max("newest_bar_time").alias("newest_bar_time"),
    )
