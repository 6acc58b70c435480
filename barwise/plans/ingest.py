"""Jobs that ingest vendor prices into the stores."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barwise.errors import NoBarsError
from barwise.functions.dates import day_of, in_lookback, timestamp_ntz_literal
from barwise.operators import caches, csv_lines, feed, frames, panel, quality, versions
from barwise.plans.loading import (
    load_cache_files,
    load_cache_lines,
    load_prices,
    create_single_watchlist,
)
from barwise.schemas import BAR_COLUMNS, BAR_KEY
from barwise.session import cached, run_concurrently
from barwise.settings import BENCHMARK, DEFAULT_AS_OF, LOOKBACK_DAYS, MAX_STORE_AGE
from barwise.sources.buckets import open_store
from barwise.sources.csv_store import CsvStore
from barwise.sources.inputs import read_input
from barwise.sources.tables import (
    GroupedTable,
    KeyedTable,
    TableVersion,
    month_partition_expr,
    publish,
)
from barwise.sources.workspace import materialise, resolve_output_dir

__all__ = [
    "fetch_prices",
    "load_raw_csv",
    "load_or_refresh",
    "watchlist_prices",
    "ingest_unadjusted_bars",
    "validate_vendor_bars",
    "upsert_price_store",
    "bar_version_history",
    "corporate_actions",
]

log = logging.getLogger(__name__)


def raw_store(spark: SparkSession, output_dir: str) -> CsvStore:
    """Open the CSV store that ``fetch_prices`` maintains in ``output_dir``."""
    return CsvStore(spark, f"{output_dir}/raw_store")


def price_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a price store that writes feed changes as deltas and expires bars by month partition."""
    return KeyedTable(
        spark, path, BAR_KEY, part=month_partition_expr(), series="ticker"
    )


def open_rebuilt_stores(spark: SparkSession, output_dir: str) -> GroupedTable:
    """Open the watchlist stores that ``load_or_refresh`` has rebuilt in ``output_dir``."""
    return GroupedTable(spark, f"{output_dir}/watchlist_stores", key=["watchlist_id"])


@dataclass(frozen=True)
class FetchOptions:
    """The ``tickers`` (all by default) and lookback window to fetch from the vendor frames."""

    spark: SparkSession
    data_dir: str
    tickers: DataFrame | None = None
    lookback_days: int = LOOKBACK_DAYS

    @cached_property
    def scope(self) -> dict[str, int | None]:
        """The ticker digest and lookback window that identify this fetch."""
        digest_expr = F.bit_xor(F.xxhash64("ticker"))
        digest = (
            None
            if self.tickers is None
            else self.tickers.distinct().agg(digest_expr).first()[0]
        )
        return {"tickers_digest": digest, "lookback_days": self.lookback_days}

    def bars(self, as_of: date) -> DataFrame:
        """Return the latest valid quote for each requested bar."""
        vendor_frames = read_input(self.spark, self.data_dir, "vendor_frames")
        bars = frames.frames_to_bars(
            vendor_frames, as_of, lookback_days=self.lookback_days
        )
        if self.tickers is None:
            return bars
        return bars.join(self.tickers.distinct(), "ticker", "semi")

    def into(self, store: CsvStore, as_of: datetime) -> TableVersion:
        """Overwrite a raw store with the fetched bars."""
        return store.replace_bars(self.bars(as_of), fetched_at=as_of, scope=self.scope)

    def report(self, stored_bars: DataFrame, output_dir: str) -> None:
        """Publish ``fetch_report``: each ticker's row count and date range, or a skipped status."""
        requested_tickers = self.tickers
        observation = Observation()
        if requested_tickers is None:
            requested_tickers = frames.get_requested_tickers(
                read_input(self.spark, self.data_dir, "downloads")
            )
        report = quality.get_load_status(stored_bars, requested_tickers).observe(
            observation,
            F.sum("n_rows").alias("rows"),
            F.min("first_date").alias("first"),
            F.max("last_date").alias("last"),
            F.count_if(F.col("status") == "skipped").alias("skipped"),
        )
        publish(report, f"{output_dir}/fetch_report")
        message = (
            "Stored %(rows)s bars, %(first)s to %(last)s; skipped %(skipped)s tickers"
        )
        log.info(message, observation.get)


def fetch_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tickers: Sequence[str] = (),
    benchmark: str = BENCHMARK,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the raw CSV store with bars from the vendor frames (two years by default).

    If ``tickers`` is given, only those and the benchmark are fetched. Returns the stored bars. The
    ``fetch_report`` table lists each ticker's row count and date range, and the requested tickers
    skipped because they had no bars. If there are no bars at all, or the existing store is newer,
    the job fails and leaves the store unchanged.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    requested_tickers = (
        create_single_watchlist(spark, [benchmark, *tickers]).select("ticker")
        if tickers
        else None
    )
    fetch = FetchOptions(spark, data_dir, requested_tickers, lookback_days)
    store = raw_store(spark, output_dir)
    bars = store.read(fetch.into(store, as_of))
    fetch.report(bars, output_dir)
    return bars


def load_stored_prices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    output_dir: str,
    fetch_as_of: date | None,
) -> DataFrame:
    """Load the current bars from any job's store, creating it if missing and ``fetch_as_of`` is set."""
    if fetch_as_of and open_store(spark, store_dir).current() is None:
        fetch = FetchOptions(spark, data_dir)
        bars = materialise(fetch.bars(fetch_as_of))
        if bars.isEmpty():
            raise NoBarsError(
                f"The vendor gave no usable bar; {store_dir} was not made."
            )
        fetched_at = datetime(fetch_as_of.year, fetch_as_of.month, fetch_as_of.day)
        price_store(spark, store_dir).start(
            feed.build_initial_store(bars, fetched_at, keep_copies=True)
        )
        fetch.report(bars, output_dir)
    return load_prices(spark, data_dir, store_dir)


def load_raw_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Parse the cached CSV lines into typed bars, and quarantine malformed lines.

    Returns the ``csv_bars`` table and writes malformed lines to ``csv_quarantine``. If
    ``cache_dir`` is set, its files are read instead of the ``csv_lines`` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    parsed = csv_lines.parse_lines(load_cache_lines(spark, data_dir, cache_dir))
    bars, _ = run_concurrently(
        spark,
        lambda: publish(csv_lines.get_valid_bars(parsed), f"{output_dir}/csv_bars"),
        lambda: publish(
            csv_lines.get_malformed_lines(parsed), f"{output_dir}/csv_quarantine"
        ),
    )
    return bars


def load_or_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cache_dir: str | None = None,
) -> DataFrame:
    """Serve each watchlist from its cache if fresh, otherwise from its latest download.

    Downloaded bars overwrite that watchlist's store, which has the same TTL as a cache. No other
    store is written, so a watchlist whose download failed keeps its existing data. Returns the
    ``serving_report`` table, which shows whether each watchlist was served from its ``cache`` or
    the ``vendor``, or ``failed``. If ``cache_dir`` is set, its files are used as the caches.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    cache_state, refreshed_bars = _rebuild_stale_stores(
        spark, data_dir, cache_dir, output_dir, as_of
    )
    lines = load_cache_lines(spark, data_dir, cache_dir)
    served_bars = panel.union_all(
        [
            caches.get_cached_bars(cache_state.where(~F.col("is_stale")), lines),
            refreshed_bars,
        ]
    )
    return publish(
        caches.build_serving_report(cache_state, served_bars),
        f"{output_dir}/serving_report",
    )


def watchlist_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    cache_dir: str | None = None,
) -> DataFrame:
    """Refresh the stale watchlist stores, then return the bars from every store.

    ``stored_at`` is when a store was last written, so it is unchanged if the download failed.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    cache_state, _ = _rebuild_stale_stores(
        spark, data_dir, cache_dir, output_dir, as_of
    )
    cached_bars = caches.get_cached_bars(
        cache_state, load_cache_lines(spark, data_dir, cache_dir)
    )
    return caches.select_latest_stores(
        cache_state, cached_bars, open_rebuilt_stores(spark, output_dir).read()
    )


def _rebuild_stale_stores(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None,
    output_dir: str,
    as_of: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild stale stores; return all cache states and the fresh bars replacing stale caches."""
    watchlists, downloads, vendor_frames = (
        read_input(spark, data_dir, name)
        for name in ("watchlists", "downloads", "vendor_frames")
    )
    cache_state = caches.check_freshness(
        watchlists, load_cache_files(spark, data_dir, cache_dir), as_of
    )
    stale_ids = cache_state.where("is_stale").select("watchlist_id")
    stores = open_rebuilt_stores(spark, output_dir)

    def read_fresh_bars() -> DataFrame:
        is_fresh = timestamp_ntz_literal(as_of) - F.col("stored_at") <= F.lit(
            MAX_STORE_AGE
        )
        return stores.read().where(is_fresh).join(stale_ids, "watchlist_id", "semi")

    ids_to_refresh = stale_ids
    previous_version = stores.current()
    if previous_version:
        ids_to_refresh = stale_ids.join(
            read_fresh_bars().select("watchlist_id").distinct(), "watchlist_id", "anti"
        )
    downloaded = caches.get_downloaded_bars(
        ids_to_refresh, downloads, vendor_frames, as_of
    )
    if (
        previous_version is None
        or not (downloaded := materialise(downloaded)).isEmpty()
    ):
        stores.upsert(downloaded)
    return cache_state, read_fresh_bars()


def ingest_unadjusted_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Adjust the feed for splits and dividends, and keep the latest version of each bar.

    Returns the ``adjusted_prices`` table and writes the invalid record count to ``feed_report``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    records = read_input(spark, data_dir, "vendor_bars")
    counts = records.where(~feed.is_valid_record()).agg(
        F.count_distinct("record_id").alias("n_unusable")
    )
    bars, report = run_concurrently(
        spark,
        lambda: publish(
            feed.feed_to_bars(records, as_of), f"{output_dir}/adjusted_prices"
        ),
        lambda: publish(counts, f"{output_dir}/feed_report").first(),
    )
    log.info("%s feed records were unusable", report["n_unusable"])
    return bars


def validate_vendor_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate every feed record, and return the invalid ones with their failure reasons.

    Writes the full records to ``clean_feed`` and ``feed_quarantine``, and the violation count per
    rule to ``rule_counts``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    is_valid = F.col("reasons") == ""
    with cached(
        feed.with_failure_reasons(read_input(spark, data_dir, "vendor_bars"))
    ) as records:
        quarantined, _ = run_concurrently(
            spark,
            lambda: publish(records.where(~is_valid), f"{output_dir}/feed_quarantine"),
            lambda: publish(
                records.where(is_valid).drop("reasons"), f"{output_dir}/clean_feed"
            ),
        )
    publish(feed.count_rule_violations(quarantined), f"{output_dir}/rule_counts")
    return quarantined.select("record_id", "symbol", "reasons")


def upsert_price_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert new, late and restated feed bars into the price store, and delete expired bars.

    The first run initialises the ``price_store`` table from the stored prices. Each run writes only
    the bars with a new record and the first month of the lookback window, and readers switch to the
    merged rows atomically. Returns the table with each bar's ``origin``. ``merge_report`` counts
    the bars that this run inserted, replaced and deleted.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = price_store(spark, f"{output_dir}/price_store")
    if store.current() is None:
        prices = read_input(spark, data_dir, "price_bars")
        store.start(feed.build_initial_store(prices, keep_copies=True))
    changes = materialise(
        feed.feed_to_changes(read_input(spark, data_dir, "vendor_bars"), as_of)
    )
    merged = materialise(
        feed.merge_bars(store.read_around(changes), changes, how="right")
    )

    is_expired = ~in_lookback(F.col("date"), day_of(as_of))
    deleted = store.read().where(is_expired).select(F.lit("deleted").alias("action"))
    actions = ("inserted", "replaced", "deleted")
    count_exprs = (
        F.count_if(F.col("action") == action).alias(f"n_{action}") for action in actions
    )
    counts = merged.select("action").union(deleted).agg(*count_exprs)
    new_version = store.upsert(
        merged.where("is_changed").drop("action", "is_changed"), is_expired
    )
    counts = publish(counts, f"{output_dir}/merge_report").first()
    log.info("Merged the feed into the price store: %s", counts.asDict())
    return store.read(new_version).select(*BAR_COLUMNS, "origin")


def bar_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each bar's adjusted close, so that past reports can be audited."""
    history = versions.build_version_history(read_input(spark, data_dir, "vendor_bars"))
    return publish(history, f"{resolve_output_dir(spark, output_dir)}/bar_versions")


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the splits and dividends for which the vendor restated a ticker's price history."""
    return feed.corporate_actions(read_input(spark, data_dir, "vendor_bars"))
