"""The seven report tables, and the daily run that publishes them.

When given a ``store_dir``, a job reads bars from that store instead of ``price_bars``. If the
store is a ``price_panel``, tables computed per ticker need no shuffle.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import __version__
from barwise.errors import BackdatedRunError, BarwiseError, NoBarsError, RunStoppedError
from barwise.functions.dates import day_of
from barwise.operators import (
    anomalies,
    correlation,
    fingerprints,
    indicators,
    panel,
    returns,
    risk,
    summary,
)
from barwise.plans.ingest import (
    FetchOptions,
    raw_store,
    load_stored_prices,
    upsert_price_store,
)
from barwise.plans.loading import (
    load_histories,
    load_members,
    load_prices,
    create_single_watchlist,
)
from barwise.session import cached, run_concurrently
from barwise.settings import (
    BENCHMARK,
    DEFAULT_AS_OF,
    LOOKBACK_DAYS,
    MAX_STORE_AGE,
    RISK_FREE_RATE,
    STANDARD_WINDOWS,
    IndicatorWindows,
)
from barwise.sources.csv_store import read_price_csv
from barwise.sources.landing import landed_files
from barwise.sources.report import MAX_RETAINED_EDITIONS, MANIFEST, Report
from barwise.sources.tables import TableVersion, publish
from barwise.sources.workspace import resolve_output_dir

__all__ = [
    "daily_refresh",
    "daily_refresh_restart",
    "configured_refresh",
    "build_report",
    "refresh_report",
    "report_from_store",
    "report_editions",
    "prices_table",
    "returns_table",
    "technicals_table",
    "risk_table",
    "summary_table",
    "correlation_matrix",
    "anomalies_table",
]

log = logging.getLogger(__name__)

# The inputs and settings that each table is computed from.
DEPENDENCIES = {
    "prices": ("stock_bars", "index_bars"),
    "returns": ("stock_bars", "benchmark_bars", "benchmark"),
    "technicals": ("stock_bars",),
    "risk": ("stock_bars",),
    "summary": ("stock_bars", "risk_free"),
    "correlation": ("members", "watched_bars"),
    "anomalies": ("stock_bars",),
}
TABLES = tuple(DEPENDENCIES)
_BAR_INPUTS = ("stock_bars", "index_bars", "benchmark_bars", "watched_bars")
_NO_PRICES_MESSAGE = "There are no prices to report on; {} was left as it was."
# Three consecutive dates, followed by a backdated one.
_EDITION_DATES = (
    date(2025, 6, 19),
    date(2025, 6, 20),
    date(2025, 6, 21),
    date(2025, 1, 2),
)


def open_report(spark: SparkSession, output_dir: str) -> Report:
    """Open the report that ``build_report`` and ``daily_refresh`` maintain in ``output_dir``."""
    return Report(spark, f"{output_dir}/report")


@contextmanager
def report_tables(
    prices: DataFrame,
    members: DataFrame,
    tables: Sequence[str] = TABLES,
    benchmark: str = BENCHMARK,
    risk_free: float = RISK_FREE_RATE,
) -> Iterator[dict[str, Callable[..., DataFrame]]]:
    """Yield a builder for each of ``tables``. Within the context they share one scan and shuffle.

    When called with a date, a builder uses only the bars in the lookback window before it.
    """
    histories = (
        _build_full_histories(prices)
        if "prices" in tables
        else panel.to_histories(prices)
    )

    def build_table(name: str, as_of: date | None = None) -> DataFrame:
        input_histories = (
            panel.trim_to_lookback(histories, as_of) if as_of else histories
        )
        return _get_table_builders(input_histories, members, benchmark, risk_free)[
            name
        ]()

    with cached(histories) if len(tables) > 1 else nullcontext():
        yield {name: partial(build_table, name) for name in tables}


def _build_full_histories(prices: DataFrame) -> DataFrame:
    return panel.unnest_detail_fields(panel.to_histories(prices, *panel.DETAIL_FIELDS))


def _get_table_builders(
    histories: DataFrame, members: DataFrame, benchmark: str, risk_free: float
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "prices": lambda: panel.prices_table(panel.nest_detail_fields(histories)),
        "returns": lambda: returns.returns_table(histories, benchmark),
        "technicals": lambda: indicators.technicals_table(histories),
        "risk": lambda: risk.risk_table(histories),
        "summary": lambda: summary.summary_table(histories, risk_free=risk_free),
        "correlation": lambda: correlation.build_correlation_table(histories, members),
        "anomalies": lambda: anomalies.anomalies_table(histories),
    }


def _get_table_inputs(state: Mapping[str, Any]) -> dict[str, list]:
    """Map each table to the ``state`` of its dependencies. A new release invalidates all tables."""
    return {
        table: [__version__, *(state[name] for name in dependencies)]
        for table, dependencies in DEPENDENCIES.items()
    }


def publish_changes(
    report: Report,
    prices: DataFrame,
    members: DataFrame,
    benchmark: str = BENCHMARK,
    risk_free: float = RISK_FREE_RATE,
    keep_editions: int = MAX_RETAINED_EDITIONS,
) -> TableVersion:
    """Publish the report from full input snapshots, recomputing only tables whose inputs changed.

    Fingerprints share the tables' scan and shuffle. Raises ``NoBarsError`` if there are no bars.
    """
    with cached(_build_full_histories(prices)) as histories:
        bar_fingerprints, members_fingerprint = run_concurrently(
            report.spark,
            lambda: fingerprints.of_bars(histories, members, benchmark),
            lambda: fingerprints.of_members(members),
        )
        if (
            bar_fingerprints["stock_bars"]
            == bar_fingerprints["index_bars"]
            == fingerprints.OF_NOTHING
        ):
            raise NoBarsError(_NO_PRICES_MESSAGE.format(report.path))
        state = dict(
            bar_fingerprints,
            members=members_fingerprint,
            benchmark=benchmark,
            risk_free=float(risk_free),
        )
        return report.publish(
            _get_table_builders(histories, members, benchmark, risk_free),
            made_from={"run": uuid.uuid4().hex, **state},
            keep_editions=keep_editions,
            inputs=_get_table_inputs(state),
        )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    tickers: Sequence[str] = (),
    watched_only: bool = False,
    benchmark: str = BENCHMARK,
    lookback_days: int = LOOKBACK_DAYS,
    max_age_hours: float = MAX_STORE_AGE / timedelta(hours=1),
    risk_free: float = RISK_FREE_RATE,
    keep_editions: int = MAX_RETAINED_EDITIONS,
    max_tables: int | None = None,
) -> DataFrame:
    """Fetch prices unless the raw store is fresh, then compute and publish the full report.

    Covers every ticker by default. ``tickers`` restricts the report to those tickers and the
    benchmark, and is used as the only watchlist; ``watched_only`` restricts it to watchlist members.

    Returns the published summary. The report records its settings, watchlists and store version,
    and only tables whose dependencies changed are recomputed. Rerunning the job therefore resumes
    an interrupted run and is a no-op for a completed one. A new run with an ``as_of`` earlier than
    the store's or the report's is rejected. ``max_tables`` stops a run after that many tables.
    """
    log.info("Daily refresh as of %s started", as_of)
    start_time, output_dir = time.monotonic(), resolve_output_dir(spark, output_dir)
    store = raw_store(spark, output_dir)
    report = open_report(spark, output_dir)
    members = (
        create_single_watchlist(spark, tickers)
        if tickers
        else load_members(spark, data_dir)
    )
    requested_tickers = members.unionByName(
        create_single_watchlist(spark, [benchmark])
    ).select("ticker")
    fetch = FetchOptions(
        spark,
        data_dir,
        requested_tickers if tickers or watched_only else None,
        lookback_days,
    )
    settings = {
        **fetch.scope,
        "tickers": sorted(set(tickers)) or ("watched" if watched_only else "all"),
        "members": fingerprints.of_members(members),
        "benchmark": benchmark,
        "max_age_hours": float(max_age_hours),
        "risk_free": float(risk_free),
    }

    version = store.fresh_version(as_of, timedelta(hours=max_age_hours))
    needs_fetch = version is None or version.facts["scope"] != fetch.scope
    edition = report.finished(
        {**settings, "store": None if needs_fetch else version.folders}, as_of
    )
    if edition is None:
        version = fetch.into(store, as_of) if needs_fetch else version
        provenance = {**settings, "store": version.folders}
        inputs = _get_table_inputs(
            settings | dict.fromkeys(_BAR_INPUTS, version.folders)
        )
        with report_tables(
            store.read(version), members, TABLES, benchmark, risk_free
        ) as tables:
            edition, _ = run_concurrently(
                spark,
                lambda: report.publish(
                    tables, provenance, as_of, max_tables, keep_editions, inputs
                ),
                lambda: fetch.report(tables["prices"](), output_dir),
            )
    log.info(
        "Daily refresh as of %s ended after %.0f s",
        as_of,
        time.monotonic() - start_time,
    )
    return report.read("summary", edition)


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Simulate failure recovery: publish yesterday's report, interrupt today's run, and resume it.

    Returns the row counts of each edition, with the current edition flagged.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    report = open_report(spark, output_dir)
    refresh = partial(daily_refresh, spark, data_dir, output_dir=output_dir)
    refresh(as_of=as_of - timedelta(days=1))
    published_edition = report.current()
    try:
        refresh(as_of=as_of, max_tables=3)
    except RunStoppedError as exc:
        if report.current() != published_edition:
            raise BarwiseError("An unfinished run changed what readers see.") from exc
        log.info("%s Readers still get edition %s.", exc, published_edition.number)
    refresh(as_of=as_of)
    return _count_retained_edition_rows(report)


def configured_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours_between: float = 16,
    lookback_days: int = 540,
    max_age_hours: float = 12,
    risk_free: float = 0.07,
) -> DataFrame:
    """Refresh the watchlist members' report twice with custom settings, ``hours_between`` apart.

    Returns the second summary, with each stock's bar count and date range.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    for run_as_of in (as_of - timedelta(hours=hours_between), as_of):
        daily_refresh(
            spark,
            data_dir,
            output_dir=output_dir,
            as_of=run_as_of,
            watched_only=True,
            lookback_days=lookback_days,
            max_age_hours=max_age_hours,
            risk_free=risk_free,
        )
    report = open_report(spark, output_dir)
    return _read_summary_with_span(report, report.current())


def build_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
    risk_free: float = RISK_FREE_RATE,
    store_dir: str | None = None,
    fetch_as_of: date | None = None,
    prices_csv: str | None = None,
    tickers: Sequence[str] = (),
    keep_editions: int = MAX_RETAINED_EDITIONS,
) -> DataFrame:
    """Publish the seven report tables from the stored prices, and return their row counts.

    Instead of ``price_bars``, bars can be read from the CSV files at ``prices_csv``, or from a
    store maintained by another job: ``store_dir`` points to its ``raw_store``, ``price_store``,
    ``price_panel`` or ``live_prices``. An existing store is used regardless of age; a missing one
    is first fetched as of ``fetch_as_of``. ``tickers`` restricts the report to those stocks and
    the benchmark, and is used as the only watchlist.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    report = open_report(spark, output_dir)
    if store_dir:
        prices = load_stored_prices(spark, data_dir, store_dir, output_dir, fetch_as_of)
    elif prices_csv:
        prices = read_price_csv(spark, prices_csv)
    else:
        prices = load_prices(spark, data_dir)
    if tickers:
        prices = panel.filter_tickers(prices, benchmark, *tickers)
    # Check stocks first: that reads a single row, whereas index bars require deduplication.
    if panel.filter_stocks(prices).isEmpty() and prices.isEmpty():
        raise NoBarsError(_NO_PRICES_MESSAGE.format(report.path))
    members = (
        create_single_watchlist(spark, tickers)
        if tickers
        else load_members(spark, data_dir)
    )
    provenance = {
        "run": uuid.uuid4().hex,
        "benchmark": benchmark,
        "risk_free": risk_free,
    }
    with report_tables(prices, members, TABLES, benchmark, risk_free) as tables:
        return report.manifest(
            report.publish(tables, provenance, keep_editions=keep_editions)
        )


def refresh_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    benchmark: str = BENCHMARK,
    risk_free: float = RISK_FREE_RATE,
    store_dir: str | None = None,
    database: str | None = None,
    keep_editions: int = MAX_RETAINED_EDITIONS,
) -> DataFrame:
    """Refresh the report incrementally, rebuilding only tables whose prices or members changed.

    Changes are detected automatically in ``price_bars`` or the store at ``store_dir``. The new
    edition reuses the files of unchanged tables, and in-flight reads of the previous edition can
    finish. If ``database`` is given, a view of each table is registered there. Returns the
    edition's manifest, which records which tables were ``rebuilt``.
    """
    report = open_report(spark, resolve_output_dir(spark, output_dir))
    prices = load_prices(spark, data_dir, store_dir)
    members = load_members(spark, data_dir)
    edition = publish_changes(
        report, prices, members, benchmark, risk_free, keep_editions
    )
    if database:
        report.create_views(database, edition)
    return report.read(MANIFEST, edition)


def report_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the report from the price store before and after upserting the feed into it.

    The store is fetched first only if it does not exist. Returns both summaries, labelled by
    ``run_no``, with each stock's bar count and last bar date.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    report = open_report(spark, output_dir)
    store_dir = f"{output_dir}/price_store"

    def publish_from_store() -> TableVersion:
        build_report(
            spark,
            data_dir,
            output_dir=output_dir,
            store_dir=store_dir,
            fetch_as_of=as_of,
        )
        return report.current()

    before_upsert = publish_from_store()
    upsert_price_store(spark, data_dir, output_dir=output_dir, as_of=as_of)
    after_upsert = publish_from_store()
    return panel.union_all(
        _read_summary_with_span(report, edition).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, edition in enumerate([before_upsert, after_upsert], start=1)
    ).drop("first_date")


def report_editions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    days: Sequence[date] = _EDITION_DATES,
    keep_editions: int = 2,
) -> DataFrame:
    """Publish the report as of each date in ``days``, retaining only the latest editions.

    Each edition covers the stored bars in the lookback window before its date. A date with no such
    bars is skipped, a date before the current edition's is rejected, and the current edition's date
    is a no-op. Expired editions are deleted if this job created them, and logged otherwise. Returns
    the row counts of the retained editions, flagging the one published at the fixed paths.

    Each date is a separate run that computes and writes all tables. Dates with overlapping lookback
    windows share only the scan and shuffle of the stored bars.
    """
    report = open_report(spark, resolve_output_dir(spark, output_dir))
    stored_prices = load_prices(spark, data_dir)
    members = load_members(spark, data_dir)
    inputs = {
        "files": fingerprints.of_files(
            landed_files(spark, f"{data_dir}/price_bars.parquet")
        ),
        "members": fingerprints.of_members(members),
    }

    def publish_edition(
        day: date, builders: Mapping[str, Callable[[date], DataFrame]]
    ) -> None:
        prices = panel.filter_to_lookback(stored_prices, day)
        as_of = datetime(day.year, day.month, day.day)
        if prices.isEmpty():
            log.warning("There are no bars before %s, so it has no edition", day)
            return
        tables = {name: partial(builder, day) for name, builder in builders.items()}
        provenance = {**inputs, "before": day.isoformat()}
        try:
            report.publish(tables, provenance, as_of, keep_editions=keep_editions)
        except BackdatedRunError as exc:
            log.warning("The edition of %s was refused: %s", day, exc)

    for date_group in _group_overlapping_dates(days):
        n_days = LOOKBACK_DAYS + date_group[-1].toordinal() - date_group[0].toordinal()
        with report_tables(
            panel.filter_to_lookback(stored_prices, date_group[-1], n_days), members
        ) as builders:
            for day in date_group:
                publish_edition(day, builders)
    return _count_retained_edition_rows(report)


def _group_overlapping_dates(days: Sequence[date]) -> list[list[date]]:
    """Split ``days``, in order, into ascending groups whose bars span under two lookback windows."""
    groups = []
    lookback = timedelta(days=LOOKBACK_DAYS)
    for day in days:
        if groups and groups[-1][-1] <= day and day - groups[-1][0] < lookback:
            groups[-1].append(day)
        else:
            groups.append([day])
    return groups


def _count_retained_edition_rows(report: Report) -> DataFrame:
    """Count the rows in each table of every dated edition whose files are still retained."""
    schema = "as_of DATE, table_name STRING, n_rows BIGINT, is_current BOOLEAN"
    current = report.current()
    counts = (
        report.read(name, edition).agg(
            day_of(datetime.fromisoformat(edition.facts["as_of"])).alias("as_of"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(edition == current).alias("is_current"),
        )
        for edition in report.editions()
        if edition.facts["as_of"] and report.is_kept(edition)
        for name in TABLES
    )
    return panel.union_all([report.spark.createDataFrame([], schema).limit(0), *counts])


def _read_summary_with_span(report: Report, edition: TableVersion) -> DataFrame:
    prices = report.read("prices", edition)
    spans = prices.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), *panel.date_span()
    )
    return spans.join(report.read("summary", edition), "ticker")


def prices_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated bars, otherwise unchanged, in files sorted by ticker and date."""
    histories = panel.to_histories(load_prices(spark, data_dir), *panel.DETAIL_FIELDS)
    return publish(
        panel.prices_table(histories), f"{resolve_output_dir(spark, output_dir)}/prices"
    )


def returns_table(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = BENCHMARK,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute each stock bar's daily and cumulative return, and its excess over the benchmark."""
    return returns.returns_table(load_histories(spark, data_dir, store_dir), benchmark)


def technicals_table(
    spark: SparkSession,
    data_dir: str,
    *,
    rsi_window: int = STANDARD_WINDOWS.rsi,
    macd_fast: int = STANDARD_WINDOWS.macd_fast,
    macd_slow: int = STANDARD_WINDOWS.macd_slow,
    macd_signal: int = STANDARD_WINDOWS.macd_signal,
    bollinger_window: int = STANDARD_WINDOWS.bollinger,
    band_width: float = STANDARD_WINDOWS.band_width,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute RSI, MACD, Bollinger bands and moving averages for each stock bar."""
    windows = IndicatorWindows(
        rsi_window, macd_fast, macd_slow, macd_signal, bollinger_window, band_width
    )
    return indicators.technicals_table(
        load_histories(spark, data_dir, store_dir), windows
    )


def risk_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute rolling and full-period volatility and maximum drawdown to date per stock bar."""
    return risk.risk_table(load_histories(spark, data_dir, store_dir))


def summary_table(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Summarise each stock in one row, with a BUY, HOLD or SELL signal."""
    return summary.summary_table(load_histories(spark, data_dir, store_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of each watchlist's members, forward-filling missing closes."""
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    return correlation.build_correlation_table(histories, members)


def anomalies_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the price moves that exceed twice a stock's standard deviation, sorted by date."""
    anomalous_moves = anomalies.anomalies_table(load_histories(spark, data_dir))
    return publish(
        anomalous_moves, f"{resolve_output_dir(spark, output_dir)}/anomalies"
    )
