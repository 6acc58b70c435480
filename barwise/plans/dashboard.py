"""Dashboard pages and commentary, served from a published report.

``report_dir`` is the ``output_dir`` of an earlier ``build_report`` or ``daily_refresh`` run. If it
is omitted, the job first publishes its own report containing only the tables it reads.
"""

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.models.commentary import (
    ChatCompletionsClient,
    ChatClient,
    generate_commentaries,
)
from barwise.operators import (
    briefings,
    correlation,
    dashboard,
    panel,
    returns,
    versions,
)
from barwise.plans.loading import load_histories, load_members, load_prices
from barwise.plans.report import TABLES, open_report, report_tables
from barwise.session import cached, run_concurrently
from barwise.settings import BENCHMARK, DEFAULT_AS_OF
from barwise.sources.inputs import read_input
from barwise.sources.report import MAX_RETAINED_EDITIONS, Report
from barwise.sources.tables import CsvTable, JsonTable, Table, publish
from barwise.sources.workspace import materialise, resolve_output_dir

__all__ = [
    "dashboard_overview",
    "dashboard_technical_charts",
    "correlation_heatmap",
    "stock_fact_sheets",
    "date_slice_returns",
    "point_in_time_quotes",
    "export_report",
    "commentary_requests",
    "market_commentary",
]

log = logging.getLogger(__name__)

# Row limit of a spreadsheet worksheet, excluding the header.
MAX_SHEET_ROWS = 2**20 - 1

# On long decimals, the default gzip level takes twice as long and saves only a few percent.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_NO_REPORT_MESSAGE = (
    "The dashboard has no data: there is no report at %s. Run daily_refresh first."
)
_CARDS_SCHEMA = """watchlist_id BIGINT, card_no INT, ticker STRING, current_price DOUBLE,
    return_1y_pct DOUBLE, signal_scorecard STRING, last_rebased DOUBLE"""
_CHARTS_SCHEMA = """request_id BIGINT, ticker STRING, date DATE, bb_upper DOUBLE, bb_lower DOUBLE,
    ma_50 DOUBLE, ma_200 DOUBLE"""
_FACT_SHEETS_SQL = """
    WITH spans AS (
        SELECT ticker, max(date) AS last_date, count(*) AS n_bars, avg(alpha) AS mean_alpha
        FROM {returns} GROUP BY ticker
    ), trends AS (
        SELECT ticker, max_by(ma_50, date) AS ma_50, max_by(ma_200, date) AS ma_200
        FROM {technicals} GROUP BY ticker
    ), swings AS (
        SELECT ticker, max_by(rolling_volatility_30d, date) AS rolling_volatility_30d
        FROM {risk} GROUP BY ticker
    ), moves AS (
        SELECT ticker, count(*) AS n_anomalies, max(date) AS last_anomaly
        FROM {anomalies} GROUP BY ticker
    )
    SELECT ticker, last_date, n_bars, current_price, sharpe_ratio, signal_scorecard, mean_alpha,
           ma_50, ma_200, rolling_volatility_30d, coalesce(n_anomalies, 0) AS n_anomalies,
           last_anomaly
    FROM {summary} JOIN spans USING (ticker) JOIN trends USING (ticker) JOIN swings USING (ticker)
    LEFT JOIN moves USING (ticker)"""


def _open_report(
    spark: SparkSession, data_dir: str, report_dir: str | None, *tables: str
) -> Report:
    report = open_report(spark, resolve_output_dir(spark, report_dir))
    if report_dir is None:
        prices = load_prices(spark, data_dir)
        members = load_members(spark, data_dir)
        with report_tables(prices, members, tables) as builders:
            report.publish(builders, made_from={"run": uuid.uuid4().hex})
    return report


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the overview page: KPI cards per watchlist, and all prices rebased to 100.

    Returns the ``cards`` table and writes the chart data to ``rebased_prices``. If the report is
    missing, returns an empty DataFrame.
    """
    report = _open_report(spark, data_dir, report_dir, "prices", "summary")
    tables = report.read_all(["prices", "summary"])
    if tables is None:
        log.warning(_NO_REPORT_MESSAGE, report.path)
        return spark.createDataFrame([], _CARDS_SCHEMA)
    output_dir = resolve_output_dir(spark, output_dir)
    with cached(panel.to_histories(tables["prices"])) as histories:
        cards = dashboard.build_kpi_cards(
            tables["summary"], histories, load_members(spark, data_dir)
        )
        cards, _ = run_concurrently(
            spark,
            lambda: publish(cards, f"{output_dir}/cards"),
            lambda: publish(
                returns.rebased_prices(histories), f"{output_dir}/rebased_prices"
            ),
        )
    return cards


def dashboard_technical_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return Bollinger Bands and moving averages for each chart request's ticker and date range.

    Writes the selectable tickers to the ``ticker_picker`` table. If the report is missing, returns
    an empty DataFrame.
    """
    report = _open_report(spark, data_dir, report_dir, "technicals")
    if report.current() is None:
        log.warning(_NO_REPORT_MESSAGE, report.path)
        return spark.createDataFrame([], _CHARTS_SCHEMA)
    technicals = report.read("technicals")
    tickers = technicals.select("ticker").distinct()
    publish(tickers, f"{resolve_output_dir(spark, output_dir)}/ticker_picker")
    return dashboard.build_technical_charts(
        read_input(spark, data_dir, "chart_requests"), technicals
    )


def correlation_heatmap(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Convert each watchlist's published correlation matrix to labelled heatmap cells."""
    report = _open_report(spark, data_dir, report_dir, "correlation")
    return correlation.to_heatmap_cells(report.read("correlation"))


def stock_fact_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    edition: int | None = None,
) -> DataFrame:
    """Return each stock's scorecard, trend, risk and anomalies from one report edition.

    Defaults to the current edition. The five tables are read from a consistent snapshot, even if
    another edition is published concurrently.
    """
    table_names = ("returns", "technicals", "risk", "summary", "anomalies")
    report = _open_report(spark, data_dir, report_dir, *table_names)
    return report.sql(_FACT_SHEETS_SQL, report.required(edition))


def date_slice_returns(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Summarise each requested stock's return and alpha over the slicer's date range."""
    requests = read_input(spark, data_dir, "chart_requests")
    return dashboard.summarise_slices(
        requests, load_histories(spark, data_dir), benchmark
    )


def point_in_time_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price known at the time of each request, and whether it was later revised."""
    requests, feed = (
        read_input(spark, data_dir, name) for name in ("chart_requests", "vendor_bars")
    )
    return versions.get_point_in_time_quotes(requests, feed)


def export_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    output_dir: str | None = None,
    keep_editions: int = MAX_RETAINED_EDITIONS,
    max_plain_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Export the report to CSV for spreadsheets and BI tools, and return row counts per table.

    Each table has the stable path ``csv_report/<name>``, and all are updated together. CSV has no
    array type, so correlations are flattened to one row per cell. An edition that was already
    exported is skipped. Tables with more than ``max_plain_rows`` rows in the report (by default,
    the spreadsheet row limit) are written as ``.csv.gz``, because uncompressed CSV is several times
    larger than the source report.
    """
    report = _open_report(spark, data_dir, report_dir, *TABLES)
    edition = report.required()

    def read_flattened(name: str) -> DataFrame:
        df = report.read(name, edition)
        return correlation.to_heatmap_cells(df) if name == "correlation" else df

    table_metadata = edition.facts["tables"]
    write_options = {
        name: _GZIP_OPTIONS
        for name in TABLES
        if table_metadata[name]["n_rows"] > max_plain_rows
    }
    csv_report = Report(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/csv_report",
        CsvTable,
        write_options,
    )
    builders = {name: partial(read_flattened, name) for name in TABLES}
    lineage = [report.path, *edition.folders]
    return csv_report.manifest(
        csv_report.publish(builders, made_from=lineage, keep_editions=keep_editions)
    )


def commentary_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build one LLM request per watchlist from the published summary.

    Writes the requests to ``commentary_requests`` as JSON Lines. Fails if the report is missing.
    """
    summary = _open_report(spark, data_dir, report_dir, "summary").read("summary")
    members = load_members(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    return _publish_requests(summary, members, as_of, output_dir)


def _publish_requests(
    summary: DataFrame, members: DataFrame, as_of: datetime, output_dir: str
) -> DataFrame:
    requests = briefings.commentary_requests(summary, members, as_of)
    table = JsonTable(summary.sparkSession, f"{output_dir}/commentary_requests")
    return briefings.from_documents(
        table.read(table.replace(briefings.to_documents(requests)))
    )


def market_commentary(
    spark: SparkSession,
    data_dir: str,
    *,
    report_dir: str | None = None,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    model_url: str | None = None,
    model_name: str = "default",
    writer: ChatClient | None = None,
) -> DataFrame:
    """Generate each watchlist's daily commentary with an LLM, and report failed calls.

    Uses the ``writer`` client if given, otherwise the chat completions endpoint at ``model_url``.
    If neither is set, every row has status ``no_model``. ``fallback_text`` always holds a plain
    factual summary. Returns the ``commentary`` table. A rerun calls the model only for requests
    that have changed or have no response yet.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    summary = _open_report(spark, data_dir, report_dir, "summary").read("summary")
    members = load_members(spark, data_dir)
    writer = writer or (
        ChatCompletionsClient(model_url, model_name) if model_url else None
    )
    table = Table(spark, f"{output_dir}/commentary")
    previous_responses = table.read().drop("fallback_text") if table.current() else None
    requests = _publish_requests(summary, members, as_of, output_dir)
    fallback_col = briefings.fallback_text().alias("fallback_text")
    fallbacks = briefings.build_briefings(summary, members).select(
        "watchlist_id", fallback_col
    )
    responses = materialise(generate_commentaries(requests, writer, previous_responses))
    commentary = table.read(table.replace(responses.join(fallbacks, "watchlist_id")))
    if n_failed := commentary.where(F.col("status") != "ok").count():
        log.warning(
            "%s commentaries could not be written; see their error column", n_failed
        )
    return commentary.drop("request_hash")
