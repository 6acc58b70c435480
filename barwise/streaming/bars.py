"""Streaming jobs that compute indicators, risk, alerts and monthly bars from daily bars.

Indicators, risk and alerts use fixed-size state per stock, which in-order bars update
incrementally regardless of history length. Closes are also stored in ``n_buckets`` ticker buckets,
and are read only to replay a stock that receives an out-of-order bar. A late bar therefore updates
all subsequent results, exactly matching a batch run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions import momentum
from barwise.functions.labels import SCORECARD_INDICATORS, scorecard_signal
from barwise.functions.series import nth_from_end
from barwise.operators import alerts, indicators, panel, risk
from barwise.operators.tracking import StateTracker
from barwise.schemas import BAR_KEY
from barwise.settings import SHORT_MA_WINDOW
from barwise.sources.closes import TICKER_BUCKETS, of_same_tickers
from barwise.sources.inputs import stream_input
from barwise.sources.tables import KeyedTable, ticker_bucket_expr
from barwise.sources.workspace import resolve_output_dir
from barwise.streaming.sinks import upsert_stream
from barwise.streaming.states import StockStateStore

__all__ = [
    "stream_indicators",
    "stream_running_risk",
    "stream_anomaly_alerts",
    "stream_monthly_bars",
]

_MOMENTUM_TRACKER = StateTracker(
    "momentum", lambda bars: momentum.build_state_fold(bars["close"]), SHORT_MA_WINDOW
)


def _stream_stock_closes(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    prices = stream_input(spark, data_dir, "price_bars", files_per_batch)
    return panel.filter_stocks(prices).select(*BAR_KEY, "close")


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n_buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Incrementally update each stock's latest RSI, MACD and scorecard.

    Each row in ``live_indicators`` also stores the stock's running averages and last 50 closes.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    state_store = StockStateStore(
        spark,
        _MOMENTUM_TRACKER,
        f"{base_dir}/live_indicators",
        f"{base_dir}/indicator_closes",
        n_buckets,
    )

    def compute_updates(batch: DataFrame) -> DataFrame:
        indicator_columns = indicators.get_latest_indicators(
            F.col("tail.close"), F.col("momentum")
        )
        return (
            state_store.after(batch)
            .withColumns(indicator_columns)
            .select(
                "ticker",
                nth_from_end(F.col("tail.date")).alias("date"),
                F.col("momentum.n_bars").cast("bigint").alias("n_bars"),
                *SCORECARD_INDICATORS,
                scorecard_signal().alias("signal_scorecard"),
                "momentum",
                "tail",
            )
        )

    closes = _stream_stock_closes(spark, data_dir, files_per_batch)
    return upsert_stream(state_store.table, closes, compute_updates, poll_seconds).drop(
        "momentum", "tail"
    )


def stream_running_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n_buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Incrementally update each stock's peak, drawdowns and rolling volatility.

    Each row in ``live_risk`` also stores the closes needed for the stock's last 30 returns.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    state_store = StockStateStore(
        spark,
        risk.RISK_TRACKER,
        f"{base_dir}/live_risk",
        f"{base_dir}/risk_closes",
        n_buckets,
    )

    def compute_updates(batch: DataFrame) -> DataFrame:
        return risk.get_latest_risk(state_store.after(batch))

    closes = _stream_stock_closes(spark, data_dir, files_per_batch)
    return upsert_stream(state_store.table, closes, compute_updates, poll_seconds).drop(
        "falls", "tail"
    )


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n_buckets: int = TICKER_BUCKETS,
) -> DataFrame:
    """Maintain alerts for anomalous price moves, based only on each stock's prior history.

    Each batch writes only new or revised alerts to ``live_alerts``, so its changes can feed
    notifications. An alert invalidated by a late bar becomes a row with a null ``anomaly_type``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    state_store = StockStateStore(
        spark,
        alerts.build_alert_tracker(),
        f"{base_dir}/alert_states",
        f"{base_dir}/alert_closes",
        n_buckets,
    )
    alerts_table = KeyedTable(
        spark, f"{base_dir}/live_alerts", BAR_KEY, part=ticker_bucket_expr(n_buckets)
    )

    def publish_alerts(batch: DataFrame) -> DataFrame:
        updated_states = state_store.after(batch)
        updates = alerts.extract_alerts(updated_states)
        if alerts_table.current():
            updates = alerts.diff_alerts(
                updates,
                of_same_tickers(alerts_table, updated_states.where("is_replayed")),
            )
        alerts_table.upsert(updates)
        return alerts.clear_alerts(updated_states)

    closes = _stream_stock_closes(spark, data_dir, files_per_batch)
    upsert_stream(state_store.table, closes, publish_alerts, poll_seconds)
    return alerts.filter_active_alerts(alerts_table.read())


def stream_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update each ticker's monthly bars, including the current partial month."""
    path = f"{resolve_output_dir(spark, output_dir)}/monthly_bars"
    monthly_bars = panel.monthly_bars(
        stream_input(spark, data_dir, "price_bars", files_per_batch)
    )
    table = KeyedTable(spark, path, key=["ticker", "month_start"])
    return upsert_stream(table, monthly_bars, lambda batch: batch, poll_seconds)
