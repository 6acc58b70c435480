"""Alerts on returns that are anomalous relative to the stock's prior returns only.

Each stock's state holds its last close and the count, mean and sum of squared deviations of its
returns, updated incrementally (Welford, "Note on a Method for Calculating Corrected Sums of
Squares and Products", 1962). Evaluating a new bar therefore needs no historical bars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.finance import price_return
from barwise.functions.folds import Fold, named_struct, evaluate_once
from barwise.functions.labels import anomaly_label
from barwise.operators.panel import union_all
from barwise.operators.tracking import StateTracker
from barwise.schemas import BAR_KEY
from barwise.settings import ANOMALY_THRESHOLD

MIN_RETURNS_FOR_ALERT = 30

# A month of bars can be redelivered without triggering a replay.
_TAIL_BARS = 23
_ALERTS_SCHEMA = "array<struct<date: date, daily_return: double, threshold: double>>"


def build_alert_tracker(
    threshold: float = ANOMALY_THRESHOLD, min_returns: int = MIN_RETURNS_FOR_ALERT
) -> StateTracker:
    """Build a per-stock state tracker that accumulates alerts in ``past.raised`` until cleared.

    An alert is raised when the absolute return exceeds ``threshold`` sample standard deviations
    of the prior returns, provided there are at least ``min_returns`` of them.
    """

    def update_state(state: Column, bar: Column, daily_return: Column) -> Column:
        n = state["n"]
        delta = daily_return - state["mean"]
        limit = threshold * F.sqrt(F.try_divide(state["squares"], n - 1))
        alert = named_struct(
            date=bar["date"], daily_return=daily_return, threshold=limit
        )
        is_anomaly = (n >= min_returns) & (F.abs(daily_return) > limit)
        alerts = F.when(is_anomaly, F.array_append(state["raised"], alert)).otherwise(
            state["raised"]
        )
        updated_state = named_struct(
            close=bar["close"],
            n=n + 1,
            mean=state["mean"] + delta / (n + 1),
            squares=state["squares"] + delta * (delta - delta / (n + 1)),
            raised=alerts,
        )
        return F.when(
            daily_return.isNull(), state.withField("close", bar["close"])
        ).otherwise(updated_state)

    def process_bar(state: Column, bar: Column) -> Column:
        return evaluate_once(
            price_return(bar["close"], state["close"]),
            lambda r: update_state(state, bar, r),
        )

    def build_fold(bars: Column) -> Fold:
        # A zero previous close gives a null return, so starting at zero handles the first bar.
        zero = F.lit(0.0)
        initial_state = named_struct(
            close=zero, n=F.lit(0), mean=zero, squares=zero, raised=_empty_alerts()
        )
        return Fold(bars, initial_state, process_bar)

    return StateTracker("past", build_fold, _TAIL_BARS)


def extract_alerts(states: DataFrame) -> DataFrame:
    """Explode the accumulated alerts into one row per alert."""
    alerts = states.select("ticker", F.inline("past.raised"))
    daily_return = F.col("daily_return")
    label = anomaly_label(daily_return).alias("anomaly_type")
    return alerts.select("date", "ticker", daily_return, "threshold", label)


def clear_alerts(states: DataFrame) -> DataFrame:
    """Clear the accumulated alerts to keep the state size bounded."""
    cleared_state = F.col("past").withField("raised", _empty_alerts())
    return states.select("ticker", cleared_state.alias("past"), "tail")


def filter_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have not been retracted."""
    return alerts.dropna(subset=["anomaly_type"])


def diff_alerts(alerts: DataFrame, previous_alerts: DataFrame) -> DataFrame:
    """Return new or changed alerts, plus a key-only tombstone for each retracted alert."""
    tombstones = (
        filter_active_alerts(previous_alerts)
        .select(BAR_KEY)
        .join(alerts, BAR_KEY, "anti")
    )
    return union_all([alerts.join(previous_alerts, alerts.columns, "anti"), tombstones])


def _empty_alerts() -> Column:
    return F.array().cast(_ALERTS_SCHEMA)
