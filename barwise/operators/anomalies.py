"""Anomaly detection on daily returns.

A return is anomalous if its absolute value exceeds a multiple of the standard deviation of the
stock's returns. It is measured from zero rather than from the mean, so this is not a z-score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.folds import named_struct
from barwise.functions.labels import anomaly_label
from barwise.functions.numeric import to_percent, fraction_true
from barwise.functions.windows import full_series_window
from barwise.operators.panel import is_stock, filter_stocks
from barwise.operators.ranking import compute_exact_medians
from barwise.operators.returns import forward_return, to_return_bars
from barwise.settings import ANOMALY_THRESHOLD

OUTCOME_HORIZONS = (1, 5, 20)


def flag_anomalies(
    histories: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return bars with ``daily_return`` and, for anomalous stock returns, an ``anomaly_type``.

    The standard deviation is computed over the stock's full history, including later bars.
    """
    daily_return = F.col("daily_return")
    is_anomaly = is_stock() & (
        F.abs(daily_return)
        > threshold * F.stddev_samp(daily_return).over(full_series_window())
    )
    return to_return_bars(histories).withColumn(
        "anomaly_type", F.when(is_anomaly, anomaly_label(daily_return))
    )


def anomaly_markers(
    histories: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every bar's close, with the percentage return and direction for anomalies."""
    return_pct = F.when(
        F.col("anomaly_type").isNotNull(), to_percent(F.col("daily_return"))
    )
    return flag_anomalies(histories, threshold).select(
        "date", "ticker", "close", return_pct.alias("daily_return_pct"), "anomaly_type"
    )


def anomalies_table(
    histories: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return only the anomalous bars, sorted by date and ticker."""
    markers = anomaly_markers(filter_stocks(histories), threshold)
    # A global sort reads its input twice. Shuffle first to avoid recomputing the anomalies.
    anomalies = markers.where(F.col("anomaly_type").isNotNull()).hint(
        "rebalance", "date"
    )
    return anomalies.orderBy("date", "ticker")


def compute_anomaly_outcomes(
    histories: DataFrame, horizons: Sequence[int] = OUTCOME_HORIZONS
) -> DataFrame:
    """Compute each anomaly's ``forward_return`` at every ``horizon`` with enough later bars."""
    outcomes = F.array(
        *(
            named_struct(horizon=F.lit(horizon), forward_return=forward_return(horizon))
            for horizon in horizons
        )
    )
    return (
        flag_anomalies(filter_stocks(histories))
        .withColumn("outcomes", outcomes)
        .where(F.col("anomaly_type").isNotNull())
        .select("anomaly_type", F.inline("outcomes"))
        .where(F.col("forward_return").isNotNull())
    )


def summarise_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and positive fraction per anomaly type and horizon."""
    group_keys = ["anomaly_type", "horizon"]
    outcome = F.col("forward_return")
    totals = outcomes.groupBy(*group_keys).agg(
        F.count("*").alias("n_events"),
        F.avg(outcome).alias("mean_forward_return"),
        fraction_true(outcome > 0).alias("share_positive"),
    )
    return totals.join(
        compute_exact_medians(outcomes, outcome, group_keys), group_keys
    ).select(
        *group_keys,
        "n_events",
        "mean_forward_return",
        F.col("median").alias("median_forward_return"),
        "share_positive",
    )
