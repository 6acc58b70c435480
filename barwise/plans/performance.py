"""Per-stock return and risk metrics, and comparisons across stocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import anomalies, returns, risk, summary
from barwise.plans.loading import load_histories
from barwise.settings import BENCHMARK
from barwise.sources.workspace import materialise

__all__ = [
    "rebased_prices",
    "monthly_returns",
    "trailing_returns",
    "sharpe_ranking",
    "risk_return_scatter",
    "drawdown_episodes",
    "anomaly_markers",
    "anomaly_aftermath",
]


def _materialise_stock_metrics(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialise the selected full-period metrics per stock, because ranking reads them twice."""
    metrics = summary.compute_stock_metrics(load_histories(spark, data_dir))
    return materialise(metrics.select("ticker", *columns))


def rebased_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase every series to start at 100, so they can be compared on one chart."""
    return returns.rebased_prices(load_histories(spark, data_dir))


def monthly_returns(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each stock's return per calendar month alongside the benchmark's."""
    return returns.monthly_returns(load_histories(spark, data_dir), benchmark)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing 1-, 3-, 6- and 12-month and since-inception returns."""
    return returns.trailing_returns(load_histories(spark, data_dir))


def sharpe_ranking(
    spark: SparkSession, data_dir: str, *, top: int | None = None
) -> DataFrame:
    """Rank all stocks by Sharpe ratio, optionally keeping only the ``top`` ranks."""
    ranked = summary.with_sharpe_rank(
        _materialise_stock_metrics(spark, data_dir, "sharpe_ratio")
    )
    if top is None:
        return ranked
    return ranked.where(F.col("sharpe_rank") <= top).orderBy("sharpe_rank", "ticker")


def risk_return_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility and one-year return, and flag the efficient frontier."""
    columns = ("annualised_volatility_pct", "annualised_return_pct", "return_1y_pct")
    return summary.with_efficient_frontier(
        _materialise_stock_metrics(spark, data_dir, *columns)
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drawdown episode with its depth, duration and end date."""
    return risk.drawdown_episodes(load_histories(spark, data_dir))


def anomaly_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every series' closing prices with anomalies labelled, for charting."""
    return anomalies.anomaly_markers(load_histories(spark, data_dir))


def anomaly_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price continuation or reversal 1, 5 and 20 bars after an anomaly."""
    outcomes = anomalies.compute_anomaly_outcomes(load_histories(spark, data_dir))
    return anomalies.summarise_outcomes(materialise(outcomes))
