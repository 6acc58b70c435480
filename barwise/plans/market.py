"""Market-wide statistics, factor models and correlation analysis."""

from pyspark.sql import DataFrame, SparkSession

from barwise.kernels.signatures import Signatures
from barwise.models import factor
from barwise.operators import (
    correlation,
    graph,
    market,
    panel,
    peers,
    returns,
    sketches,
)
from barwise.plans.loading import load_histories, load_members
from barwise.settings import BENCHMARK

__all__ = [
    "market_breadth",
    "top_movers",
    "approx_return_quantiles",
    "rolling_benchmark_beta",
    "market_model_fit",
    "market_factor",
    "most_correlated_peers",
    "approx_correlated_peers",
    "correlation_clusters",
    "correlation_spanning_forest",
]


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancers, decliners, uptrends and large moves."""
    return market.market_breadth(load_histories(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's five biggest gainers and losers."""
    return market.top_movers(load_histories(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns across all stocks, by month."""
    return sketches.estimate_monthly_return_quantiles(load_histories(spark, data_dir))


def rolling_benchmark_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each stock's rolling 60-day beta and correlation to the benchmark."""
    return market.compute_rolling_beta(load_histories(spark, data_dir), benchmark)


def market_model_fit(
    spark: SparkSession, data_dir: str, *, benchmark: str = BENCHMARK
) -> DataFrame:
    """Decompose each stock's returns into benchmark-driven and idiosyncratic components."""
    return market.fit_market_model(load_histories(spark, data_dir), benchmark)


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading common factor of returns and each stock's loading on it."""
    return factor.compute_leading_factor(load_histories(spark, data_dir))


def most_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated peers by exact search over the whole market."""
    return peers.find_exact_peers(load_histories(spark, data_dir))


def approx_correlated_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    at_least: float = 0.7,
    bucket_bits: int | None = None
) -> DataFrame:
    """Find most of each stock's strongly correlated peers without comparing every pair.

    By default, ``bucket_bits`` grows with the number of stocks, so a shrinking fraction of all
    pairs is compared. It affects the cost of the search, not its recall.
    """
    signatures = Signatures(at_least, bucket_bits)
    return peers.find_approximate_peers(
        load_histories(spark, data_dir), signatures=signatures
    )


def correlation_clusters(
    spark: SparkSession, data_dir: str, *, at_least: float = 0.5
) -> DataFrame:
    """Cluster stocks that share a watchlist and are correlated, offering little diversification."""
    stock_returns = returns.to_return_series(
        panel.filter_stocks(load_histories(spark, data_dir))
    )
    edges = correlation.build_watchlist_edges(
        stock_returns, load_members(spark, data_dir), at_least
    )
    return graph.find_connected_groups(stock_returns.select("ticker"), edges)


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of correlations between stocks that share a watchlist."""
    stock_returns = returns.to_return_series(
        panel.filter_stocks(load_histories(spark, data_dir))
    )
    return graph.build_maximum_spanning_forest(
        correlation.build_watchlist_edges(stock_returns, load_members(spark, data_dir))
    )
