"""Watchlist member comparisons and portfolio analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.models import allocation
from barwise.operators import (
    briefings,
    correlation,
    panel,
    portfolios,
    summary,
    watchlists,
)
from barwise.plans.loading import load_histories, load_members
from barwise.session import run_concurrently
from barwise.sources.inputs import read_input
from barwise.sources.tables import publish
from barwise.sources.workspace import resolve_output_dir

__all__ = [
    "watchlist_briefing",
    "metrics_digest",
    "close_matrix",
    "aligned_returns",
    "correlation_without_fill",
    "benchmark_relative_performance",
    "portfolio_returns",
    "portfolio_risk",
    "portfolio_value_at_risk",
    "minimum_variance_weights",
]


def _load_member_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = panel.to_series(load_histories(spark, data_dir))
    return watchlists.member_blocks(load_members(spark, data_dir), closes)


def watchlist_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inputs to each watchlist's commentary: sentiment, warnings and best performer."""
    stock_summary = summary.summary_table(load_histories(spark, data_dir))
    return briefings.build_briefings(stock_summary, load_members(spark, data_dir))


def metrics_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each watchlist's summary as a block of fixed-width text, one line per stock."""
    stock_summary = summary.summary_table(load_histories(spark, data_dir))
    return briefings.build_digests(stock_summary, load_members(spark, data_dir))


def close_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each watchlist's closes as a matrix with one row per date and one entry per member.

    Returns the ``close_matrix`` table. Its entry labels are published to ``close_matrix_labels``.
    """
    output_dir, closes = resolve_output_dir(spark, output_dir), _load_member_closes(
        spark, data_dir
    )
    priced_tickers = (
        read_input(spark, data_dir, "price_bars").select("ticker").distinct()
    )
    priced_members = load_members(spark, data_dir).join(
        priced_tickers, "ticker", "semi"
    )
    matrix, _ = run_concurrently(
        spark,
        lambda: publish(watchlists.close_matrix(closes), f"{output_dir}/close_matrix"),
        lambda: publish(
            watchlists.get_member_labels(priced_members),
            f"{output_dir}/close_matrix_labels",
        ),
    )
    return matrix


def aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each watchlist's members to a common calendar, so their returns cover the same days."""
    return watchlists.aligned_returns(_load_member_closes(spark, data_dir))


def correlation_without_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations per watchlist, using only dates on which all members traded."""
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    cells = correlation.compute_matrix_cells(histories, members, carry=False)
    return cells.where(F.col("ticker_a") < F.col("ticker_b"))


def benchmark_relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's performance relative to its watchlist's benchmark."""
    return portfolios.compute_relative_performance(
        load_histories(spark, data_dir),
        read_input(spark, data_dir, "watchlists"),
        load_members(spark, data_dir),
    )


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily equal-weighted portfolio returns against its benchmark."""
    return portfolios.portfolio_returns(
        load_histories(spark, data_dir),
        read_input(spark, data_dir, "watchlists"),
        load_members(spark, data_dir),
    )


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return and risk of each watchlist as an equal-weighted portfolio."""
    return portfolios.portfolio_risk(
        load_histories(spark, data_dir), load_members(spark, data_dir)
    )


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, *, window: int = 250, confidence: float = 0.95
) -> DataFrame:
    """Estimate each watchlist's daily historical value at risk (VaR), and count the breaches."""
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    return portfolios.value_at_risk(histories, members, window, confidence)


def minimum_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only weights that minimise each watchlist's historical variance."""
    histories = load_histories(spark, data_dir)
    members = load_members(spark, data_dir)
    return allocation.minimum_variance_weights(histories, members)
