"""Equal-weighted portfolio metrics for watchlists, and member performance against benchmarks."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.functions import series
from barwise.functions.finance import (
    annualised_deviation,
    annualised_mean,
    drawdown,
    excess_return,
    sharpe_ratio,
)
from barwise.functions.numeric import exceeds_tolerance, fraction_true
from barwise.operators.panel import explode_series
from barwise.operators.returns import to_return_bars, to_return_series
from barwise.operators.skew import salted_join
from barwise.operators.watchlists import (
    BLOCK_KEY,
    MEMBER_KEY,
    deduplicate_members,
    member_blocks,
)

MAX_BROADCAST_BENCHMARKS = 200


def _cumulative_window() -> WindowSpec:
    date_window = Window.partitionBy("watchlist_id").orderBy("date")
    return date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_portfolio_values(histories: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each watchlist's daily mean non-null member return and compounded value (base 1)."""
    # Co-locate each block's series so returns are partially aggregated before any bar is shuffled.
    blocks = member_blocks(members, to_return_series(histories)).repartition(*BLOCK_KEY)
    daily_returns = (
        blocks.select("watchlist_id", explode_series("daily_return"))
        .where(F.col("daily_return").isNotNull())
        .groupBy("watchlist_id", "date")
        .agg(
            F.count("*").alias("n_members"),
            F.avg("daily_return").alias("portfolio_return"),
        )
    )
    return daily_returns.withColumn(
        "value", F.product(1 + F.col("portfolio_return")).over(_cumulative_window())
    )


def _with_benchmark_return(
    days: DataFrame, histories: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Add the ``benchmark_return`` of each row's ``benchmark_ticker`` and date."""
    benchmark_tickers = watchlists.select(
        F.col("benchmark_ticker").alias("ticker")
    ).distinct()
    benchmarks = to_return_bars(
        histories.join(benchmark_tickers, "ticker", "semi")
    ).select(
        F.col("ticker").alias("benchmark_ticker"),
        "date",
        F.col("daily_return").alias("benchmark_return"),
    )
    # Most watchlists use the same index, so the ticker is skewed. Broadcast if there are few
    # benchmarks; otherwise shuffle on ticker and date, which spreads the hot key across dates.
    if benchmark_tickers.count() <= MAX_BROADCAST_BENCHMARKS:
        benchmarks = F.broadcast(benchmarks)
    return days.join(benchmarks, ["benchmark_ticker", "date"], "left")


def portfolio_returns(
    histories: DataFrame, watchlists: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each portfolio's daily and cumulative return, and its excess over the benchmark."""
    daily_values = compute_portfolio_values(histories, members).join(
        watchlists, "watchlist_id"
    )
    return _with_benchmark_return(daily_values, histories, watchlists).select(
        "watchlist_id",
        "date",
        "n_members",
        "portfolio_return",
        (F.col("value") - 1).alias("cumulative_return"),
        "benchmark_return",
        excess_return(F.col("portfolio_return"), F.col("benchmark_return")).alias(
            "alpha"
        ),
    )


def portfolio_risk(histories: DataFrame, members: DataFrame) -> DataFrame:
    """Compute unrounded annual return, volatility, Sharpe ratio and max drawdown per portfolio."""
    peak = F.greatest(F.max("value").over(_cumulative_window()), F.lit(1.0))
    annualised_return = annualised_mean(F.avg("portfolio_return"))
    volatility = annualised_deviation(F.stddev_samp("portfolio_return"))
    daily_values = compute_portfolio_values(histories, members).withColumn("peak", peak)
    return daily_values.groupBy("watchlist_id").agg(
        F.count("*").alias("n_days"),
        annualised_return.alias("annualised_return"),
        volatility.alias("annualised_volatility"),
        sharpe_ratio(annualised_return, volatility).alias("sharpe_ratio"),
        F.min(drawdown(F.col("value"), F.col("peak"))).alias("max_drawdown"),
    )


def value_at_risk(
    histories: DataFrame, members: DataFrame, window: int, confidence: float
) -> DataFrame:
    """Compute historical value at risk (VaR) per portfolio and date with ``window`` prior returns.

    VaR is the smallest loss in the worst ``1 - confidence`` of those returns, and expected
    shortfall is the mean loss in that tail. ``breach_rate`` is the cumulative fraction of dates on
    which the loss exceeded VaR.
    """
    tail_size = math.ceil(round(window * (1 - confidence), 9))
    returns_by_date = F.sort_array(F.collect_list(F.struct("date", "portfolio_return")))
    daily_values = compute_portfolio_values(histories, members)
    portfolio_histories = daily_values.groupBy("watchlist_id").agg(
        returns_by_date.alias("days")
    )

    def with_tail_returns(day: Column, index: Column) -> Column:
        prior_returns = F.sort_array(F.slice("returns", index + 1, window))
        return day.withField("worst", F.slice(prior_returns, 1, tail_size))

    days_with_tails = F.transform(
        F.slice("days", window + 1, F.size("days")), with_tail_returns
    )
    return_histories = portfolio_histories.withColumn(
        "returns", F.col("days.portfolio_return")
    )
    var_threshold = -series.nth_from_end(F.col("worst"))
    is_breach = exceeds_tolerance(-F.col("portfolio_return") - var_threshold, F.lit(1))
    return return_histories.select("watchlist_id", F.inline(days_with_tails)).select(
        "watchlist_id",
        "date",
        "portfolio_return",
        var_threshold.alias("value_at_risk"),
        (-series.total(F.col("worst")) / tail_size).alias("expected_shortfall"),
        is_breach.alias("is_breach"),
        fraction_true(is_breach).over(_cumulative_window()).alias("breach_rate"),
    )


def compute_relative_performance(
    histories: DataFrame, watchlists: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute each member's mean excess return, beat rate and tracking error against its benchmark.

    Metrics are computed once per (ticker, benchmark) pair, however many watchlists share it.
    """
    pair_key = ["ticker", "benchmark_ticker"]
    memberships = deduplicate_members(members).join(watchlists, "watchlist_id")
    pair_series = to_return_series(histories).join(
        memberships.select(pair_key).distinct(), "ticker"
    )
    daily_returns = pair_series.select(*pair_key, explode_series("daily_return"))
    alpha = excess_return(F.col("daily_return"), F.col("benchmark_return"))
    metrics = {
        "n_days": F.count(alpha),
        "annualised_alpha": annualised_mean(F.avg(alpha)),
        "beat_rate": fraction_true(alpha > 0),
        "tracking_error": annualised_deviation(F.stddev_samp(alpha)),
    }
    pair_metrics = (
        _with_benchmark_return(daily_returns, histories, watchlists)
        .groupBy(*pair_key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    member_metrics = salted_join(
        memberships, pair_metrics, pair_key, spread_by="watchlist_id"
    )
    return member_metrics.select(*MEMBER_KEY, "benchmark_ticker", *metrics)
