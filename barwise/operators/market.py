"""Daily market-wide statistics and per-stock exposure to the benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.finance import annualised_deviation
from barwise.functions.numeric import exceeds_tolerance, to_percent
from barwise.operators.anomalies import flag_anomalies
from barwise.operators.indicators import with_moving_averages
from barwise.operators.panel import filter_stocks
from barwise.operators.ranking import top_per_group
from barwise.operators.returns import to_return_bars, compute_stock_returns
from barwise.operators.rolling import (
    sum_cross_deviations,
    sum_squared_deviations,
    with_trailing_sums,
)
from barwise.settings import BENCHMARK, SHORT_MA_WINDOW

BETA_WINDOW = 60
MIN_DAYS_FOR_FIT = 30


def market_breadth(histories: DataFrame) -> DataFrame:
    """Count advancers, decliners, closes above the moving average and anomalous moves per date."""
    daily_return = F.col("daily_return")
    close = F.col("close")
    is_anomaly = F.col("anomaly_type").isNotNull()
    bars = with_moving_averages(
        flag_anomalies(filter_stocks(histories)), ma_50=SHORT_MA_WINDOW
    )
    return bars.groupBy("date").agg(
        F.count("*").alias("n_stocks"),
        F.count_if(daily_return > 0).alias("n_up"),
        F.count_if(daily_return < 0).alias("n_down"),
        F.avg(daily_return).alias("mean_return"),
        F.count_if(exceeds_tolerance(close - F.col("ma_50"), close)).alias(
            "n_above_ma_50"
        ),
        F.count_if(is_anomaly & (daily_return > 0)).alias("n_large_gains"),
        F.count_if(is_anomaly & (daily_return < 0)).alias("n_large_drops"),
    )


def top_movers(histories: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` gainers and losers per date, breaking ties by ascending ticker."""
    daily_return = F.col("daily_return")
    side = F.when(daily_return > 0, "gainer").otherwise("loser")
    movers = (
        to_return_bars(filter_stocks(histories))
        .where(daily_return != 0)
        .withColumn("side", side)
    )
    top = top_per_group(
        movers, ["date", "side"], [F.abs(daily_return).desc(), "ticker"], n
    )
    return top.select(
        "date",
        "side",
        "place",
        "ticker",
        "close",
        to_percent(daily_return).alias("daily_return_pct"),
    )


def compute_rolling_beta(
    histories: DataFrame, benchmark: str = BENCHMARK, window: int = BETA_WINDOW
) -> DataFrame:
    """Compute beta and correlation over the last ``window`` paired stock and benchmark returns."""
    x = F.col("benchmark_return")
    y = F.col("daily_return")
    terms = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    pairs = compute_stock_returns(histories, benchmark).where(
        x.isNotNull() & y.isNotNull()
    )
    rolling_sums = with_trailing_sums(pairs.withColumns(terms), list(terms), [window])
    sxy = sum_cross_deviations("x", "y", "xy", window)
    sxx = sum_squared_deviations("x", "xx", window)
    syy = sum_squared_deviations("y", "yy", window)
    return rolling_sums.where(sxy.isNotNull()).select(
        "date",
        "ticker",
        F.try_divide(sxy, sxx).alias("beta"),
        F.try_divide(sxy, F.sqrt(sxx * syy)).alias("correlation"),
    )


def fit_market_model(
    histories: DataFrame, benchmark: str = BENCHMARK, min_days: int = MIN_DAYS_FOR_FIT
) -> DataFrame:
    """Regress each stock's returns on the benchmark's (OLS) and report the goodness of fit.

    Returns one row per stock. The estimates are NULL if there are fewer than ``min_days``
    observations or the benchmark returns have zero variance.
    """
    stock_return = F.col("daily_return")
    benchmark_return = F.col("benchmark_return")
    n_days = F.col("n_days")
    pairs = compute_stock_returns(histories, benchmark)
    regression_stats = pairs.groupBy("ticker").agg(
        F.regr_count(stock_return, benchmark_return).alias("n_days"),
        F.regr_avgx(stock_return, benchmark_return).alias("market_mean"),
        F.regr_avgy(stock_return, benchmark_return).alias("own_mean"),
        F.regr_sxx(stock_return, benchmark_return).alias("market_squares"),
        F.regr_syy(stock_return, benchmark_return).alias("own_squares"),
        F.regr_sxy(stock_return, benchmark_return).alias("products"),
    )
    beta = F.when(n_days >= min_days, F.try_divide("products", "market_squares"))
    explained_ss = beta * F.col("products")
    residual_ss = F.abs(F.col("own_squares") - explained_ss)
    residual_stddev = F.sqrt(F.try_divide(residual_ss, n_days - 2))
    return regression_stats.select(
        "ticker",
        n_days,
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("market_mean")).alias("intercept"),
        F.try_divide(explained_ss, "own_squares").alias("r_squared"),
        annualised_deviation(residual_stddev).alias("residual_volatility"),
    )
