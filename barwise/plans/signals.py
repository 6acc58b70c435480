"""Technical signals: screens, crossovers, RSI zones and historical scorecard performance."""

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import backtests, indicators, signals
from barwise.plans.loading import load_histories

__all__ = [
    "latest_indicators",
    "exponential_averages",
    "rsi_zones",
    "macd_crossovers",
    "moving_average_crosses",
    "bollinger_breaches",
    "scorecard_history",
    "scorecard_limit_sweep",
    "indicator_backtest",
]


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen stocks by their latest indicators and their distance from a BUY or SELL signal."""
    return indicators.screen_stocks(load_histories(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-, 26-, 50- and 200-bar exponential moving averages of each series' close."""
    return indicators.exponential_averages(load_histories(spark, data_dir))


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stock bar as oversold, neutral or overbought, with its time in that zone."""
    return signals.rsi_zones(load_histories(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stock's bullish and bearish MACD crossovers."""
    return signals.macd_crossovers(load_histories(spark, data_dir))


def moving_average_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the golden and death crosses of the 50-bar and 200-bar moving averages."""
    return signals.moving_average_crosses(load_histories(spark, data_dir))


def bollinger_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closes that broke out of their Bollinger bands."""
    return signals.bollinger_breaches(load_histories(spark, data_dir))


def scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each stock's historical scorecard signals into runs of BUY, HOLD and SELL."""
    return signals.find_scorecard_runs(load_histories(spark, data_dir))


def scorecard_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the scorecard's RSI thresholds, measuring signal frequency and performance."""
    return signals.scorecard_limit_sweep(load_histories(spark, data_dir))


def indicator_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest RSI, MACD and Bollinger signals on each stock against buy-and-hold."""
    return backtests.backtest(load_histories(spark, data_dir))
