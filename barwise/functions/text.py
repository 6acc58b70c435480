"""Fixed-width text formatting for summary rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.numeric import round_half_even
from barwise.settings import EXCHANGE_SUFFIX, INDEX_PREFIX

# Format string for one stock's line in a digest.
_METRICS_LINE_FORMAT = (
    "%s | Price: ₹%s | 1Y Return: %s%% | RSI: %s | MACD: %s | Sharpe: %s"
    " | Volatility: %s%% | Signal: %s"
)


def _padded_width(width: int, text: Column) -> Column:
    # Spark's padding truncates longer strings, and ``%12s`` counts UTF-16 units, not characters.
    return F.greatest(F.lit(width), F.length(text))


def _pad_text(text: Column, width: int) -> Column:
    return F.rpad(text, _padded_width(width, text), F.lit(" "))


def _format_number(col_name: str, width: int, decimals: int) -> Column:
    value = F.col(col_name)
    formatted = F.format_string(f"%.{decimals}f", round_half_even(value, decimals))
    text = F.when(value.isNull(), "nan").otherwise(formatted)
    return F.lpad(text, _padded_width(width, text), F.lit(" "))


def display_ticker(ticker: Column) -> Column:
    """Remove all occurrences of the exchange suffix and index prefix from a ticker."""
    return F.replace(F.replace(ticker, F.lit(EXCHANGE_SUFFIX)), F.lit(INDEX_PREFIX))


def format_metrics_line() -> Column:
    """Format a summary row as one line, with fields padded to align across stocks."""
    return F.format_string(
        _METRICS_LINE_FORMAT,
        _pad_text(display_ticker(F.col("ticker")), 12),
        _format_number("current_price", 8, 1),
        _format_number("return_1y_pct", 6, 1),
        _format_number("current_rsi", 5, 1),
        _pad_text(F.col("macd_signal"), 8),
        _format_number("sharpe_ratio", 5, 2),
        _format_number("annualised_volatility_pct", 5, 1),
        F.col("signal_scorecard"),
    )
