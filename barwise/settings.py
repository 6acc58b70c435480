"""Market conventions and default metric parameters."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

# Tickers with this prefix are indexes; all others are stocks.
INDEX_PREFIX = "^"
BENCHMARK = "^IDX"
EXCHANGE_SUFFIX = ".NS"
EXCHANGE_UTC_OFFSET = timedelta(hours=5, minutes=30)

# Jobs never read the system clock, so runs are reproducible. This UTC timestamp is used as the
# current time when a job is not given one.
DEFAULT_AS_OF = datetime(2025, 7, 3, 12)
# The ``price_bars`` table is adjusted for splits and dividends up to and including this date.
PRICES_ADJUSTED_AS_OF = date(2025, 6, 20)
LOOKBACK_DAYS = 730
MAX_STORE_AGE = timedelta(hours=20)
# A bar fetched more than this long after its bar time is considered late.
MAX_BAR_DELAY = timedelta(hours=120)

BARS_PER_YEAR = 252
RISK_FREE_RATE = 0.06


@dataclass(frozen=True)
class IndicatorWindows:
    """Indicator window lengths in bars, and the Bollinger band width in standard deviations."""

    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    bollinger: int = 20
    band_width: float = 2


STANDARD_WINDOWS = IndicatorWindows()

# Moving average and volatility window lengths, in bars.
SHORT_MA_WINDOW = 50
LONG_MA_WINDOW = 200
VOLATILITY_WINDOW = 30

# In standard deviations.
ANOMALY_THRESHOLD = 2

# RSI levels: the scorecard's thresholds, then the reference lines drawn on charts.
BUY_BELOW_RSI = 40
SELL_ABOVE_RSI = 65
OVERSOLD_RSI = 30
OVERBOUGHT_RSI = 70

# Minimum number of overlapping returns required to estimate a relationship between series.
MIN_SHARED_RETURNS = 60
