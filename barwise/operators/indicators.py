"""Technical indicators: moving averages, Bollinger bands, exponential averages, RSI and MACD."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from barwise.functions import momentum, series
from barwise.functions.labels import (
    SCORECARD_INDICATORS,
    buy_conditions,
    count_met,
    sell_conditions,
)
from barwise.functions.numeric import snap_to_close
from barwise.functions.windows import date_ordered_window, rolling_window
from barwise.kernels import smoothing
from barwise.operators.panel import filter_stocks, to_bars
from barwise.operators.rolling import trailing_sum, with_trailing_sums
from barwise.schemas import BAR_KEY
from barwise.settings import (
    LONG_MA_WINDOW,
    SHORT_MA_WINDOW,
    STANDARD_WINDOWS,
    IndicatorWindows,
)

OVERLAYS = ("bb_upper", "bb_mid", "bb_lower", "ma_50", "ma_200")
TECHNICALS_COLUMNS = (
    "date",
    "ticker",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
    *OVERLAYS,
)
EMA_SPANS = (
    STANDARD_WINDOWS.macd_fast,
    STANDARD_WINDOWS.macd_slow,
    SHORT_MA_WINDOW,
    LONG_MA_WINDOW,
)


def with_moving_averages(bars: DataFrame, **windows: int) -> DataFrame:
    """Add a simple moving average of closes for each named window, NULL until the window is full."""
    means = (
        snap_to_close(
            trailing_sum("close", window_size) / window_size, F.col("close")
        ).alias(name)
        for name, window_size in windows.items()
    )
    return with_trailing_sums(bars, ["close"], windows.values()).select(
        *bars.columns, *means
    )


def with_price_overlays(
    bars: DataFrame, windows: IndicatorWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Add the price chart overlays: ``ma_50``, ``ma_200`` and the Bollinger bands.

    The bands are ``band_width`` population standard deviations above and below the rolling mean.
    Spark prunes the window expressions of overlays that are not selected downstream.
    """
    stddev = F.stddev_pop("close").over(rolling_window(windows.bollinger))
    with_stddev = bars.withColumn("deviation", stddev)
    with_means = with_moving_averages(
        with_stddev,
        bb_mid=windows.bollinger,
        ma_50=SHORT_MA_WINDOW,
        ma_200=LONG_MA_WINDOW,
    )
    middle_band = F.col("bb_mid")
    band_offset = windows.band_width * F.col("deviation")
    bands = {
        "bb_upper": middle_band + band_offset,
        "bb_lower": middle_band - band_offset,
    }
    return with_means.withColumns(bands).drop("deviation")


def _with_recurrences(
    bars: DataFrame,
    kernel: Callable[[smoothing.SeriesBatch], list[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Add the columns that ``kernel`` computes over each full series in date order."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smoothing.rebatch_by_series(batches):
            columns = [*batch.bars.columns, *kernel(batch)]
            yield from pa.table(
                columns, names=[*batch.bars.column_names, *output_cols]
            ).to_batches()

    # The window puts each series in a single partition. Spark skips the shuffle and sort if the
    # bars are already partitioned and ordered that way, but loses track of both after mapInArrow,
    # so other window functions are best applied before this step.
    numbered = bars.withColumn("position", F.row_number().over(date_ordered_window()))
    schema = StructType(
        [*numbered.schema, *(StructField(name, DoubleType()) for name in output_cols)]
    )
    return (
        numbered.sortWithinPartitions(*BAR_KEY)
        .mapInArrow(apply_kernel, schema)
        .drop("position")
    )


def with_momentum(
    bars: DataFrame, windows: IndicatorWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Add ``rsi_<window>``, ``macd``, ``macd_signal`` and ``macd_hist``.

    If the bars have a ``momentum`` column, each series resumes from that saved state.
    """
    fields = ("n_bars", "gain", "loss", "fast", "slow", "signal")
    states = _with_recurrences(
        bars, partial(smoothing.momentum_states, windows=windows), fields
    )
    return states.withColumns(
        momentum.indicators_from_state(F.struct(*fields), windows)
    ).drop(*fields)


def with_technicals(
    bars: DataFrame, *overlays: str, windows: IndicatorWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Add RSI, MACD and the named price overlays."""
    with_overlays = with_price_overlays(bars, windows).select(*bars.columns, *overlays)
    return with_momentum(with_overlays, windows)


def technicals_table(
    histories: DataFrame, windows: IndicatorWindows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute RSI, MACD, Bollinger bands and moving averages per stock bar, NULL during warm-up."""
    bars = to_bars(filter_stocks(histories)).drop("bar_no")
    columns = (
        f"rsi_{windows.rsi}" if name == "rsi_14" else name
        for name in TECHNICALS_COLUMNS
    )
    return with_technicals(bars, *OVERLAYS, windows=windows).select(*columns)


def exponential_averages(
    histories: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Compute ``ema_<span>`` of the close per bar, seeded at bar 1 and NULL before bar ``span``."""
    spans_by_name = {f"ema_{span}": span for span in spans}
    kernel = partial(smoothing.exponential_averages, spans=spans)
    bars = _with_recurrences(to_bars(histories), kernel, list(spans_by_name))
    ema_cols = (
        F.when(F.col("bar_no") >= span, F.col(name)).alias(name)
        for name, span in spans_by_name.items()
    )
    return bars.select("date", "ticker", *ema_cols)


def get_latest_indicators(closes: Column, state: Column) -> dict[str, Column]:
    """Return ``close``, RSI, MACD and ``ma_50`` for the last close, given its momentum ``state``."""
    return {
        "close": series.nth_from_end(closes),
        **momentum.indicators_from_state(state),
        "ma_50": series.trailing_mean(closes, SHORT_MA_WINDOW),
    }


def with_latest_indicators(histories: DataFrame) -> DataFrame:
    """Add the last bar's ``date`` and ``get_latest_indicators`` columns without exploding bars."""
    closes = F.col("bars.close")
    last_date = series.nth_from_end(F.col("bars"))["date"]
    with_state = histories.withColumns(
        {"date": last_date, "state": momentum.build_state_fold(closes).last()}
    )
    return with_state.withColumns(get_latest_indicators(closes, F.col("state"))).drop(
        "state"
    )


def screen_stocks(histories: DataFrame) -> DataFrame:
    """Return each stock's latest indicators and the number of BUY and SELL conditions met."""
    return with_latest_indicators(filter_stocks(histories)).select(
        "ticker",
        "date",
        "close",
        *SCORECARD_INDICATORS,
        count_met(buy_conditions()).alias("buy_conditions"),
        count_met(sell_conditions()).alias("sell_conditions"),
    )
