"""Incremental RSI (Wilder, 1978) and MACD (Appel, 2005), using a small state updated per close.

The state holds ``n_bars``, the last ``close``, the smoothed ``gain`` and ``loss``, the ``fast``
and ``slow`` price EMAs and the ``signal`` line. Each average is seeded with its first input rather
than a simple mean. ``barwise.kernels.smoothing`` produces bit-identical states and is three times
as fast when the state is needed for every bar.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.folds import Fold, named_struct
from barwise.functions.series import first_element
from barwise.settings import STANDARD_WINDOWS, IndicatorWindows


def _update_ema(ema: Column, value: Column, alpha: float) -> Column:
    # This form avoids floating-point drift when the input is constant.
    return ema + alpha * (value - ema)


def ema_alpha(span: int) -> float:
    """Return the smoothing factor for an exponential moving average of the given span."""
    return 2 / (span + 1)


def initial_state(closes: Column) -> Column:
    """Build the indicator state before any of ``closes`` has been processed."""
    first, zero = first_element(closes), F.lit(0.0)
    return named_struct(
        n_bars=F.lit(0),
        close=first,
        gain=zero,
        loss=zero,
        fast=first,
        slow=first,
        signal=zero,
    )


def _update_state(state: Column, close: Column, windows: IndicatorWindows) -> Column:
    n_prev_bars = state["n_bars"]
    prev_close = state["close"]
    zero = F.lit(0.0)
    fast = _update_ema(state["fast"], close, ema_alpha(windows.macd_fast))
    slow = _update_ema(state["slow"], close, ema_alpha(windows.macd_slow))
    signal = _update_ema(state["signal"], fast - slow, ema_alpha(windows.macd_signal))
    signal_seed = F.when(n_prev_bars == windows.macd_slow - 1, fast - slow).otherwise(
        zero
    )
    return named_struct(
        n_bars=n_prev_bars + 1,
        close=close,
        gain=_update_ema(
            state["gain"], F.greatest(close - prev_close, zero), 1 / windows.rsi
        ),
        loss=_update_ema(
            state["loss"], F.greatest(prev_close - close, zero), 1 / windows.rsi
        ),
        fast=fast,
        slow=slow,
        signal=F.when(n_prev_bars >= windows.macd_slow, signal).otherwise(signal_seed),
    )


def build_state_fold(
    closes: Column,
    start_state: Column | None = None,
    windows: IndicatorWindows = STANDARD_WINDOWS,
) -> Fold:
    """Build the indicator state fold over ``closes``, resuming from ``start_state`` if given."""
    start_state = initial_state(closes) if start_state is None else start_state
    return Fold(
        closes, start_state, lambda state, close: _update_state(state, close, windows)
    )


def indicators_from_state(
    state: Column, windows: IndicatorWindows = STANDARD_WINDOWS
) -> dict[str, Column]:
    """Derive indicators from a state, keyed by column name. Each is NULL during its warm-up."""
    n_bars = state["n_bars"]
    rsi = F.when(state["loss"] == 0, 100.0).otherwise(
        100 - 100 / (1 + F.try_divide(state["gain"], state["loss"]))
    )
    macd = F.when(n_bars >= windows.macd_slow, state["fast"] - state["slow"])
    signal = F.when(
        n_bars >= windows.macd_slow + windows.macd_signal - 1, state["signal"]
    )
    return {
        f"rsi_{windows.rsi}": F.when(n_bars >= windows.rsi, rsi),
        "macd": macd,
        "macd_signal": signal,
        "macd_hist": macd - signal,
    }
