"""Per-bar exponential moving averages (EMAs), vectorised across series.

Window aggregates cannot express a recurrence, so this module loops over bar positions and updates
all series in a batch at each step. Bars must be sorted by ticker and date.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwise.functions.momentum import ema_alpha
from barwise.settings import IndicatorWindows

_BARS_PER_BATCH = 50_000


class SeriesBatch:
    """Complete series stored contiguously, with a ``close`` and one-based ``position`` per bar."""

    def __init__(self, bars: pa.Table) -> None:
        self.bars = bars
        self.close = bars["close"].to_numpy()
        self.starts = _series_start_indices(bars)
        self.lengths = np.diff(self.starts, append=len(bars))

    def smooth(
        self, inputs: np.ndarray, alphas: np.ndarray, initial: np.ndarray
    ) -> np.ndarray:
        """Compute each series' EMA of ``inputs`` from ``initial``, smoothing by ``alphas``."""
        alphas = np.broadcast_to(alphas, inputs.shape)
        longest_first = np.argsort(-self.lengths)
        starts = self.starts[longest_first]
        ema = initial[longest_first]
        active_counts = len(starts) - np.cumsum(np.bincount(self.lengths))[:-1]
        outputs = np.empty(inputs.shape)
        for position, n_active in enumerate(active_counts):
            indices = starts[:n_active] + position
            ema = ema[:n_active]
            outputs[indices] = ema = ema + alphas[indices] * (inputs[indices] - ema)
        return outputs


def _series_start_indices(bars: pa.Table) -> np.ndarray:
    return np.flatnonzero(bars["position"].to_numpy() == 1)


def rebatch_by_series(
    batches: Iterator[pa.RecordBatch], size: int = _BARS_PER_BATCH
) -> Iterator[SeriesBatch]:
    """Regroup the input into batches of about ``size`` bars without splitting any series."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        bars = pa.Table.from_batches(buffer)
        if len(bars) >= size and (last_series_start := _series_start_indices(bars)[-1]):
            yield SeriesBatch(bars[:last_series_start])
            buffer = bars[last_series_start:].to_batches()
    if buffer:
        yield SeriesBatch(pa.Table.from_batches(buffer))


def exponential_averages(series: SeriesBatch, spans: Sequence[int]) -> list[np.ndarray]:
    """Compute the EMA of the closes for each span, seeded with the first close."""
    closes = np.repeat(series.close[:, None], len(spans), axis=1)
    alphas = np.array([ema_alpha(span) for span in spans])
    return list(series.smooth(closes, alphas, closes[series.starts]).T)


def momentum_states(series: SeriesBatch, windows: IndicatorWindows) -> list[np.ndarray]:
    """Compute ``n_bars``, ``gain``, ``loss``, ``fast``, ``slow`` and ``signal`` at every bar.

    If the bars have a ``momentum`` column, each series resumes from that state.
    """
    close = series.close
    seed = series.close[series.starts]
    zeros = np.zeros(len(seed))
    state = dict(
        n_bars=zeros,
        close=seed,
        gain=zeros,
        loss=zeros,
        fast=seed,
        slow=seed,
        signal=zeros,
    )
    if "momentum" in series.bars.column_names:
        saved_state = series.bars["momentum"].take(series.starts)
        state = {name: pc.struct_field(saved_state, name).to_numpy() for name in state}

    n_bars = (
        np.repeat(state["n_bars"] * 1.0, series.lengths)
        + series.bars["position"].to_numpy()
    )
    delta = np.diff(close, prepend=0)
    delta[series.starts] = seed - state["close"]
    rsi_alpha = 1 / windows.rsi
    gain, loss, fast, slow = series.smooth(
        np.column_stack([np.maximum(delta, 0), np.maximum(-delta, 0), close, close]),
        np.array(
            [
                rsi_alpha,
                rsi_alpha,
                ema_alpha(windows.macd_fast),
                ema_alpha(windows.macd_slow),
            ]
        ),
        np.column_stack([state[name] for name in ("gain", "loss", "fast", "slow")]),
    ).T
    # The signal line is zero during warm-up, then an EMA seeded with the first reported MACD value.
    phases = [n_bars < windows.macd_slow, n_bars == windows.macd_slow]
    alphas = np.select(phases, [0, 1], ema_alpha(windows.macd_signal))
    return [
        n_bars,
        gain,
        loss,
        fast,
        slow,
        series.smooth(fast - slow, alphas, state["signal"]),
    ]
