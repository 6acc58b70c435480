"""Incremental processing with fixed-size state per stock, for a constant cost per new bar."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.folds import Fold
from barwise.functions.series import last_values, nth_from_end


@dataclass(frozen=True)
class StateTracker:
    """Track a ``fold`` over a stock's bars in the ``state`` column, and its latest bars in ``tail``.

    The tail is used to compute trailing-window metrics and to detect redelivered recent bars.
    """

    state: str
    fold: Callable[[Column], Fold]
    tail_bars: int

    @property
    def columns(self) -> list[str]:
        """The columns that must be persisted to resume processing."""
        return ["ticker", self.state, "tail"]

    def started(self, histories: DataFrame) -> DataFrame:
        """Initialise each stock's state from its full history."""
        bars = F.col("bars")
        return histories.select(self._kept(self.fold(bars), bars))

    def advanced(self, incoming: DataFrame, states: DataFrame) -> DataFrame:
        """Return updated states for the stocks in ``incoming``, including new stocks.

        ``needs_replay`` requests a full-history replay if a bar is older than the last processed
        one and not in the tail. The state cannot tell if such a bar is late or an old duplicate.
        """
        last_processed_date = nth_from_end(F.col("tail"))["date"]
        dates_not_in_tail = F.array_except("bars.date", "tail.date")
        update_cols = {
            "needs_replay": F.exists(
                dates_not_in_tail, lambda day: day < last_processed_date
            ).eqNullSafe(True),
            "newer": F.filter(
                "bars",
                lambda bar: last_processed_date.isNull()
                | (bar["date"] > last_processed_date),
            ),
        }
        joined = incoming.join(
            states.select(self.columns), "ticker", "left"
        ).withColumns(update_cols)
        new_bars_fold = self.fold(F.col("newer"))
        resumed_fold = replace(
            new_bars_fold, start=F.coalesce(self.state, new_bars_fold.start)
        )
        recent_bars = F.concat(F.coalesce("tail", F.array()), "newer")
        return joined.select(*self._kept(resumed_fold, recent_bars), "needs_replay")

    def _kept(self, fold: Fold, bars: Column) -> list[Column]:
        tail = last_values(bars, self.tail_bars)
        return [F.col("ticker"), fold.last().alias(self.state), tail.alias("tail")]
