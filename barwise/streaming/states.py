"""Per-stock state store, with the close history needed to rebuild a stock's state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.panel import to_histories
from barwise.operators.tracking import StateTracker
from barwise.schemas import BAR_KEY
from barwise.sources.closes import of_same_tickers
from barwise.sources.tables import KeyedTable, ticker_bucket_expr


class StockStateStore:
    """Stores tracker state in ``table`` and close history in ``closes``, both bucketed by ticker.

    In-order bars only append to ``closes``. A bucket is read when one of its stocks has a late bar.
    """

    def __init__(
        self,
        spark: SparkSession,
        tracker: StateTracker,
        path: str,
        closes_path: str,
        n_buckets: int,
    ) -> None:
        partition_expr = ticker_bucket_expr(n_buckets)
        self.tracker = tracker
        self.table = KeyedTable(
            spark, path, ["ticker"], max_folders=2, part=partition_expr
        )
        self.closes = KeyedTable(spark, closes_path, BAR_KEY, part=partition_expr)

    def after(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch's closes and return its stocks' new states with an ``is_replayed`` flag.

        The caller writes the states to the table last, so an interrupted batch is safe to retry.
        """
        new_closes = self.closes.last_changes(self.closes.upsert(batch.distinct()))
        if self.table.current() is None:
            return self._started(new_closes)
        previous_states = of_same_tickers(self.table, new_closes)
        updated_states = self.tracker.advanced(
            to_histories(new_closes), previous_states
        )
        replayed_states = self._started(
            of_same_tickers(self.closes, updated_states.where("needs_replay"))
        )
        return replayed_states.union(updated_states.where(~F.col("needs_replay")))

    def _started(self, bars: DataFrame) -> DataFrame:
        return self.tracker.started(to_histories(bars)).withColumn(
            "is_replayed", F.lit(True)
        )
