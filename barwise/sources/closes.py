"""Close prices partitioned by month, for incremental jobs that must not scan full histories.

A return needs the previous close, which after a trading halt may be any number of months back. An
index stores each ticker's last bar of every month, so finding it does not scan earlier partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.dates import month_start
from barwise.operators.sieve import filter_possible_matches
from barwise.schemas import BAR_KEY
from barwise.sources.tables import (
    KeyedTable,
    TableVersion,
    month_partition_expr,
    ticker_bucket_expr,
)

# Aim for about a gigabyte per bucket. The bucket count is fixed when a table is first written.
TICKER_BUCKETS = 16
MONTH_KEY = ["ticker", "month_start"]


class MonthlyCloses:
    """A ``bars`` table (ticker, date, close) with an ``index`` of each ticker's month-end bars.

    Duplicate bars are resolved by the greatest ``newest_by`` values, then by the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        newest_by: Sequence[str] = (),
        n_buckets: int = TICKER_BUCKETS,
    ) -> None:
        self.bars = KeyedTable(
            spark, path, BAR_KEY, newest_by, part=month_partition_expr()
        )
        self.index = KeyedTable(
            spark,
            f"{path}_index",
            ["ticker"],
            max_folders=2,
            part=ticker_bucket_expr(n_buckets),
        )

    def add(self, bars: DataFrame) -> TableVersion:
        """Upsert deduplicated bars and update the index. Safe to retry after a partial failure."""
        fields = ["date", "close", *self.bars.newest_by]
        bars = bars.select("ticker", *fields)
        candidates = bars.withColumn("is_new", F.lit(True))
        if self.index.current():
            existing = of_same_tickers(self.index, bars)
            candidates = candidates.union(
                existing.select("ticker", F.inline("ends"), F.lit(False))
            )
        last_bar = F.max_by(
            F.struct(*fields), F.struct("date", *self.bars.newest_by, "is_new")
        )
        month_ends = (
            with_month(candidates)
            .groupBy(MONTH_KEY)
            .agg(last_bar.alias("end"))
            .groupBy("ticker")
        )
        self.index.upsert(
            month_ends.agg(F.sort_array(F.collect_list("end")).alias("ends"))
        )
        return self.bars.upsert(bars)

    def read_months(self, month_keys: DataFrame) -> DataFrame:
        """Read the bars for the given (``ticker``, ``month_start``) pairs."""
        return (
            self._whole_months(month_keys)
            .join(month_keys, MONTH_KEY, "semi")
            .select(*BAR_KEY, "close")
        )

    def read_at_least(self, month_keys: DataFrame) -> DataFrame:
        """Read the requested bars without shuffling them; may include other tickers in those months."""
        return filter_possible_matches(
            self._whole_months(month_keys), month_keys, MONTH_KEY
        ).select(*BAR_KEY, "close")

    def read_with_previous(self, month_keys: DataFrame) -> DataFrame:
        """Read the requested bars plus the ticker's last bar before each requested month."""
        months_by_ticker = month_keys.groupBy("ticker").agg(
            F.collect_set("month_start").alias("months")
        )

        def precedes_requested_range(month_end: Column, i: Column) -> Column:
            month, next_month = (
                month_start(bar["date"]) for bar in (month_end, F.get("ends", i + 1))
            )
            return F.array_contains("months", next_month) & ~F.array_contains(
                "months", month
            )

        indexed = of_same_tickers(self.index, month_keys).join(
            months_by_ticker, "ticker"
        )
        previous_bars = indexed.select(
            "ticker", F.inline(F.filter("ends", precedes_requested_range))
        )
        return self.read_months(month_keys).union(
            previous_bars.select(*BAR_KEY, "close")
        )

    def months_affected_by(self, bars: DataFrame) -> DataFrame:
        """Return the months whose returns may change: those of each stored bar and the next bar."""
        latest_dates = (
            with_month(bars).groupBy(MONTH_KEY).agg(F.max("date").alias("latest"))
        )
        indexed = latest_dates.join(of_same_tickers(self.index, bars), "ticker")
        next_month_end = F.get(
            F.filter("ends.date", lambda day: day > F.col("latest")), 0
        )
        months = F.explode(
            F.array_compact(F.array("month_start", month_start(next_month_end)))
        )
        return indexed.select("ticker", months.alias("month_start")).distinct()

    def _whole_months(self, month_keys: DataFrame) -> DataFrame:
        dates = month_keys.select(F.col("month_start").alias("date"))
        return with_month(self.bars.read_parts_of(dates))


def with_month(bars: DataFrame) -> DataFrame:
    """Add a ``month_start`` column derived from each bar's date."""
    return bars.withColumn("month_start", month_start(F.col("date")))


def of_same_tickers(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Read the rows of a ticker-bucketed table for the tickers in ``df``."""
    tickers = df.select("ticker").distinct()
    return table.read_parts_of(tickers).join(tickers, "ticker", "semi")
