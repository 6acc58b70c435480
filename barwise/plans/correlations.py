"""Incremental updates to each watchlist's monthly correlation history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.dates import day_of
from barwise.operators import comoments, panel
from barwise.operators.watchlists import MEMBER_KEY
from barwise.plans.loading import load_members
from barwise.schemas import BAR_KEY
from barwise.sources.closes import MONTH_KEY, MonthlyCloses, with_month
from barwise.sources.inputs import read_input
from barwise.sources.tables import GroupedTable, Table, month_partition_expr
from barwise.sources.workspace import materialise, resolve_output_dir

__all__ = ["correlation_history"]

log = logging.getLogger(__name__)

_GROUP_KEY = ["watchlist_id", "month_start"]
_PROGRESS_SCHEMA = "watchlist_id BIGINT, members DECIMAL(38, 0), months ARRAY<DATE>"


class CorrelationHistory:
    """The ``correlation_history`` table in a folder, and the stored closes used to update it.

    Rows are replaced per watchlist and month; a tombstone row with null tickers clears the group.
    The ``correlation_progress`` checkpoint is written last and records which version of the closes
    has been processed, so the next run recovers from an interrupted one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.closes = MonthlyCloses(spark, f"{folder}/correlation_closes")
        self.table = GroupedTable(
            spark,
            f"{folder}/correlation_history",
            _GROUP_KEY,
            max_folders=3,
            part=month_partition_expr(_GROUP_KEY[1]),
            series="watchlist_id",
            gathers=False,
        )
        self._progress = Table(spark, f"{folder}/correlation_progress")

    def read(self) -> DataFrame:
        """Return the monthly and cumulative correlation per watchlist, month and ticker pair."""
        return self.table.read().dropna(subset=["ticker_a"]).drop(*comoments.MOMENTS)

    def extend(
        self,
        prices: DataFrame,
        members: DataFrame,
        block_size: int = comoments.BLOCK_SIZE,
    ) -> None:
        """Apply new, late or corrected bars and the current watchlist membership.

        Months before a watchlist's earliest changed bar are neither read nor written, unless its
        set of members with bars has changed. Bars that are already stored have no effect.
        """
        histories = panel.to_histories(panel.deduplicate_index_bars(prices))
        self._store_news(
            materialise(panel.to_bars(histories).select(*BAR_KEY, "close"))
        )
        checkpoint = self._progress.current()
        latest_version = self.closes.bars.current().number
        previous_progress = (
            self._progress.read(checkpoint)
            if checkpoint
            else self.spark.createDataFrame([], _PROGRESS_SCHEMA)
        )
        pending_versions = range(
            checkpoint.facts["closes"] + 1 if checkpoint else 1, latest_version + 1
        )
        changes = (
            self.closes.bars.last_changes(self.closes.bars.version(n))
            for n in pending_versions
        )
        changed_bars = panel.union_all([prices.select(BAR_KEY).limit(0), *changes])
        plan = materialise(
            comoments.find_outdated_watchlists(
                members, self.closes.index.read(), changed_bars, previous_progress
            )
        )

        outdated = plan.where(F.col("since").isNotNull() | F.col("members").isNull())
        n_outdated = outdated.count()
        log.info("The correlations of %s watchlists are brought up to date", n_outdated)
        if checkpoint and not n_outdated and not pending_versions:
            return
        tombstones = outdated.select(
            "watchlist_id", F.explode("void").alias("month_start")
        )
        updates = panel.union_all(
            [self._recomputed(outdated, members, block_size), tombstones]
        )
        upserted = self.table.last_changes(self.table.upsert(updates)).dropna(
            subset=["ticker_a"]
        )

        added_months = upserted.groupBy("watchlist_id").agg(
            F.collect_set("month_start").alias("added")
        )
        months = F.concat("months", F.coalesce("added", F.array())).alias("months")
        progress = plan.dropna(subset=["members"]).join(
            added_months, "watchlist_id", "left"
        )
        self._progress.replace(
            progress.select("watchlist_id", "members", months), closes=latest_version
        )

    def _store_news(self, bars: DataFrame) -> None:
        if self.closes.bars.current():
            existing_bars = self.closes.read_months(
                with_month(bars).select(MONTH_KEY).distinct()
            )
            bars = materialise(bars.join(existing_bars, bars.columns, "anti"))
            if bars.isEmpty():
                return
        self.closes.add(bars)

    def _recomputed(
        self, outdated: DataFrame, members: DataFrame, block_size: int
    ) -> DataFrame:
        watchlist_starts = outdated.select("watchlist_id", "since").dropna()
        members = materialise(
            members.select(MEMBER_KEY).distinct().join(watchlist_starts, "watchlist_id")
        )
        ticker_starts = members.select("ticker", "since").distinct()
        ticker_starts = materialise(
            ticker_starts.join(self.closes.index.read(), "ticker")
        )
        bars = self.closes.read_at_least(comoments.get_months_since(ticker_starts))
        series = comoments.get_series_since(ticker_starts, bars)
        monthly_moments = comoments.compute_monthly_comoments(
            members, series, block_size
        )
        if self.table.current() is None:
            return comoments.accumulate_comoments(monthly_moments)
        last_valid_months = outdated.select(
            "watchlist_id", F.array_max("months").alias("month_start")
        ).dropna()
        prior_moments = self.table.read_parts_of(last_valid_months).join(
            last_valid_months, _GROUP_KEY, "semi"
        )
        return comoments.accumulate_comoments(
            monthly_moments, prior_moments.dropna(subset=["ticker_a"])
        )


def correlation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    new_from: date = date(2025, 6, 20),
) -> DataFrame:
    """Incrementally update each watchlist's correlations and return their monthly history.

    If no history exists, it is bootstrapped from the bars before ``new_from``. Bars on or after
    that date are then applied, reading and writing only the affected months. The last month's
    ``correlation`` matches the correlation matrix before rounding.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    prices = read_input(spark, data_dir, "price_bars")
    members = load_members(spark, data_dir)
    is_new = F.col("date") >= day_of(new_from)
    history = CorrelationHistory(spark, output_dir)
    if history.table.current() is None:
        history.extend(prices.where(~is_new), members)
    history.extend(prices.where(is_new), members)
    return history.read()
