"""Filter, reshape and aggregate price data."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import day_of, in_lookback, month_start
from barwise.schemas import BAR_COLUMNS, BAR_KEY
from barwise.settings import INDEX_PREFIX, LOOKBACK_DAYS
from barwise.sources.inputs import estimate_num_tasks

# Bar fields other than the key and the close.
DETAIL_FIELDS = ("open", "high", "low", "volume")


def is_stock() -> Column:
    """Return a predicate that is true for stock tickers and false for indexes."""
    return ~F.col("ticker").startswith(INDEX_PREFIX)


def filter_stocks(df: DataFrame) -> DataFrame:
    """Filter to stock rows, excluding indexes."""
    return df.where(is_stock())


def filter_tickers(df: DataFrame, *tickers: str) -> DataFrame:
    """Filter to ``tickers``. The predicate is pushed down to the scan, even through histories."""
    return df.where(F.col("ticker").isin(*tickers))


def filter_to_lookback(
    df: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to rows dated within the ``days`` before ``as_of``."""
    return df.where(in_lookback(F.col("date"), day_of(as_of), days))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_bars(prices: DataFrame) -> DataFrame:
    """Deduplicate bars on ``BAR_KEY``, keeping all columns."""
    return prices.dropDuplicates(BAR_KEY)


def deduplicate_index_bars(prices: DataFrame) -> DataFrame:
    """Deduplicate index bars only, so that collecting an index's history takes one small task.

    Every download includes the benchmark, so it is duplicated in every input file. Deduplicating
    by ticker and date avoids skew by spreading the copies over as many tasks as there are dates.
    """
    return filter_stocks(prices).unionByName(
        deduplicate_bars(prices.where(~is_stock()))
    )


def to_histories(prices: DataFrame, *fields: str) -> DataFrame:
    """Collect each ticker's dates, closes and extra ``fields`` into one row. Supports streaming.

    Duplicates are removed map-side, so a skewed ticker's bars are shuffled at most once per task,
    and a history holds one entry per date regardless of table size. The result is partitioned by
    ticker, so per-ticker operations need no further shuffle.
    """
    bar = F.struct("date", "close", *fields)
    return prices.groupBy("ticker").agg(F.sort_array(F.collect_set(bar)).alias("bars"))


def to_partitioned_histories(prices: DataFrame, *fields: str) -> DataFrame:
    """Apply ``to_histories`` to stored prices, bounding the number of bars per partition.

    A window sorts all exploded bars in a partition, but Spark sizes partitions by the much smaller
    array form. The histories are therefore repartitioned if one task per core is too few.
    """
    histories = to_histories(prices, *fields)
    n_tasks = estimate_num_tasks(prices)
    n_cores = prices.sparkSession.sparkContext.defaultParallelism
    return histories.repartition(n_tasks, "ticker") if n_tasks > n_cores else histories


def to_bars(histories: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode histories into one row per bar, with a 1-based ``bar_no`` and any ``keep_cols``."""
    exploded = histories.select(
        *keep_cols, "ticker", F.posexplode("bars").alias("offset", "bar")
    )
    return exploded.select(
        *keep_cols, "ticker", (F.col("offset") + 1).alias("bar_no"), "bar.*"
    )


def unnest_detail_fields(histories: DataFrame) -> DataFrame:
    """Move ``DETAIL_FIELDS`` from ``bars`` to top-level columns so cache reads can prune them."""
    field_cols = {
        name: F.col("bars")[name].alias(name)
        for name in ("date", "close", *DETAIL_FIELDS)
    }
    closes = F.arrays_zip(field_cols.pop("date"), field_cols.pop("close"))
    return histories.select("ticker", closes.alias("bars"), *field_cols.values())


def nest_detail_fields(histories: DataFrame) -> DataFrame:
    """Zip ``DETAIL_FIELDS`` back into ``bars``; the inverse of ``unnest_detail_fields``."""
    closes = (F.col("bars")[name].alias(name) for name in ("date", "close"))
    return histories.select(
        "ticker", F.arrays_zip(*closes, *DETAIL_FIELDS).alias("bars")
    )


def trim_to_lookback(histories: DataFrame, as_of: date) -> DataFrame:
    """Trim histories to the bars that ``filter_to_lookback`` would keep, without a shuffle.

    Unnested detail columns are trimmed to match. Tickers with no bars in the period are dropped.
    """

    def is_bar_in_lookback(bar: Column) -> Column:
        return in_lookback(bar["date"], day_of(as_of))

    trimmed_cols = {
        name: F.filter(
            name, lambda _, index: is_bar_in_lookback(histories["bars"][index])
        )
        for name in ("bars", *DETAIL_FIELDS)
        if name in histories.columns
    }
    return histories.where(F.exists("bars", is_bar_in_lookback)).withColumns(
        trimmed_cols
    )


def to_series(histories: DataFrame, values: Column | None = None) -> DataFrame:
    """Convert histories to ``dates`` and ``values`` arrays. Values default to the closes."""
    values = F.col("bars.close") if values is None else values
    return histories.select(
        "ticker", F.col("bars.date").alias("dates"), values.alias("values")
    )


def explode_series(name: str) -> Column:
    """Return a generator column that explodes a series into ``date`` and ``name`` columns."""
    return F.inline(F.arrays_zip("dates", "values")).alias("date", name)


def prices_table(histories: DataFrame) -> DataFrame:
    """Explode histories with all ``DETAIL_FIELDS``, sorted by ticker and date within partitions."""
    return to_bars(histories.sortWithinPartitions("ticker")).select(*BAR_COLUMNS)


def monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate prices into one bar per ticker and calendar month. Supports streaming.

    Duplicate bars do not affect any of the aggregates, so no deduplication step is needed.
    """
    daily_volumes = F.collect_set(F.struct("date", "volume"))
    volumes = F.array_compact(daily_volumes["volume"])
    total_volume = F.aggregate(
        volumes, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )
    return prices.groupBy(
        "ticker", month_start(F.col("date")).alias("month_start")
    ).agg(
        F.size(daily_volumes).cast("bigint").alias("n_bars"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.when(F.size(volumes) > 0, total_volume).alias("volume"),
    )


def date_span(day: Column | str = "date") -> list[Column]:
    """Return the ``first_date`` and ``last_date`` aggregate expressions."""
    return [F.min(day).alias("first_date"), F.max(day).alias("last_date")]
