"""Version history (SCD Type 2) and point-in-time lookups of each bar's adjusted close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.feed import RECORD_ORDER, get_valid_records
from barwise.operators.ranking import latest_per_key, with_max_below
from barwise.operators.skew import (
    salted_join,
    find_hot_keys,
    count_total_shards,
    with_shard_count,
)
from barwise.schemas import BAR_KEY
from barwise.sources.workspace import materialise

MAX_RECORDS_PER_TASK = 100_000


def build_version_history(
    feed: DataFrame, max_records: int = MAX_RECORDS_PER_TASK
) -> DataFrame:
    """Return one row per run of equal closes in a bar's records. A reverted value starts a new run.

    Bars with more than ``max_records`` records are range-partitioned across tasks, and runs that
    span partition boundaries are merged afterwards.
    """
    valid_records = get_valid_records(feed).select(*BAR_KEY, *RECORD_ORDER, "adj_close")
    hot_keys = find_hot_keys(valid_records, BAR_KEY, max_records)
    n_partitions = count_total_shards(hot_keys)
    if not n_partitions:
        return _find_version_runs(valid_records.distinct(), BAR_KEY)

    records = with_shard_count(valid_records, BAR_KEY, hot_keys).distinct()
    is_hot = F.col("n_shards") > 1
    partitioned = records.where(is_hot).repartitionByRange(
        n_partitions, *BAR_KEY, *RECORD_ORDER
    )
    # Range boundaries are sampled, so materialise to keep partition IDs stable downstream.
    hot_records = materialise(partitioned.withColumn("piece", F.spark_partition_id()))
    hot_versions = _merge_adjacent_runs(
        _find_version_runs(hot_records, [*BAR_KEY, "piece"])
    )
    return _find_version_runs(records.where(~is_hot), BAR_KEY).unionByName(hot_versions)


def get_point_in_time_quotes(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest fetched quote for each request's ticker as of the request time.

    ``price_now`` is that bar's close after all revisions. The as-of join is a running maximum over
    a ticker's time-ordered fetches and requests, which avoids a range join to earlier records.
    """
    records = get_valid_records(feed).where(F.col("bar_time") <= F.col("fetched_at"))
    request_times = (
        requests.select("ticker", F.col("requested_at").alias("time"))
        .dropna()
        .distinct()
    )
    records = records.join(request_times.select("ticker").distinct(), "ticker", "semi")
    latest_quote = F.max(F.struct("date", *RECORD_ORDER, "adj_close")).alias("amount")
    fetches = records.groupBy("ticker", F.col("fetched_at").alias("time")).agg(
        latest_quote
    )
    sort_key = F.struct("time", F.col("amount").isNull().alias("is_request"))
    events = fetches.unionByName(request_times, allowMissingColumns=True).withColumn(
        "value", sort_key
    )
    as_of_quotes = with_max_below(events, ["ticker"]).where(
        "value.is_request AND below IS NOT NULL"
    )
    as_of_quotes = materialise(
        as_of_quotes.select("ticker", F.col("time").alias("requested_at"), "below.*")
    )

    latest_records = latest_per_key(records, BAR_KEY, RECORD_ORDER)
    current_prices = latest_records.select(
        *BAR_KEY, F.col("adj_close").alias("price_now")
    )
    quotes = salted_join(
        as_of_quotes, current_prices, BAR_KEY, spread_by="requested_at"
    )
    joined = salted_join(
        requests, quotes, ["ticker", "requested_at"], "request_id", how="left"
    )
    return joined.select(
        "request_id",
        F.col("date").alias("quote_date"),
        "record_id",
        F.col("adj_close").alias("price_then"),
        "price_now",
        (F.col("adj_close") != F.col("price_now")).alias("was_revised"),
    )


def _find_version_runs(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Derive each group's versions from the records where the close changes."""
    group_window = Window.partitionBy(*group_cols)
    ordered_window = group_window.orderBy(*RECORD_ORDER)
    window_cols = {
        "is_change": ~F.col("adj_close").eqNullSafe(
            F.lag("adj_close").over(ordered_window)
        ),
        "record_no": F.row_number().over(ordered_window),
        "past_the_last": F.count("*").over(group_window) + 1,
    }
    next_change = F.coalesce(F.lead("record_no").over(ordered_window), "past_the_last")
    changes = records.withColumns(window_cols).where("is_change")
    return changes.select(
        *group_cols,
        F.row_number().over(ordered_window).alias("version_no"),
        "adj_close",
        (next_change - F.col("record_no")).alias("n_records"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(ordered_window).alias("valid_to"),
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Renumber versions across a bar's partitions and merge those split by a partition boundary."""
    partition_stats = runs.groupBy(*BAR_KEY, "piece").agg(
        F.count("*").alias("n_runs"),
        F.min_by("adj_close", "version_no").alias("first_close"),
        F.max_by("adj_close", "version_no").alias("last_close"),
        F.min("valid_from").alias("starts_at"),
    )
    ordered_window = Window.partitionBy(*BAR_KEY).orderBy("piece")
    continues_run = (
        F.col("first_close")
        .eqNullSafe(F.lag("last_close").over(ordered_window))
        .cast("int")
    )
    partition_offsets = partition_stats.withColumn(
        "n_new", F.col("n_runs") - continues_run
    ).select(
        *BAR_KEY,
        "piece",
        (F.sum("n_new").over(ordered_window) - F.col("n_runs")).alias("offset"),
        F.lead("starts_at").over(ordered_window).alias("ends_at"),
    )
    version_no = (F.col("offset") + F.col("version_no")).cast("int").alias("version_no")
    partial_runs = runs.join(partition_offsets, [*BAR_KEY, "piece"])
    return partial_runs.groupBy(*BAR_KEY, version_no).agg(
        F.min("adj_close").alias("adj_close"),
        F.sum("n_records").alias("n_records"),
        F.min("valid_from").alias("valid_from"),
        F.max_by(F.coalesce("valid_to", "ends_at"), "piece").alias("valid_to"),
    )
