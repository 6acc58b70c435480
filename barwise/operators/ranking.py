"""Distributed ranks, medians and top-N rows for groups that may be too large for one task.

*Levels* are rows with a ``value`` (non-null and unique within its group) and an ``amount``. They
may include a ``band``: an integer bucket ID that increases with the value and covers few levels.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.folds import StepFunction, scan_array
from barwise.sources.workspace import materialise

LEVELS_PER_BAND = 1_000_000
_BANDS_PER_TIER = 1024


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def latest_per_key(
    df: DataFrame, key: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, comparing the ``newest_by`` columns in order."""
    return top_per_group(df, key, [F.desc(name) for name in newest_by], 1).drop("place")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate in one sort; uses far less memory than ``dropDuplicates`` on mostly unique keys."""
    return top_per_group(df, key, key[-1:], 1).drop("place")


def with_sum_below(levels: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``below``: the sum of ``amount`` over all smaller values in the group."""
    return _with_running_aggregate(
        levels, group_cols, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def with_max_below(levels: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``below``: the maximum ``amount`` over all smaller values in the group, or NULL."""
    return _with_running_aggregate(levels, group_cols, F.max, F.greatest)


def with_quantile_bands(levels: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a quantile-based ``band``, scaling the number of bands with the number of levels."""
    materialised = materialise(levels)
    n_cores = levels.sparkSession.sparkContext.defaultParallelism
    n_bands = max(math.ceil(materialised.count() / LEVELS_PER_BAND), n_cores)
    partitioned = materialised.repartitionByRange(n_bands, *group_cols, "value")
    # Range boundaries are sampled, so materialise the bands to keep them stable downstream.
    return materialise(partitioned.withColumn("band", F.spark_partition_id()))


def _with_running_aggregate(
    levels: DataFrame,
    group_cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    merge_fn: StepFunction,
) -> DataFrame:
    """Compute a running aggregate in three stages: tiers, bands in a tier, and levels in a band.

    No task processes a whole group, only one band of its values or about a thousand subtotals.
    """
    band_key = [*group_cols, "band"]

    def aggregate_by_band(df: DataFrame) -> DataFrame:
        return df.groupBy(*band_key).agg(agg_fn("amount").alias("amount"))

    def with_prefix_aggregate(df: DataFrame, offsets: DataFrame) -> DataFrame:
        band_window = Window.partitionBy(*band_key).orderBy("value")
        local_prefix = agg_fn("amount").over(
            band_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined = df.withColumn("below", local_prefix).join(offsets, band_key)
        return joined.withColumn(
            "below", merge_fn(F.col("in_lower_bands"), F.col("below"))
        )

    banded = (
        levels if "band" in levels.columns else with_quantile_bands(levels, group_cols)
    )
    tier_cols = {
        "value": F.col("band"),
        "band": F.floor(F.col("band") / _BANDS_PER_TIER),
    }
    band_totals = aggregate_by_band(banded).withColumns(tier_cols)
    null_amount = F.lit(None).cast(band_totals.schema["amount"].dataType)
    all_but_last = F.slice("tiers.amount", 1, F.size("tiers") - 1)
    tier_prefixes = F.concat(
        F.array(null_amount),
        scan_array(all_but_last, null_amount, lambda acc, x: merge_fn(acc, x)),
    )
    tier_offsets = (
        aggregate_by_band(band_totals)
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct("band", "amount"))).alias("tiers"))
        .where(F.size("tiers") > 0)
        .select(
            *group_cols,
            F.inline(F.arrays_zip("tiers.band", tier_prefixes)).alias(
                "band", "in_lower_bands"
            ),
        )
    )
    band_offsets = with_prefix_aggregate(band_totals, tier_offsets).select(
        *group_cols, "value", "below"
    )
    result = with_prefix_aggregate(
        banded, band_offsets.toDF(*band_key, "in_lower_bands")
    )
    return result.select(*levels.columns, "below")


def rank_values(
    df: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct non-null ``value`` per group with ``n_equal`` and ``n_below`` counts."""
    levels = (
        df.where(value.isNotNull())
        .groupBy(*group_cols, value.alias("value"))
        .agg(F.count("*").alias("amount"))
    )
    ranks = with_sum_below(levels, group_cols)
    return ranks.withColumnsRenamed({"amount": "n_equal", "below": "n_below"})


def compute_exact_medians(
    df: DataFrame, value: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's ``median``. Unlike Spark's built-in, no task holds a whole group."""
    group_sizes = df.groupBy(*group_cols).agg(F.count(value).alias("n"))
    ranks = rank_values(df, value, group_cols).join(group_sizes, list(group_cols))
    midpoint = F.col("n") / 2
    n_below = F.col("n_below")
    middle_values = ranks.where(
        (n_below <= midpoint) & (n_below + F.col("n_equal") >= midpoint)
    )
    return middle_values.groupBy(*group_cols).agg(F.avg("value").alias("median"))
