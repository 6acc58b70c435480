"""Approximate aggregates from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.dates import month_start, trading_date
from barwise.functions.folds import scan_array
from barwise.functions.series import first_element
from barwise.operators.feed import has_symbol
from barwise.operators.panel import filter_stocks
from barwise.operators.returns import to_return_bars

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_monthly_return_quantiles(
    histories: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly quantiles of all stocks' daily returns, with rank error at most 1/``accuracy``."""
    returns = to_return_bars(filter_stocks(histories)).where(
        F.col("daily_return").isNotNull()
    )
    estimates = F.percentile_approx("daily_return", list(QUANTILES.values()), accuracy)
    return returns.groupBy(month_start(F.col("date")).alias("month_start")).agg(
        F.count("*").alias("n_returns"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_feed_coverage(feed: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct counts of fetched symbols and bars.

    HyperLogLog sketches with ``2 ** precision`` registers are typically within 1%. Cumulative
    counts merge the daily sketches (at most 8 KB each) instead of rescanning the feed.
    """
    distinct_keys = {
        "n_symbols": F.col("symbol"),
        "n_bars": F.xxhash64("symbol", trading_date(F.col("bar_time"))),
    }
    daily = (
        feed.where(has_symbol() & F.col("bar_time").isNotNull())
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            *(
                F.hll_sketch_agg(key, precision).alias(name)
                for name, key in distinct_keys.items()
            )
        )
    )
    days = daily.agg(
        F.sort_array(F.collect_list(F.struct(*daily.columns))).alias("days")
    )

    def accumulate_sketches(name: str) -> Column:
        sketches = F.col("days")[name]
        return scan_array(
            sketches,
            first_element(sketches),
            lambda acc, sketch: F.hll_union(acc, sketch),
        )

    cumulative = {
        f"{name}_to_date": accumulate_sketches(name) for name in distinct_keys
    }
    zipped = F.arrays_zip(
        "days", *(sketches.alias(name) for name, sketches in cumulative.items())
    )
    estimates = (
        F.hll_sketch_estimate(name).alias(name)
        for name in (*distinct_keys, *cumulative)
    )
    return (
        days.select(F.inline(zipped))
        .select("days.*", *cumulative)
        .select("fetch_date", *estimates)
    )
