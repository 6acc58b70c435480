"""Tiled pairwise comparison of a group's series, without generating a row per pair and date.

A group is hash-partitioned by ticker into ``n_shards`` blocks. Each pair of blocks (a tile) is
one matrix product in one task. A typical watchlist is a single tile, while a very large one, or
the whole market, scales out to more tasks with constant memory per task.

The series have the columns ``ticker``, ``dates``, ``values``, ``n_shards`` and ``block``.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.kernels import deflation, grids
from barwise.operators.skew import explode_shards

Kernel = Callable[[pa.Table], pa.Table]


def compress_series(series: DataFrame) -> DataFrame:
    """Compress each series once, before it is replicated to every group that contains it."""
    compress_udf = F.arrow_udf(deflation.deflated, "BINARY")
    return series.withColumns(
        {name: compress_udf(name) for name in ("dates", "values")}
    )


def with_calendar_placeholders(blocks: DataFrame, carry: bool) -> DataFrame:
    """Add a NULL-ticker series summarising the full calendar to each block of a sharded watchlist.

    The valid dates depend on every member. The placeholder lets each block select the same dates
    as the whole watchlist would. ``carry`` controls whether values are forward-filled over gaps.
    """
    sharded = blocks.where(F.col("n_shards") > 1).drop("ticker")

    def summarise(series: pa.Table) -> pa.Table:
        return grids.summarise_block(series, carry)

    per_block = sharded.groupBy("watchlist_id", "block").applyInArrow(
        summarise, sharded.schema
    )
    per_watchlist = per_block.groupBy("watchlist_id").applyInArrow(
        summarise, sharded.schema
    )
    return blocks.unionByName(
        per_watchlist.withColumn("block", explode_shards()), allowMissingColumns=True
    )


def map_tiles(
    blocks: DataFrame,
    group_cols: Sequence[str],
    kernel: Kernel,
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to every pair of a group's blocks, and to each block paired with itself.

    Spark sizes partitions by their input, so set ``n_partitions`` when the output is much larger.
    """
    block = F.col("block")
    other_block = F.col("partner")
    tile_cols = {
        "left_block": F.least(block, other_block),
        "right_block": F.greatest(block, other_block),
        "is_left": block <= other_block,
        "is_right": block >= other_block,
    }
    replicated = blocks.withColumn("partner", explode_shards()).withColumns(tile_cols)
    replicated = replicated.select(*group_cols, *tile_cols, "ticker", "dates", "values")
    tile_key = [*group_cols, "left_block", "right_block"]
    partitioned = (
        replicated.repartition(n_partitions, *tile_key) if n_partitions else replicated
    )
    return partitioned.groupBy(*tile_key).applyInArrow(kernel, schema)
