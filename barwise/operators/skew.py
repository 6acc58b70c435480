"""Skew handling: salt hot keys, such as a widely followed stock, to spread them across tasks.

Adaptive query execution splits join partitions by input size. It cannot detect that a narrow
row, such as a chart request, will be joined to an entire price history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import reduce_partitions
from barwise.sources.workspace import materialise

# Maximum number of hot keys to broadcast (about 2 MB).
MAX_BROADCAST_KEYS = 100_000
# Up to this many are inlined as a map literal instead, which costs a linear search per row.
MAX_INLINE_KEYS = 64
ROWS_PER_SHARD = 500

# Maps ``key_hash`` to ``n_shards``.
HotKeys = dict[int, int] | DataFrame


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> HotKeys:
    """Return the hash and shard count of each key with more than ``rows_per_shard`` rows.

    A small result is returned as a dict, which avoids a join. A result too large to broadcast is
    materialised in full and joined as a regular table.
    """
    key_counts = df.groupBy(F.xxhash64(*key).alias("key_hash")).count()
    n_shards = F.ceil(F.col("count") / rows_per_shard).cast("int")
    hot = key_counts.where(n_shards > 1).select("key_hash", n_shards.alias("n_shards"))
    collected = reduce_partitions(hot).limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_KEYS:
        return materialise(hot)
    if len(collected) > MAX_INLINE_KEYS:
        return F.broadcast(df.sparkSession.createDataFrame(collected))
    return dict(zip(*collected.to_pydict().values(), strict=True))


def with_shard_count(df: DataFrame, key: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add ``n_shards`` from the result of ``find_hot_keys``, defaulting to 1 for other keys.

    With no hot keys the column is a literal, so the optimiser prunes the skew-handling branches.
    """
    if isinstance(hot, DataFrame):
        joined = df.withColumn("key_hash", F.xxhash64(*key)).join(
            hot, "key_hash", "left"
        )
        return joined.drop("key_hash").fillna(1, ["n_shards"])
    if not hot:
        return df.withColumn("n_shards", F.lit(1))
    entries = ", ".join(f"{key_hash:d}L, {n:d}" for key_hash, n in sorted(hot.items()))
    n_shards = F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*key))
    return df.withColumn("n_shards", F.coalesce(n_shards, F.lit(1)))


def count_total_shards(hot: HotKeys) -> int:
    """Return the total number of shards across all hot keys."""
    if isinstance(hot, DataFrame):
        return hot.agg(F.sum("n_shards")).first()[0]
    return sum(hot.values())


def assign_shard(column: str) -> Column:
    """Assign each row to one of its key's ``n_shards`` by hashing ``column``."""
    return F.pmod(F.xxhash64(column), F.col("n_shards")).cast("int")


def explode_shards() -> Column:
    """Return a generator expression that replicates a row for each of its key's ``n_shards``."""
    return F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))


def salted_join(
    skewed: DataFrame,
    payload: DataFrame,
    key: Sequence[str],
    spread_by: str,
    rows_per_shard: int = ROWS_PER_SHARD,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join ``skewed`` to ``payload`` on ``key``, salting the hot keys.

    Rows with a hot key are sharded by the ``spread_by`` column, and only the payload of hot keys
    is replicated, once per shard. Pass ``hot`` to reuse precomputed hot keys across joins on the
    same keys.
    """
    hot = find_hot_keys(skewed, key, rows_per_shard) if hot is None else hot
    if hot == {}:
        return skewed.join(payload.hint("merge"), list(key), how)
    salted = with_shard_count(skewed, key, hot).withColumn(
        "salt", assign_shard(spread_by)
    )
    replicated = with_shard_count(payload, key, hot).withColumn(
        "salt", explode_shards()
    )
    # Broadcasting the narrow side would leave all replicas of a hot key's payload in one task.
    return salted.join(replicated.hint("merge"), [*key, "salt"], how).drop(
        "salt", "n_shards"
    )
