"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_COALESCE_CACHES_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Performance tuning for these jobs. These settings do not affect results.
TUNING_CONFIG = {
    # Packed histories are small but compute-heavy, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One report needs more generated classes than the default cache holds, and isolated sessions
    # (one per cached plan and per stream) would each recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark would otherwise scan all buckets for one ticker, as a bucketed scan saves no shuffle.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Streaming state grows with the number of tickers, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a tuned session; ``master`` is left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("barwise").config(
        map={**TUNING_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Returns results in the order of ``actions``. The first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def reduce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a small result, such as ids or counts, to reduce its task and output file count.

    The shuffle partition count is sized for the input and is far too high for such a result.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions // 16)
    )


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    if previous_value == value:
        # Another thread may have set this override, and is responsible for restoring the old value.
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # By default, Spark caches every shuffle partition without coalescing, however small it is, and
    # each one becomes a file in every table written from the cache.
    with with_setting(rows.sparkSession, _COALESCE_CACHES_KEY, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
