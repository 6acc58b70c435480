"""Upsert and append sinks for streaming queries.

By default, a query stops after processing all available data. If ``poll_seconds`` is set, it polls
for new files at that interval until it is stopped.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barwise.session import run_concurrently
from barwise.sources.tables import KeyedTable


def _run_query(
    writer: DataStreamWriter, table_path: str, poll_seconds: int | None
) -> None:
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.option("checkpointLocation", f"{table_path}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    compute_updates: Callable[[DataFrame], DataFrame],
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the result of ``compute_updates`` for each micro-batch, and return the table.

    On restart, Spark retries the unfinished batch. This is safe because upserts are idempotent.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: table.upsert(compute_updates(batch))
    )
    _run_query(writer.outputMode("update"), table.path, poll_seconds)
    if table.current() is None:
        table.upsert(compute_updates(table.spark.createDataFrame([], stream.schema)))
    return table.read()


def append_streams(
    spark: SparkSession, streams: dict[str, DataFrame], poll_seconds: int | None = None
) -> list[DataFrame]:
    """Append each stream to the Parquet table at its path, exactly once, and return the tables."""

    def append(path: str, stream: DataFrame) -> DataFrame:
        data_path = f"{path}/data"
        _run_query(
            stream.writeStream.format("parquet").option("path", data_path),
            path,
            poll_seconds,
        )
        return spark.read.schema(stream.schema).parquet(data_path)

    return run_concurrently(
        spark, *(partial(append, *target) for target in streams.items())
    )
