"""Runs of a ticker's consecutive bars that share a value. Missing dates don't break a run."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from barwise.functions.folds import evaluate_once
from barwise.functions.windows import date_ordered_window


def find_long_runs(bars: Column, field: str, min_bars: int) -> Column:
    """Return runs of at least ``min_bars`` as structs of ``run`` (the bars) and ``is_open``.

    Runs are sliced from the bar array, which avoids exploding or grouping the many short runs.
    """

    def run_start_or_null(bar: Column, offset: Column) -> Column:
        continues_run = (offset > 0) & bar[field].eqNullSafe(
            F.get(bars, offset - 1)[field]
        )
        return F.when(~continues_run, offset)

    def long_run_or_null(start: Column, next_start: Column) -> Column:
        length = F.coalesce(next_start, F.size(bars)) - start
        run = F.slice(bars, start + 1, length).alias("run")
        return F.when(
            length >= min_bars, F.struct(run, next_start.isNull().alias("is_open"))
        )

    def slice_runs(starts: Column) -> Column:
        return F.array_compact(
            F.zip_with(starts, F.slice(starts, 2, F.size(starts)), long_run_or_null)
        )

    return evaluate_once(
        F.array_compact(F.transform(bars, run_start_or_null)), slice_runs
    )


def with_run_start_in_place(bars: DataFrame, column: str) -> DataFrame:
    """Add ``run_start``: the ``bar_no`` at which the string ``column`` took its current value.

    It is NULL until the column's first non-NULL value. The input must be complete series already
    ordered by an upstream Python step. Spark is unaware of that ordering, so a window function
    would shuffle and sort the bars again.
    """

    def add_run_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_value, last_start = "", 0
        for batch in filter(len, batches):
            values = batch[column].fill_null("")
            bar_no = np.asarray(batch["bar_no"])
            prev_values = pa.concat_arrays([pa.array([last_value]), values[:-1]])
            is_run_start = np.asarray(pc.not_equal(values, prev_values)) | (bar_no == 1)
            # A series that starts with NULL has no run yet; use 0 as the sentinel.
            candidate_starts = np.where(
                (bar_no == 1) & np.asarray(batch[column].is_null()), 0, bar_no
            )
            starts = np.append(last_start, candidate_starts[is_run_start])[
                np.cumsum(is_run_start)
            ]
            last_value = values[-1].as_py()
            last_start = starts[-1]
            yield batch.append_column(
                "run_start", pa.array(starts, pa.int32(), mask=starts == 0)
            )

    schema = StructType([*bars.schema, StructField("run_start", IntegerType())])
    return bars.mapInArrow(add_run_start, schema)


def run_dates() -> list[Column]:
    """Return aggregate expressions for a run's ``start_date`` and ``end_date``."""
    return [F.min("date").alias("start_date"), F.max("date").alias("end_date")]


def find_transition_bars(bars: DataFrame, column: str) -> DataFrame:
    """Return the bars where ``column`` changes from one non-NULL value to another."""
    flagged = bars.withColumn(
        "turns", F.col(column) != F.lag(column).over(date_ordered_window())
    )
    return flagged.where("turns").drop("turns")
