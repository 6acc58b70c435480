"""Parse wide-format vendor files: one row per timestamp and one column per ticker and field.

Each file has its own set of tickers, so schema merging would produce columns for the entire market,
with name collisions between tickers that differ only in case. Instead, the task that reads a file
converts it to the fixed ``vendor_frames`` schema. An unreadable file produces a single error row
and does not prevent the other files from loading.

Two formats are supported, both as written by pandas with two-level MultiIndex columns:

- Parquet, with columns named like ``('ACME.NS', 'Close')``.
- CSV, with a ticker header row and a field header row, in either order.

Timestamps come from the ``bar_time``, ``Date`` or ``Datetime`` column, or the first column of a CSV
file, and are in exchange time unless they specify a time zone. ``frame_id``, if present, orders
rows within a day. If a ticker has an ``Adj Close`` column, it is used to adjust the prices.
"""

import ast
import csv
import io
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwise.schemas import PRICE_FIELDS, SCHEMAS
from barwise.settings import EXCHANGE_UTC_OFFSET
from barwise.sources.landing import number_in_name

_FIELDS = (*PRICE_FIELDS, "volume")
_ADJ_CLOSE_FIELD = "adj close"
_TIME_COLUMN_NAMES = ("bar_time", "date", "datetime")
_QUOTES_PER_BATCH = 2**17

# A file's columns keyed by (ticker, lowercase field). Non-ticker columns use an empty ticker.
_Columns = dict[tuple[str, str], pa.ChunkedArray]


def read_frames(files: DataFrame) -> DataFrame:
    """Parse ``landed_files`` rows into the ``vendor_frames`` schema, keeping ``file_name``.

    ``fetched_at`` is the file's modification time, and ``download_id`` comes from its name. Each
    file also produces one status row without quotes, with ``error`` set if the file is unreadable.
    """
    schema = StructType.fromDDL(
        f"{SCHEMAS['vendor_frames']}, file_name STRING, error STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, metadata in enumerate(batch.drop_columns("content").to_pylist()):
                try:
                    frame_batches, error = (
                        _build_frame_batches(
                            _read_columns(batch["content"][i].as_py())
                        ),
                        None,
                    )
                except (
                    ValueError,
                    TypeError,
                    OSError,
                    csv.Error,
                    pa.ArrowException,
                ) as exc:
                    frame_batches, error = [], f"{type(exc).__name__}: {exc}"
                yield pa.RecordBatch.from_pylist(
                    [{**metadata, "error": error}], arrow_schema
                )
                for frames in frame_batches:
                    file_columns = pa.RecordBatch.from_pylist(
                        [metadata], arrow_schema
                    ).take([0] * len(frames["quotes"]))
                    yield pa.record_batch(
                        [frames.get(n, file_columns[n]) for n in arrow_schema.names],
                        arrow_schema,
                    )

    metadata_columns = number_in_name().alias("download_id"), F.col(
        "modified_at"
    ).alias("fetched_at")
    return files.select(*metadata_columns, "file_name", "content").mapInArrow(
        parse_files, schema
    )


def _read_columns(content: bytes) -> _Columns:
    if content.startswith(b"PAR1"):
        table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
        levels = [_parse_column_levels(name) for name in table.column_names]
    else:
        levels, table = _read_csv(content)
    n_fields = [
        sum(pair[level].lower() in _FIELDS for pair in levels) for level in (0, 1)
    ]
    if n_fields[0] > n_fields[1]:
        levels = [pair[::-1] if pair[0] else pair for pair in levels]
    keys = ((ticker, field.lower()) for ticker, field in levels)
    return dict(zip(keys, table.columns, strict=True))


def _parse_column_levels(name: str) -> tuple[str, str]:
    """Split a Parquet column name into two levels. A flat name gets an empty first level."""
    try:
        first, second = map(str, ast.literal_eval(name))
    except (ValueError, TypeError, SyntaxError):
        return "", name
    return (first, second) if second else ("", first)


def _read_csv(content: bytes) -> tuple[list[tuple[str, str]], pa.Table]:
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    head = list(islice(csv.reader(lines), 3))
    if len(head) < 2 or len(head[0]) != len(head[1]):
        raise ValueError("The file is neither Parquet nor CSV with two header rows.")
    levels = [("", "bar_time"), *zip(head[0][1:], head[1][1:], strict=True)]
    if not any(label.lower() == "close" for pair in levels for label in pair):
        raise ValueError("No column of the file holds closes.")
    column_names = [str(i) for i in range(len(levels))]
    # There may be a third header row containing only the timestamp column's name.
    n_headers = 2 + any(
        row and row[0].lower() in _TIME_COLUMN_NAMES for row in head[2:]
    )
    column_types = dict.fromkeys(column_names, pa.float64()) | {"0": pa.string()}
    return levels, pyarrow.csv.read_csv(
        pa.BufferReader(content + b"\n"),
        pyarrow.csv.ReadOptions(
            use_threads=False,
            block_size=len(content) + 1,
            column_names=column_names,
            skip_rows_after_names=n_headers,
        ),
        pyarrow.csv.ParseOptions(newlines_in_values=True),
        pyarrow.csv.ConvertOptions(column_types=column_types),
    )


def _build_frame_batches(columns: _Columns) -> list[dict[str, pa.Array]]:
    """Batch rows as ``frame_id``, ``bar_time`` and ``quotes``, omitting quotes without a close."""
    times = next(
        (columns["", name] for name in _TIME_COLUMN_NAMES if ("", name) in columns),
        None,
    )
    if times is None:
        raise ValueError("No column of the file holds the time.")
    times = _parse_exchange_times(times)
    tickers = [t for t, field in columns if t and field == "close"]
    frame_ids = pa.array(columns.get(("", "frame_id"), np.arange(len(times)))).cast(
        pa.int64()
    )
    batches = []
    batch_size = max(_QUOTES_PER_BATCH // max(len(tickers), 1), 1)
    for start in range(0, len(times) if tickers else 0, batch_size):
        rows = slice(start, start + batch_size)
        quotes = _build_quotes_array(
            {key: column[rows] for key, column in columns.items()}, tickers
        )
        batches.append(
            {"frame_id": frame_ids[rows], "bar_time": times[rows], "quotes": quotes}
        )
    return batches


def _parse_exchange_times(column: pa.ChunkedArray) -> pa.Array:
    times = pd.to_datetime(column.to_pandas(), format="ISO8601")
    if times.dt.tz is not None:
        times = times.dt.tz_convert(None) + EXCHANGE_UTC_OFFSET
    return pa.array(times).cast(pa.timestamp("us"), safe=False)


def _build_quotes_array(columns: _Columns, tickers: list[str]) -> pa.Array:
    null_column = pa.nulls(len(columns[tickers[0], "close"]), pa.float64())

    def build_matrix(field: str) -> np.ndarray:
        field_columns = (
            columns.get((ticker, field), null_column) for ticker in tickers
        )
        return np.column_stack(
            [column.cast(pa.float64(), safe=False) for column in field_columns]
        )

    matrices = {field: build_matrix(field) for field in _FIELDS}
    if any(
        has_adj_close := [(ticker, _ADJ_CLOSE_FIELD) in columns for ticker in tickers]
    ):
        adj_close = build_matrix(_ADJ_CLOSE_FIELD)
        close = matrices["close"]
        with np.errstate(all="ignore"):
            factor = np.where(
                has_adj_close,
                adj_close / np.where(np.isfinite(close), close, np.nan),
                1,
            )
            matrices |= {field: matrices[field] * factor for field in PRICE_FIELDS}
        matrices["close"] = np.where(has_adj_close, adj_close, close)
    has_close = np.isfinite(matrices["close"])
    symbols = pa.array(tickers).take(has_close.nonzero()[1])
    values = [symbols, *(matrices[field][has_close] for field in _FIELDS)]
    quotes = pa.StructArray.from_arrays(values, ["symbol", *_FIELDS])
    offsets = np.append(0, has_close.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, quotes)
