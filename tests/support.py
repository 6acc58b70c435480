"""Helpers for building small test inputs and comparing results."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwise.operators.panel import to_histories
from barwise.schemas import BAR_SCHEMA, SCHEMAS
from barwise.sources.tables import open_table

FIRST_DAY = date(2024, 1, 1)


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(bar_number: int) -> date:
    """Return the date of the 1-based ``bar_number`` in a test series."""
    return FIRST_DAY + timedelta(days=bar_number - 1)


def make_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bar_rows(closes_by_ticker: dict[str, Sequence[float | None]]) -> list[tuple]:
    """Build consecutive daily bars from closing prices; ``None`` marks a day without a bar."""
    return [
        (day(bar_number), ticker, None, None, None, float(close), 1)
        for ticker, closes in closes_by_ticker.items()
        for bar_number, close in enumerate(closes, start=1)
        if close is not None
    ]


def make_histories_df(
    spark: SparkSession, closes_by_ticker: dict[str, Sequence[float | None]]
) -> DataFrame:
    """Build a DataFrame of price histories from each ticker's closing prices."""
    return to_histories(make_df(spark, make_bar_rows(closes_by_ticker), BAR_SCHEMA))


def make_members_df(spark: SparkSession, *watchlists: Sequence[str]) -> DataFrame:
    """Build a watchlist members DataFrame, numbering watchlists and ticker positions from 1."""
    rows = [
        (watchlist_id, ticker, position)
        for watchlist_id, tickers in enumerate(watchlists, start=1)
        for position, ticker in enumerate(tickers, start=1)
    ]
    return make_df(spark, rows, "watchlist_members")


def collect_columns(df: DataFrame, *sort_columns: str) -> dict[str, list]:
    """Collect a DataFrame as one list per column, sorted by ``sort_columns``."""
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pydict()
    )


def run_sql(
    statement: str, data_dir: Path | str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run DuckDB SQL over ``tables``, reading any other input tables from ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem in SCHEMAS.keys() - tables.keys():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats use ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual = actual.drop_null().to_numpy()
    expected = expected.drop_null().to_numpy()
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=1e-12, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)


def compute_daily_returns(data_dir: str, with_indexes: bool = False) -> pd.DataFrame:
    """Compute daily returns with one column per ticker, using only pandas."""
    bars = pd.read_parquet(f"{data_dir}/price_bars.parquet").drop_duplicates(
        ["ticker", "date"]
    )
    bars = bars[with_indexes | ~bars["ticker"].str.startswith("^")].sort_values(
        ["ticker", "date"]
    )
    previous_close = bars.groupby("ticker")["close"].shift()
    bars["r"] = bars["close"] / previous_close.where(previous_close != 0) - 1
    return bars.pivot(index="date", columns="ticker", values="r")


def load_watchlist_tickers(
    data_dir: str, known_tickers: Iterable[str]
) -> dict[int, list[str]]:
    """Return each watchlist's sorted, distinct tickers, restricted to ``known_tickers``."""
    members = pd.read_parquet(f"{data_dir}/watchlist_members.parquet")
    groups = members[members["ticker"].isin(known_tickers)].groupby("watchlist_id")[
        "ticker"
    ]
    return {watchlist_id: sorted(set(tickers)) for watchlist_id, tickers in groups}


def read_published_table(
    spark: SparkSession, output_dir: Path | str, name: str
) -> DataFrame:
    """Read the current version of a table written by a job."""
    return open_table(spark, f"{output_dir}/{name}").read()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return every file's modification time, for checking that nothing was written."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
