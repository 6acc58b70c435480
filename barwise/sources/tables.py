"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a concurrent reader or a
failed job can be left with a partial table. Here every write goes to a new folder, and a numbered
commit marker, created last, lists the folders that make up the table::

    <table>/data/<random name>/part-...
    <table>/versions/00000001.json

Readers find the latest marker by probing upward from 1, so markers must never be deleted. No data
is deleted either, so earlier versions stay readable.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby, islice
from typing import Any

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.errors import ConcurrentWriteError, NotPublishedError
from barwise.operators.ranking import latest_per_key, deduplicate_by_key
from barwise.operators.sieve import filter_possible_matches, filter_definite_non_matches
from barwise.settings import INDEX_PREFIX
from barwise.sources.files import Folder
from barwise.sources.inputs import estimate_num_tasks


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    ``layout`` records the table type and its settings, and ``facts`` holds job-defined metadata.
    """

    number: int
    folders: list[str]
    schema: dict[str, Any]
    layout: dict[str, Any]
    facts: dict[str, Any]


class Table:
    """A Parquet table with one writer at a time and any number of readers."""

    file_format = "parquet"
    options: dict[str, Any] = {}

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._markers = Folder(spark, f"{path}/versions")

    def version(self, number: int) -> TableVersion:
        """Load the version with the given number."""
        return TableVersion(
            **json.loads(self._markers.read_text(_commit_marker_name(number)))
        )

    def versions(self) -> Iterator[TableVersion]:
        """Iterate over all versions, newest first."""
        # Streaming creates many thousands of markers, so use exponential search instead of listing.
        latest, stride = 0, 1
        while stride:
            if self._markers.has(_commit_marker_name(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return map(self.version, range(latest, 0, -1))

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at ``version`` (default: current). Later writes don't affect the result."""
        version = version or self.current()
        if version is None:
            raise NotPublishedError(f"No table has been published at {self.path}.")
        return self._load(version.folders, StructType.fromJson(version.schema))

    def replace(self, df: DataFrame, **metadata: Any) -> TableVersion:
        """Overwrite the table with ``df``."""
        return self.commit(self.current(), [self.write_folder(df)], df.schema, metadata)

    def append(self, df: DataFrame, **metadata: Any) -> TableVersion:
        """Append ``df`` without rewriting existing files."""
        base_version = self.current()
        folders = [
            *(base_version.folders if base_version else []),
            self.write_folder(df),
        ]
        return self.commit(base_version, folders, df.schema, metadata)

    def locations(self, folders: Sequence[str]) -> list[str]:
        """Return the full paths of data folders, for tools that read the files directly."""
        return [f"{self.path}/data/{folder}" for folder in folders]

    def unused_locations(self, keep_versions: int) -> list[str]:
        """List folders that no retained version references, for a retention job to delete.

        This includes the folder of any write in progress, so call only while no job is running.
        """
        retained = islice(self.versions(), max(keep_versions, 1))
        referenced = {
            folder.partition("/")[0]
            for version in retained
            for folder in version.folders
        }
        existing = Folder(self.spark, f"{self.path}/data").names()
        return self.locations(
            [folder for folder in existing if folder not in referenced]
        )

    def reader(self, schema: StructType) -> DataFrameReader:
        """Return a reader configured with this table's file format and options."""
        return (
            self.spark.read.format(self.file_format)
            .options(**self.options)
            .schema(schema)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer configured with this table's file format and options."""
        return df.write.format(self.file_format).options(**self.options)

    def n_stored(self, version: TableVersion) -> int:
        """Count a version's stored rows, including superseded ones. Parquet needs only the footers."""
        return Table._load(
            self, version.folders, StructType.fromJson(version.schema)
        ).count()

    def write_folder(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new data folder, which no reader sees until it is committed."""
        folder = uuid.uuid4().hex
        self.writer(df).save(*self.locations([folder]), partitionBy=partition_by)
        return folder

    def commit(
        self,
        base_version: TableVersion | None,
        folders: list[str],
        schema: StructType,
        metadata: dict[str, Any],
    ) -> TableVersion:
        """Commit ``folders`` as the version after ``base_version``; raise on a concurrent commit."""
        version = TableVersion(
            _next_version_number(base_version),
            folders,
            schema.jsonValue(),
            self._layout(),
            metadata,
        )
        if not self._markers.create_text(
            _commit_marker_name(version.number), json.dumps(asdict(version))
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed while this run was writing to it."
            )
        return version

    def _layout(self) -> dict[str, Any]:
        return {"kind": self.file_format}

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.reader(schema).load(self.locations(folders))

    def _write_partitions(self, df: DataFrame, column: str) -> list[str]:
        folder = self.write_folder(df, column)
        names = Folder(self.spark, *self.locations([folder])).names()
        return [f"{folder}/{name}" for name in names]


class CompressedTable(Table):
    """A zstd Parquet table for computed doubles, which Spark's default codec compresses poorly."""

    options = {"compression": "zstd"}


class CsvTable(Table):
    """A table of CSV files with a header. Preserves whitespace, quotes and line breaks in text."""

    file_format = "csv"
    options = {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
        # Multiline CSV files are not splittable, so cap their size instead.
        "multiLine": True,
        "maxRecordsPerFile": 1_000_000,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }


class JsonTable(Table):
    """A JSON Lines table, for rows consumed by downstream services."""

    file_format = "json"


class PartitionedTable(Table):
    """A table partitioned by ``column``, whose partitions can be overwritten individually."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path)
        self.column = column

    def replace_partitions(
        self, df: DataFrame, values: Sequence[object] | None
    ) -> TableVersion:
        """Overwrite the partitions for ``values`` (dates or numbers), or the whole table if ``None``.

        An overwritten partition with no rows in ``df`` is dropped.
        """
        base_version = self.current()
        new_folders = self._write_partitions(df, self.column)
        overwritten = {
            *map(_parse_partition, new_folders),
            *(f"{self.column}={value}" for value in values or ()),
        }
        existing = base_version.folders if base_version and values is not None else []
        retained = [
            folder for folder in existing if _parse_partition(folder) not in overwritten
        ]
        return self.commit(base_version, sorted(retained + new_folders), df.schema, {})

    def _layout(self) -> dict[str, Any]:
        return {"kind": "partitioned", "column": self.column}

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        # Spark's partition discovery supports only one base path per scan.
        scans = [
            self.reader(schema)
            .option("basePath", base)
            .load(list(paths))
            .select(schema.names)
            for base, paths in groupby(self.locations(folders), posixpath.dirname)
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.spark.createDataFrame([], schema)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``, designed for frequent, small upserts.

    An upsert writes only the changed rows, and readers select the latest row per key: the one with
    the greatest ``newest_by`` values, with ties going to the last write. Upserts are therefore
    idempotent. Once ``max_folders`` writes have accumulated, the next compacts the small ones
    without rewriting the bulk of the table.

    ``part`` is a SQL partition expression over the key with a bounded number of integer values,
    such as a bucket or a month. Each partition has its own folders, so it can be read or compacted
    independently. The expression is fixed when the table is first written.

    ``series`` names a key column, such as the ticker, where changes touch only some values in each
    partition. Readers then deduplicate only those series and pass all other rows through.

    With ``gathers``, a write rebalances each partition into a few files. Without it, that shuffle
    is skipped and each task writes a file per partition it holds, which suits large tasks.
    """

    kind = "keyed"
    _WRITE_NO = "_write_no"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        max_folders: int = 16,
        part: str | None = None,
        series: str | None = None,
        gathers: bool = True,
    ) -> None:
        super().__init__(spark, path)
        self.key = key
        self.newest_by = newest_by
        self.max_folders = max_folders
        self.series = series
        self.gathers = gathers
        current = self.current()
        self.part = current.layout.get("part") if current else part

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the latest row for each key."""
        return super().read(version).drop(self._WRITE_NO)

    def read_parts_of(self, keys: DataFrame) -> DataFrame:
        """Read the latest rows from the partitions containing ``keys``, pruning all others."""
        version = self.current()
        partitions = self._parts_of(keys)
        folders = [
            folder
            for folder in version.folders
            if _parse_partition(folder) in partitions
        ]
        return self.read(replace(version, folders=folders))

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read the latest rows for ``keys`` and the rest of their series in the same partitions.

        May include false positives. Joining the result to ``keys`` avoids shuffling all other rows.
        """
        return filter_possible_matches(self.read_parts_of(keys), keys, self._stretch())

    def last_changes(self, version: TableVersion) -> DataFrame:
        """Read the rows written by the upsert that created ``version``."""
        new_folders = version.folders[version.facts["n_kept"] :]
        df = super()._load(new_folders, StructType.fromJson(version.schema))
        return df.where(F.col(self._WRITE_NO) == version.number).drop(self._WRITE_NO)

    def start(self, df: DataFrame) -> TableVersion:
        """Write the first version of a partitioned table, treating rows with one key as duplicates.

        A single range shuffle on partition and key co-locates both duplicates and partitions.
        """
        df = df.withColumn(self._WRITE_NO, F.lit(1))
        sort_cols = ["part", *self.key]
        n_tasks = max(
            estimate_num_tasks(df), self.spark.sparkContext.defaultParallelism
        )
        partitioned_df = df.withColumn("part", F.expr(self.part)).repartitionByRange(
            n_tasks, *sort_cols
        )
        deduped_df = deduplicate_by_key(partitioned_df, sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return self.commit(
            None, self._write_partitions(deduped_df, "part"), df.schema, {"n_kept": 0}
        )

    def upsert(
        self, changes: DataFrame, delete_where: Column | None = None
    ) -> TableVersion:
        """Insert or update rows; ``changes`` must have at most one row per key.

        In the same commit, delete the keys matching ``delete_where`` by rewriting their partitions.
        """
        base_version = self.current()
        df = changes.withColumn(
            self._WRITE_NO, F.lit(_next_version_number(base_version))
        )
        existing = base_version.folders if base_version else []
        partitions_with_deletes = set()
        if delete_where is not None:
            partitions_with_deletes = self._parts_of(
                super()._load(existing, df.schema).where(delete_where)
            )
        retained, to_compact = [], []
        for partition, folders in _group_by_partition(existing).items():
            n_retained = (
                0
                if partition in partitions_with_deletes
                else self._folders_to_keep(folders)
            )
            retained = retained + folders[:n_retained]
            to_compact = to_compact + folders[n_retained:]
        if to_compact:
            df = self._winners(super()._load(to_compact, df.schema).unionByName(df))
        if delete_where is not None:
            df = df.where(~delete_where)
        return self.commit(
            base_version,
            retained + self._write(df),
            df.schema,
            {"n_kept": len(retained)},
        )

    def _parts_of(self, keys: DataFrame) -> set[str]:
        if self.part is None:
            return {""}
        return {
            f"part={value}"
            for (value,) in keys.selectExpr(self.part).distinct().collect()
        }

    def _write(self, df: DataFrame) -> list[str]:
        if self.part is None:
            return [self.write_folder(df)]
        partitioned_df = df.withColumn("part", F.expr(self.part))
        if self.gathers:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        return self._write_partitions(
            partitioned_df.sortWithinPartitions("part", *self.key), "part"
        )

    def _folders_to_keep(self, folders: Sequence[str]) -> int:
        """Return how many of the oldest folders to exclude from compaction.

        Below ``max_folders``, keep all. Otherwise stop at the first folder that is no larger than
        all later ones combined.
        """
        if len(folders) < self.max_folders:
            return len(folders)
        sizes = [
            Folder(self.spark, location).size() for location in self.locations(folders)
        ]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(sizes) - 1)

    def _layout(self) -> dict[str, Any]:
        dedup_config = {"key": list(self.key), "newest_by": list(self.newest_by)}
        return {
            "kind": self.kind,
            **dedup_config,
            "part": self.part,
            "series": self.series,
        }

    def _stretch(self) -> list[Column | str]:
        """Return the columns identifying a series within a partition, or the key if no ``series``."""
        return (
            [self.series, F.expr(self.part or "0")] if self.series else list(self.key)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [*self.newest_by, self._WRITE_NO])

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        partitions = _group_by_partition(folders).values()
        compacted_df = super()._load(
            [partition[0] for partition in partitions if len(partition) == 1], schema
        )
        base_folders = [partition[0] for partition in partitions if len(partition) > 1]
        delta_folders = [folder for partition in partitions for folder in partition[1:]]
        if not delta_folders:
            return compacted_df
        if self.series is None:
            return compacted_df.union(
                self._winners(super()._load(base_folders + delta_folders, schema))
            )
        base_df, delta_df = super()._load(base_folders, schema), super()._load(
            delta_folders, schema
        )
        affected_df = filter_possible_matches(base_df, delta_df, self._stretch()).union(
            delta_df
        )
        unchanged_df = filter_definite_non_matches(base_df, delta_df, self._stretch())
        return compacted_df.union(unchanged_df).union(self._winners(affected_df))


class GroupedTable(KeyedTable):
    """A keyed table with multiple rows per key. Writing a key replaces all of its rows."""

    kind = "grouped"

    def _winners(self, df: DataFrame) -> DataFrame:
        latest_writes = df.groupBy(*self.key).agg(
            F.max(self._WRITE_NO).alias(self._WRITE_NO)
        )
        return df.join(latest_writes, latest_writes.columns, "semi").select(df.columns)


_TABLE_CLASSES = {
    "parquet": Table,
    "csv": CsvTable,
    "json": JsonTable,
    "partitioned": PartitionedTable,
    "keyed": KeyedTable,
    "grouped": GroupedTable,
}


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path`` using the table type recorded in its latest commit."""
    version = Table(spark, path).current()
    layout = dict(version.layout) if version else {"kind": "parquet"}
    return _TABLE_CLASSES[layout.pop("kind")](spark, path, **layout)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the committed version."""
    table = Table(df.sparkSession, path)
    return table.read(table.replace(df))


def month_partition_expr(column: str = "date") -> str:
    """Return the ``part`` expression that partitions a keyed table by calendar month."""
    return f"year({column}) * 100 + month({column})"


def ticker_bucket_expr(n_buckets: int) -> str:
    """Return the ``part`` expression that hash-buckets tickers. Market indexes get separate buckets."""
    bucket = f"pmod(xxhash64(ticker), {n_buckets:d})"
    return f"IF(startswith(ticker, '{INDEX_PREFIX}'), -1 - {bucket}, {bucket})"


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _group_by_partition(folders: Sequence[str]) -> dict[str, list[str]]:
    """Group folders by partition, preserving write order within each."""
    return {
        partition: list(group)
        for partition, group in groupby(
            sorted(folders, key=_parse_partition), _parse_partition
        )
    }


def _next_version_number(base_version: TableVersion | None) -> int:
    return base_version.number + 1 if base_version else 1


def _commit_marker_name(number: int) -> str:
    return f"{number:08d}.json"
