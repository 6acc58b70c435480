"""The published report: a set of tables that readers always see as one consistent snapshot.

Each table is written once to an immutable folder. An *edition* is a commit marker that references
one such folder per table::

    <report>_editions/data/<random name>/<table>/part-...
    <report>_editions/versions/00000001.json       one commit marker per edition
    <report>_editions/drafts/00000002/...json      checkpoints of a run's completed tables
    <report>/<table>/part-...                      the current edition, for external tools

Editions therefore share tables with unchanged inputs, and readers get snapshot isolation. An
interrupted run is invisible to readers, and its completed tables are reused on retry.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barwise.errors import BackdatedRunError, NotPublishedError, RunStoppedError
from barwise.session import run_concurrently
from barwise.sources.files import Folder
from barwise.sources.fixed_paths import FixedPathPublisher
from barwise.sources.tables import CompressedTable, Table, TableVersion

log = logging.getLogger(__name__)

MAX_RETAINED_EDITIONS = 7
# Every edition has this table, listing ``table_name``, ``rebuilt`` and ``n_rows`` for the others.
MANIFEST = "manifest"


class Report:
    """A versioned report at ``path``, stored in the file format of the table class ``kind``.

    An edition's ``facts`` metadata records its lineage (``made_from``), its ``as_of``, and for each
    of its ``tables`` the ``folder``, ``schema``, ``n_rows`` and a hash of the ``inputs``.

    ``write_options`` maps table names to additional writer options.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kind: type[Table] = CompressedTable,
        write_options: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._write_options = write_options or {}
        self._store = kind(spark, f"{path}_editions")
        self._fixed_paths = FixedPathPublisher(path, self._store)
        self._made_here: set[str] = set()

    def editions(self) -> Iterator[TableVersion]:
        """Iterate over all published editions, newest first."""
        return self._store.versions()

    def current(self) -> TableVersion | None:
        """Return the latest edition, or ``None`` if no run has completed yet."""
        return self._store.current()

    def required(self, number: int | None = None) -> TableVersion:
        """Return edition ``number`` (default: current), raising if it does not exist."""
        edition = self.current()
        if edition is None:
            raise NotPublishedError(
                f"There is no report at {self.path}. Run build_report or daily_refresh first."
            )
        if number is not None and not 1 <= number <= edition.number:
            raise NotPublishedError(
                f"{self.path} has the editions 1 to {edition.number}."
            )
        return self._store.version(number) if number else edition

    def is_kept(self, edition: TableVersion) -> bool:
        """Return whether all of an edition's data folders still exist."""
        return all(map(self._has_files, edition.facts["tables"].values()))

    def manifest(self, edition: TableVersion | None = None) -> DataFrame:
        """Return ``table_name`` and ``n_rows`` for each table in an edition (default: current)."""
        return self.read(MANIFEST, edition).drop("rebuilt")

    def read(self, name: str, edition: TableVersion | None = None) -> DataFrame:
        """Read one table from an edition (default: current). Later runs don't affect the result."""
        edition = edition or self.required()
        table = edition.facts["tables"].get(name)
        if table is None or not self._has_files(table):
            raise NotPublishedError(
                f"Edition {edition.number} of {self.path} has no {name} table."
            )
        return self._load(table)

    def read_all(
        self, names: Iterable[str] | None = None, edition: TableVersion | None = None
    ) -> dict[str, DataFrame] | None:
        """The named tables, or all, from one edition; ``None`` if there is no report yet."""
        edition = edition or self.current()
        if edition is None:
            return None
        names = names or [name for name in edition.facts["tables"] if name != MANIFEST]
        return {name: self.read(name, edition) for name in names}

    def sql(self, statement: str, edition: TableVersion | None = None) -> DataFrame:
        """Run a query, resolving ``{name}`` placeholders to tables from a single edition."""
        tables = self.read_all(edition=edition or self.required())
        referenced_tables = {
            name: df for name, df in tables.items() if f"{{{name}}}" in statement
        }
        return self.spark.sql(statement, **referenced_tables)

    def create_views(self, database: str, edition: TableVersion | None = None) -> None:
        """Create or replace a view ``<database>.<table>`` for each Parquet table of an edition.

        Each view is replaced atomically, and in-flight queries finish on the old files. Views have
        an ``edition`` column so that a join can ensure its tables come from the same edition.
        """
        edition = edition or self.required()
        quoted_db = _quote_identifier(database)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
        for name, table in edition.facts["tables"].items():
            quoted_path = _quote_identifier(self._folder_of(table).address())
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted_db}.{_quote_identifier(name)} "
                f"AS SELECT *, {edition.number} AS edition FROM parquet.{quoted_path}"
            )

    def finished(
        self, made_from: Any, as_of: datetime | None = None
    ) -> TableVersion | None:
        """Return this run's edition if already published. Raise for a backdated run without one."""
        current = self.current()
        as_of_iso = as_of and as_of.isoformat()
        if current is None:
            return None
        self._serve(current)
        latest_as_of = current.facts["latest_as_of"]
        is_backdated = bool(as_of_iso and latest_as_of) and as_of_iso < latest_as_of
        for edition in self.editions() if is_backdated else [current]:
            is_same_run = (edition.facts["made_from"], edition.facts["as_of"]) == (
                made_from,
                as_of_iso,
            )
            if is_same_run and self.is_kept(edition):
                return edition
        if is_backdated:
            raise BackdatedRunError(
                f"{self.path} is as of {latest_as_of}, after {as_of_iso}."
            )
        return None

    def publish(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        made_from: Any,
        as_of: datetime | None = None,
        max_tables: int | None = None,
        keep_editions: int = MAX_RETAINED_EDITIONS,
        inputs: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Concurrently rebuild the tables whose inputs changed, then publish the next edition.

        ``made_from`` describes the run's inputs and settings as plain JSON values; ``inputs`` can
        narrow them per table. A table is reused from the current edition or an interrupted run if
        its inputs match. ``max_tables`` limits how many tables this call builds: if more remain,
        ``RunStoppedError`` is raised once the limit is reached.
        """
        if edition := self.finished(made_from, as_of):
            return edition
        base_edition = self.current()
        base_metadata = (
            base_edition.facts if base_edition else {"tables": {}, "latest_as_of": None}
        )
        input_hashes = {
            name: _hash_json(inputs[name] if inputs else made_from) for name in builders
        }
        reused = {
            name: table
            for name, table in base_metadata["tables"].items()
            if name in input_hashes
            and table["inputs"] == input_hashes[name]
            and self._has_files(table)
        }
        to_build = {
            name: build for name, build in builders.items() if name not in reused
        }
        log.info("Building %s and reusing %s", list(to_build), list(reused))
        tables = reused | self._build(
            to_build,
            input_hashes,
            base_edition.number + 1 if base_edition else 1,
            max_tables,
        )

        rows = [(name, name in to_build, tables[name]["n_rows"]) for name in builders]
        manifest = pa.table(
            list(zip(*rows, strict=True)), ["table_name", "rebuilt", "n_rows"]
        )
        manifest = self.spark.createDataFrame(manifest).coalesce(1)
        tables[MANIFEST], as_of_iso = (
            self._write(MANIFEST, manifest),
            as_of and as_of.isoformat(),
        )
        metadata = {
            "made_from": made_from,
            "as_of": as_of_iso,
            "latest_as_of": as_of_iso or base_metadata["latest_as_of"],
            "tables": tables,
        }
        folders = [table["folder"] for table in tables.values()]
        edition = self._store.commit(base_edition, folders, manifest.schema, metadata)
        self._serve(edition)
        self._expire(keep_editions)
        return edition

    def expired_locations(
        self, keep_editions: int = MAX_RETAINED_EDITIONS
    ) -> list[str]:
        """List folders that no retained edition references. Call only while no job is running."""
        return (
            self._store.unused_locations(keep_editions)
            + self._fixed_paths.retired_locations()
        )

    def _build(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        input_hashes: Mapping[str, str],
        edition_number: int,
        max_tables: int | None,
    ) -> dict[str, dict]:
        """Write tables and count their rows, skipping any already checkpointed for this edition."""
        checkpoints = Folder(
            self.spark, f"{self._store.path}/drafts/{edition_number:08d}"
        )
        tables = {}
        for checkpoint_file in checkpoints.names():
            name, table = json.loads(checkpoints.read_text(checkpoint_file))
            if (
                name in builders
                and table["inputs"] == input_hashes[name]
                and self._has_files(table)
            ):
                tables[name] = table

        def build_table(name: str) -> None:
            table = self._write(name, builders[name]())
            tables[name] = dict(
                table, inputs=input_hashes[name], n_rows=self._load(table).count()
            )
            checkpoints.create_text(
                f"{uuid.uuid4().hex}.json", json.dumps([name, tables[name]])
            )

        pending = [name for name in builders if name not in tables]
        run_concurrently(
            self.spark, *(partial(build_table, name) for name in pending[:max_tables])
        )
        if remaining := [name for name in pending if name not in tables]:
            raise RunStoppedError(f"The run stopped before {', '.join(remaining)}.")
        return tables

    def _write(self, name: str, df: DataFrame) -> dict[str, Any]:
        folder = uuid.uuid4().hex
        (location,) = self._store.locations([folder])
        self._made_here.add(location)
        self._writer(name, df).save(f"{location}/{name}")
        return {"folder": f"{folder}/{name}", "schema": df.schema.jsonValue()}

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        return self._store.writer(df).options(**self._write_options.get(name, {}))

    def _load(self, table: dict) -> DataFrame:
        reader = self._store.reader(StructType.fromJson(table["schema"]))
        return reader.load(self._store.locations([table["folder"]]))

    def _folder_of(self, table: dict) -> Folder:
        return Folder(self.spark, *self._store.locations([table["folder"]]))

    def _has_files(self, table: dict) -> bool:
        return self._folder_of(table).exists()

    def _serve(self, edition: TableVersion) -> None:
        """Publish an edition at the fixed paths, recovering from any interrupted attempt."""
        if self.is_kept(edition):
            folders = {
                name: table["folder"] for name, table in edition.facts["tables"].items()
            }
            metadata = {
                "edition": edition.number,
                "made_from": edition.facts["made_from"],
            }
            self._fixed_paths.show(
                folders,
                metadata,
                lambda name: self._writer(name, self.read(name, edition)),
            )

    def _expire(self, keep_editions: int) -> None:
        """Delete expired tables created by this run and log a warning for other expired tables."""
        for location in self._store.unused_locations(keep_editions):
            if location in self._made_here:
                Folder(self.spark, location).remove()
            else:
                log.warning("%s has expired and can be removed", location)


def _hash_json(value: Any) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
