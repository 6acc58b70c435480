"""A bucketed table of bars that supports per-ticker processing without an initial shuffle.

Tickers are hashed into buckets, and each bucket is one file sorted by ticker and date. Spark only
uses bucketing that is declared in the catalog, so a version is registered there just long enough
to plan its scan. The catalog table is external, so dropping it does not delete any files.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwise.errors import NoBarsError
from barwise.operators.ranking import deduplicate_by_key
from barwise.schemas import BAR_KEY
from barwise.sources.files import Folder
from barwise.sources.tables import Table, TableVersion, open_table

# One task sorts a whole bucket to write it or compute its metrics, so this bounds task memory.
BARS_PER_BUCKET = 1_000_000

_TABLE_KIND = "bucketed"


class BucketedTable(Table):
    """A table of bars bucketed by ticker. Each version's bucket count scales with its size."""

    def replace_bars(
        self, bars: DataFrame, n_bars: int, **metadata: Any
    ) -> TableVersion:
        """Overwrite the table with deduplicated ``bars``, raising ``NoBarsError`` if empty.

        ``n_bars`` is an upper bound on the row count, used to choose the number of buckets.
        """
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        parallelism = self.spark.sparkContext.defaultParallelism
        n_buckets = min(
            max(math.ceil(n_bars / BARS_PER_BUCKET), parallelism), max_buckets
        )
        previous_version = self.current()
        folder = f"{uuid.uuid4().hex}-{n_buckets}"
        # Partitions and buckets use the same hash, so each task writes exactly one bucket.
        deduplicated = deduplicate_by_key(
            bars.repartition(n_buckets, "ticker"), BAR_KEY
        )
        writer = deduplicated.write.bucketBy(n_buckets, "ticker").sortBy(BAR_KEY)
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=self._address(folder))
        if super()._load([folder], bars.schema).isEmpty():
            raise NoBarsError(
                f"There is no usable bar; {self.path} was left as it was."
            )
        return self.commit(previous_version, [folder], bars.schema, metadata)

    def _layout(self) -> dict[str, Any]:
        return {"kind": _TABLE_KIND}

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        (folder,) = folders
        n_buckets = int(folder.rpartition("-")[2])
        location = self._address(folder).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (ticker) SORTED BY (ticker, date) INTO {n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def _address(self, folder: str) -> str:
        return Folder(self.spark, *self.locations([folder])).address()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"barwise_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def open_store(spark: SparkSession, path: str) -> Table:
    """Open the bar store at ``path``, whether it is bucketed or uses another table layout."""
    version = Table(spark, path).current()
    is_bucketed = version and version.layout["kind"] == _TABLE_KIND
    return BucketedTable(spark, path) if is_bucketed else open_table(spark, path)
