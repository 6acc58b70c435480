"""The raw price store: a long-format panel in CSV files that people and other tools can open."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.errors import BackdatedRunError, NoBarsError
from barwise.functions.numeric import finite_or_null, to_bigint_or_null
from barwise.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, PRICE_FIELDS
from barwise.settings import MAX_STORE_AGE
from barwise.sources.tables import CsvTable, TableVersion


class CsvStore(CsvTable):
    """A price panel with a fetch timestamp per version. Each file is sorted by ticker and date."""

    def fresh_version(
        self, as_of: datetime, max_age: timedelta = MAX_STORE_AGE
    ) -> TableVersion | None:
        """Return the version current at ``as_of``; ``None`` if missing or older than ``max_age``."""
        snapshot = next(
            (
                version
                for version in self.versions()
                if _get_fetched_at(version) <= as_of
            ),
            None,
        )
        return (
            snapshot
            if snapshot and as_of - _get_fetched_at(snapshot) <= max_age
            else None
        )

    def is_stale(self, as_of: datetime, max_age: timedelta = MAX_STORE_AGE) -> bool:
        """Return whether the store was missing or older than ``max_age`` at ``as_of``."""
        return self.fresh_version(as_of, max_age) is None

    def replace_bars(
        self, bars: DataFrame, fetched_at: datetime, **metadata: Any
    ) -> TableVersion:
        """Overwrite the store with ``bars``. An empty or backdated fetch raises without committing."""
        base_version = self.current()
        if base_version and fetched_at < _get_fetched_at(base_version):
            raise BackdatedRunError(
                f"{self.path} is as of {_get_fetched_at(base_version)}, after {fetched_at}."
            )
        bars = bars.select(*BAR_COLUMNS).sortWithinPartitions(*BAR_KEY)
        folders = [self.write_folder(bars)]
        if self._load(folders, bars.schema).isEmpty():
            raise NoBarsError(
                f"The vendor gave no usable bar; {self.path} was left as it was."
            )
        metadata["fetched_at"] = fetched_at.isoformat()
        return self.commit(base_version, folders, bars.schema, metadata)


def _get_fetched_at(version: TableVersion) -> datetime:
    return datetime.fromisoformat(version.facts["fetched_at"])


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and deduplicate bars from external CSV files that use the store's header.

    Volumes may be written as ``1200.0``. Rows without a close are dropped. The read fails on a
    malformed line, or on conflicting rows for one ticker and date, since there is no tiebreaker.
    """
    schema = BAR_SCHEMA.replace("volume BIGINT", "volume DOUBLE")
    raw_df = spark.read.csv(
        path, schema, header=True, mode="FAILFAST", enforceSchema=False
    )
    numeric_cols = {name: finite_or_null(F.col(name)) for name in PRICE_FIELDS}
    numeric_cols["volume"] = to_bigint_or_null(F.col("volume"))
    bars = raw_df.withColumns(numeric_cols).dropna(subset=[*BAR_KEY, "close"])
    values = F.struct(*numeric_cols)
    conflict_error = F.raise_error(
        F.concat_ws(" ", F.lit("Conflicting bars for"), *BAR_KEY)
    )
    unique_bar = F.when(F.min(values) == F.max(values), F.min(values)).otherwise(
        conflict_error
    )
    return (
        bars.groupBy(*BAR_KEY)
        .agg(unique_bar.alias("bar"))
        .select("date", "ticker", "bar.*")
    )
