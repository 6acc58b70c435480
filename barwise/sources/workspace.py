"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barwise.errors import BarwiseError
from barwise.session import with_setting
from barwise.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths materialised by the current step of ``chain``, tracked for cleanup.
_materialised_paths: ContextVar[list[str]] = ContextVar("written")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise BarwiseError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/barwise-{uuid.uuid4().hex}"


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back. The files are deleted on exit.

    This truncates the lineage in a way that survives executor loss and, unlike ``checkpoint``,
    gives the optimiser accurate size statistics for planning downstream joins. Upstream shuffle
    files are no longer needed, so they are cleaned up immediately to free disk space.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark)
    with with_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression=compression)
    Folder(spark, path).remove_at_exit()
    _materialised_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def chain(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materialising each output, and return the final result.

    Once a step's output is written, its intermediates and the previous step's output are deleted.
    """
    written_paths: list[str] = []
    token = _materialised_paths.set(written_paths)
    try:
        for step in steps:
            df = materialise(step(df))
            while len(written_paths) > 1:
                Folder(df.sparkSession, written_paths.pop(0)).remove()
    finally:
        _materialised_paths.reset(token)
    return df
