"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

import math
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from barwise.schemas import SCHEMAS
from barwise.sources.files import Folder

# About a million bars, which take twenty times their file size in memory when sorted.
FILE_BYTES_PER_TASK = 16 * 2**20

_BATCH_BYTES_PER_CORE = 256 * 2**20
_MAX_SAMPLED_FILES = 64


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current contents of an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the task count for the input files of ``df``, at ``FILE_BYTES_PER_TASK`` per task.

    With many files, the total size is extrapolated from an evenly spaced sample.
    """
    files = sorted(df.inputFiles())
    sample = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sample_bytes = sum(Folder(df.sparkSession, unquote(uri)).size() for uri in sample)
    return math.ceil(
        sample_bytes * len(files) / max(len(sample), 1) / FILE_BYTES_PER_TASK
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source.

    A backlog is processed in micro-batches sized to the cluster, so a failure loses little work.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # A file stream rejects a literal path to a single file, but a glob matches a file or a folder.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
