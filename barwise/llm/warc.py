"""Write WARC archives, make them splittable, and read them through an index.

An archive stored as a single gzip stream must be read sequentially by one task. The normaliser
decompresses it once, writes each record as a separate gzip member, and stores the member offsets
in a sidecar index, giving any number of tasks random access to the records.

Tasks access files through PyArrow, so folders must be on a filesystem that both Spark and PyArrow
support. Files are renamed into place only when complete, and a retried task writes the same bytes.
"""

import gzip
import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwise.errors import BarwiseError
from barwise.llm.ragged import bounded_slices
from barwise.llm.shards import Shards, get_shard_id
from barwise.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    payload_digest,
    read_records,
)
from barwise.operators.skew import salted_join
from barwise.sources.files import Folder, arrow_path
from barwise.sources.workspace import materialise

ARCHIVE_BYTES = 32 * 2**20
COMPRESSION_LEVEL = 6
INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, size BIGINT, record_id STRING, url STRING"
_RECORDS_SCHEMA = """
    archive STRING, offset BIGINT, record_id STRING, record_type STRING, url STRING, page_id BIGINT,
    refers_to BIGINT, payload_bytes BIGINT, payload_digest STRING, payload BINARY"""
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to single-stream gzip archives.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the rest as revisits that refer to it. Rows tied on that id and rows with a null id are all
    responses. A null URL becomes ``about:blank``. Other columns are ignored, and empty input writes
    no archives. ``folder`` must be empty. Returns each ``archive`` with its ``n_records``.
    """
    folder = _prepare_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("text")
    rows = pages.select(F.col("page_id").cast("long").alias("doc_id"), "url", payload)
    shards = Shards.of(rows, archive_bytes)
    shards = Shards(
        shards.rows.withColumn("digest", F.unhex(F.sha2("text", 256))), shards.count
    )
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shard(rows: pa.Table, revisits: pa.Table) -> pa.Table:
        original_ids = {
            (r["doc_id"], r["digest"]): r["original"] for r in revisits.to_pylist()
        }
        name = f"pages-{get_shard_id(rows):06d}.warc.gz"
        rows = rows.sort_by(
            [(column, "ascending") for column in ("doc_id", "digest", "url")]
        )
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        previous_key = None
        with _atomic_write(f"{folder}/{name}") as file:
            for row_index, row in enumerate(rows.to_pylist()):
                key = (row["doc_id"], row["digest"])
                record = _build_page_record(
                    row,
                    original_ids.get(key),
                    warc_date,
                    row_index * (key == previous_key),
                )
                file.write(compressor.compress(record.to_bytes()))
                previous_key = key
            file.write(compressor.flush())
        return pa.table({"archive": [name], "n_records": [rows.num_rows]})

    revisits = _find_revisits(shards.rows, min_revisit_bytes)
    return materialise(
        shards.apply(write_shard, "archive STRING, n_records BIGINT", revisits)
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` with one gzip member per record, and index it.

    Record bytes and order are preserved regardless of the input's member boundaries, and each task
    holds one record in memory at a time. ``target`` must be empty. Returns each ``archive`` with
    its ``n_records`` and any ``error``. For a corrupt archive, the complete records before the
    corruption are kept.
    """
    target = _prepare_empty_folder(spark, target)
    schema = "archive STRING, n_records BIGINT, error STRING"
    if not Folder(spark, source).names():
        return spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalise_archive(unquote(path), target, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(source)
    )
    return materialise(files.select("path").mapInArrow(normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``archive``, ``offset``, ``length``, uncompressed ``size``, id and ``url``."""
    if not Folder(spark, folder).names():
        return spark.createDataFrame([], _INDEX_SCHEMA)
    options = {"pathGlobFilter": f"*{INDEX_SUFFIX}", "mode": "FAILFAST"}
    return spark.read.schema(_INDEX_SCHEMA).options(**options).json(folder)


def read_archives(
    index: DataFrame, folder: str, task_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Read the records listed in a folder's ``index``. Filter the index to read a subset.

    Each row has ``archive``, ``offset``, ``record_id``, ``record_type``, ``url`` and ``payload``,
    plus ``page_id`` and ``refers_to`` when present in the header. ``payload_bytes`` and
    ``payload_digest`` are computed from the payload, except for revisits, where they come from the
    headers and describe the original payload.
    """
    folder = Folder(index.sparkSession, folder).address()
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(np.asarray(batch["size"]), _BATCH_BYTES):
                records = _read_members(folder, batch[row_slice].to_pylist())
                yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    # The index is much smaller than the data it points to, so size partitions by record bytes.
    members = index.select("archive", "offset", "length", "size")
    n_partitions = math.ceil(
        (members.agg(F.sum("length")).first()[0] or 0) / task_bytes
    )
    n_partitions = max(n_partitions, index.sparkSession.sparkContext.defaultParallelism)
    offset_bucket = F.floor(F.col("offset") / (task_bytes / 8))
    partitioned = members.repartition(n_partitions, "archive", offset_bucket)
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``shard``, id, ``digest`` and ``original`` id of pages with duplicate payloads."""
    is_eligible = F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    digests = materialise(pages.where(is_eligible).select("shard", "doc_id", "digest"))
    original_id = F.max("doc_id").alias("original")
    groups = digests.groupBy("digest").agg(original_id, F.count("*").alias("n"))
    duplicates = salted_join(
        digests, groups.where(F.col("n") > 1), ["digest"], spread_by="doc_id"
    )
    return duplicates.where(F.col("doc_id") < F.col("original")).drop("n")


def _build_page_record(
    page: dict, original_id: int | None, warc_date: str, duplicate_index: int
) -> Record:
    """Build a response or revisit record. ``duplicate_index`` gives duplicate rows unique ids."""

    def make_record_id(page_id: int | None, duplicate_index: int = 0) -> str:
        name = f"{page_id}/{page['digest'].hex()}/{duplicate_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["text"]
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["doc_id"], duplicate_index),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["doc_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original_id is None:
        return Record.of(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "WARC-Refers-To-Page-ID": original_id,
    }
    return Record.of(fields | revisit_fields, http_header)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    """Rewrite one archive. The index is committed last so it never points to a partial file."""
    name = source.rpartition("/")[2]
    fs, path = arrow_path(source)
    summary = {"archive": name, "n_records": 0, "error": None}
    offset = 0
    with (
        fs.open_input_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        _atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{target}/{name}") as archive,
    ):
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                record_bytes = record.to_bytes()
                member = zlib.compress(record_bytes, level, _GZIP_FORMAT)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    "size": len(record_bytes),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                summary["n_records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            summary["error"] = str(exc)
    return summary


def _read_members(folder: str, members: list[dict]) -> Iterator[dict]:
    for name, archive_members in groupby(members, key=lambda member: member["archive"]):
        fs, path = arrow_path(f"{folder}/{name}")
        with fs.open_input_file(path) as file:
            buffer_start, buffer = 0, b""
            for member in archive_members:
                offset, length = member["offset"], member["length"]
                if not buffer_start <= offset <= buffer_start + len(buffer) - length:
                    buffer_start, buffer = offset, file.read_at(
                        max(length, _BUFFER_BYTES), offset
                    )
                compressed = buffer[
                    offset - buffer_start : offset - buffer_start + length
                ]
                (record,) = read_records(
                    io.BytesIO(zlib.decompress(compressed, _GZIP_FORMAT))
                )
                yield member | _record_to_row(record)


def _record_to_row(record: Record) -> dict:
    def parse_long(text: str | None) -> int | None:
        is_long = (
            text
            and re.fullmatch(r"-?[0-9]{1,19}", text)
            and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_long else None

    get_field, (http_headers, payload) = record.fields.get, record.http_parts()
    if get_field("warc-type") == "revisit":
        size = parse_long(http_headers.get("content-length"))
        digest = get_field("warc-payload-digest", "").partition(":")[2] or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "url": get_field("warc-target-uri"),
        "page_id": parse_long(get_field("warc-page-id")),
        "refers_to": parse_long(get_field("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _prepare_empty_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise BarwiseError(
            f"{path} is not empty, and its files would mix with the new archives."
        )
    return folder.address()


@contextmanager
def _atomic_write(address: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it on success."""
    fs, path = arrow_path(address)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
