"""Tests that writing, normalising and reading WARC files is lossless. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from datetime import datetime
from pathlib import Path

import pytest

from barwise.errors import BarwiseError
from barwise.llm import warc
from tests.llm.support import EDGE_CASE_TEXTS, sort_rows, collect_sorted_rows
from tests.support import make_df

NOON = datetime(2024, 1, 2, 12)
PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest INT, shard INT, text INT"
# A payload that looks like the end of a record and the start of another.
EMBEDDED_WARC_TEXT = "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\ny\r\n\r\n"


def round_trip(spark, base_dir: Path, pages: list[tuple], **options):
    raw_dir = str(base_dir / "whole file")
    normalised_dir = str(base_dir / "split 100%")
    pages_df = make_df(spark, [(*page, 0, 0, 0) for page in pages], PAGE_SCHEMA)
    warc.write_archives(pages_df, raw_dir, NOON, **options)
    assert (
        collect_sorted_rows(
            warc.normalise_archives(spark, raw_dir, normalised_dir).dropna()
        )
        == []
    )
    return warc.read_archives(warc.read_index(spark, normalised_dir), normalised_dir)


def make_external_record(record_number: int, block: bytes) -> bytes:
    header_template = b"warc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:%d>\r\ncontent-length: %d"
    return (
        b"WARC/1.0\r\n"
        + header_template % (record_number, len(block))
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


def only_member(data: bytes) -> bytes:
    decompressor = zlib.decompressobj(31)
    decompressed = decompressor.decompress(data)
    assert decompressor.eof and not decompressor.unused_data
    return decompressed


@pytest.mark.parametrize("least", [0, 4])
def test_pages_round_trip_and_duplicates_become_revisits_of_max_id(
    spark, tmp_path, least
):
    pages = [
        (n, f"https://example.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS, EMBEDDED_WARC_TEXT])
    ]
    pages += [(100 + n, None, "copy") for n in range(1500)]
    pages += [
        (1599, None, "copy"),
        (100, None, "copy"),
        (None, "", "copy"),
        (None, "", "copy"),
    ]
    pages += [(-7, "a b\r\nWARC-Type: é", "long " * 3_000_000)]
    records = (
        round_trip(spark, tmp_path, pages, min_revisit_bytes=least)
        .toArrow()
        .to_pylist()
    )

    max_id_by_html = {
        html or "": page_id
        for page_id, _, html in sorted(p for p in pages if p[0] is not None)
    }
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max_id_by_html[html or ""]
        common_fields = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        is_revisit = page_id not in (None, original_id) and len(payload) >= least
        type_fields = (
            ("revisit", original_id, b"") if is_revisit else ("response", None, payload)
        )
        expected.append(common_fields + type_fields)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sort_rows(
        tuple(map(record.get, columns)) for record in records
    ) == sort_rows(expected)
    assert len({record["record_id"] for record in records}) == len(pages)
    assert {"about:blank", "a%20b%0D%0AWARC-Type:%20é"} < {
        record["url"] for record in records
    }


def test_normalise_writes_one_gzip_member_per_record_at_indexed_offsets(
    spark, tmp_path
):
    round_trip(
        spark, tmp_path, [(n, "https://example.org/", f"page {n}") for n in range(200)]
    )
    archives = list((tmp_path / "whole file").iterdir())
    assert len(archives) > 1
    for source in archives:
        target = tmp_path / "split 100%" / source.name
        data, index = (
            target.read_bytes(),
            Path(f"{target}.idx").read_text().splitlines(),
        )
        members = [
            data[e["offset"] : e["offset"] + e["length"]]
            for e in map(json.loads, index)
        ]
        assert b"".join(members) == data
        assert all(only_member(member).count(b"WARC/1.1") == 1 for member in members)
        assert b"".join(map(only_member, members)) == only_member(source.read_bytes())


def test_handles_external_and_corrupt_archives(spark, tmp_path):
    blocks = [random.Random(n).randbytes(50_000) for n in range(3)]
    stream = b"".join(make_external_record(n, block) for n, block in enumerate(blocks))
    # Some of these files are corrupted on purpose.
    files = {
        "cut": gzip.compress(stream)[:-20_000],
        "empty": gzip.compress(b""),
        "garbled": gzip.compress(make_external_record(0, blocks[0]) + b"nonsense"),
        "plain": stream,
        "uneven": gzip.compress(stream[:70_000]) + gzip.compress(stream[70_000:]),
    }
    for name, data in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    output_dir = str(tmp_path / "out")
    report = collect_sorted_rows(
        warc.normalise_archives(spark, str(tmp_path), output_dir)
    )
    outcomes = [(n_records, bool(error)) for _, n_records, error in report]
    assert outcomes == [(2, True), (0, False), (1, True), (0, True), (3, False)]
    filtered_index_df = warc.read_index(spark, output_dir).where(
        "record_id = '<urn:test:2>'"
    )
    result_df = warc.read_archives(filtered_index_df, output_dir).select(
        "archive", "record_type", "payload"
    )
    assert collect_sorted_rows(result_df) == [("uneven.warc.gz", "resource", blocks[2])]
    with pytest.raises(BarwiseError, match="not empty"):
        warc.normalise_archives(spark, str(tmp_path), output_dir)


def test_very_long_header_round_trips(spark, tmp_path):
    pages = [
        (1, "https://example.org/" + "a" * 2**21, "one"),
        (2, "https://example.org/", "two"),
    ]
    records_df = round_trip(spark, tmp_path, pages).select("page_id", "url")
    assert collect_sorted_rows(records_df) == [page[:2] for page in pages]


def test_empty_input(spark, tmp_path):
    assert collect_sorted_rows(round_trip(spark, tmp_path, [])) == []
