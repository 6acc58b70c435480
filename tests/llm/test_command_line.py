"""Tests for running the corpus jobs from the command line."""

import gzip

import pandas as pd
import pytest

from barwise import cli
from barwise.llm.queries import JOBS
from tests.llm.support import load_sample_rows
from tests.llm.test_warc import make_external_record
from tests.support import get_sample_dir


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    def run_job(*args: str) -> pd.DataFrame:
        assert cli.main([*args, "--save", str(tmp_path / "result")], JOBS) == 0
        return pd.read_parquet(tmp_path / "result")

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return run_job


def test_duplicates_share_a_fingerprint_class(run):
    result = run("fingerprint_classes", get_sample_dir("sf0.001"), "--radius", "2")
    texts = dict(load_sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    classes_by_text = result.groupby(result["doc_id"].map(texts))["class_id"]
    assert (
        len(result) == len(texts)
        and classes_by_text.nunique().max() == 1 < classes_by_text.size().max()
    )


def test_normalises_archive_directory(run, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_external_record(1, b"made up") * 2)
    )
    report = run(
        "normalise_archives", str(tmp_path), "--output-dir", str(tmp_path / "split")
    )
    assert (
        report["n_records"].tolist() == [2]
        and (tmp_path / "split" / "a.warc.gz.idx").exists()
    )
