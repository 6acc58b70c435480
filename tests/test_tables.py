"""Tests for output tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from barwise.errors import BarwiseError, ConcurrentWriteError, NotPublishedError
from barwise.operators import sieve
from barwise.sources.tables import CsvTable, KeyedTable, Table, open_table
from barwise.sources.workspace import chain, materialise, get_shared_dir
from tests.support import make_df


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(NotPublishedError):
        table.read()
    first = table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert table.read().count() == 3

    second = table.replace(spark.range(5))
    assert (table.read(first).count(), table.read().count()) == (3, 5)
    unused = set(table.unused_locations(keep_versions=1))
    assert unused >= set(table.locations(first.folders))
    assert unused.isdisjoint(table.locations(second.folders))


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path, monkeypatch):
    stale_writer = Table(spark, str(tmp_path))
    other_writer = Table(spark, str(tmp_path))
    monkeypatch.setattr(stale_writer, "current", lambda: None)
    other_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.replace(spark.range(2))
    assert other_writer.read().count() == 1


@pytest.mark.parametrize("max_folders", [1, 2])
def test_upserts_keep_latest_row_after_compaction(spark, tmp_path, max_folders):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time"], max_folders)
    batches = [
        [("a", 5, "kept"), ("b", 1, "old")],
        [("a", 4, "late")],
        [("b", 1, "rewritten"), ("c", 1, "new")],
        [("a", 4, "late")],
    ]
    schema = "key STRING, time INT, note STRING"
    versions = [table.upsert(make_df(spark, rows, schema)) for rows in batches]
    assert max(len(version.folders) for version in versions) == max_folders
    assert sorted(table.read().collect()) == [("a", 5, "kept"), *batches[2]]
    assert sorted(table.last_changes(versions[2]).collect()) == batches[2]


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_folders=3)
    versions = [
        table.upsert(spark.range(size).selectExpr("id", f"{batch_id} AS number"))
        for batch_id, size in enumerate([50_000, 1, 1, 1, 1, 1])
    ]
    assert list(table.versions()) == versions[::-1]
    assert {version.folders[0] for version in versions} == set(versions[0].folders)
    assert dict(table.read().groupBy("number").count().collect()) == {0: 49_999, 5: 1}


def test_partitions_are_read_compacted_and_expired_independently(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_folders=2, part="id DIV 10")
    first = table.upsert(spark.range(40).selectExpr("id", "0 AS number"))
    for batch_id in (1, 2, 3):
        change = spark.range(25, 26).selectExpr("id", f"{batch_id} AS number")
        last = table.upsert(change, delete_where=F.col("id") < 12)
    assert sorted(table.read().collect()) == [(n, 3 * (n == 25)) for n in range(12, 40)]
    assert first.folders[3] in last.folders and len(last.folders) <= 4
    files = (
        open_table(spark, str(tmp_path)).read_parts_of(spark.range(31, 33)).inputFiles()
    )
    assert {path.split("/")[-2] for path in files} == {"part=3"}


def test_intermediate_results_are_written_to_shared_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_chain_retains_only_input_and_final_result(spark):
    def double_ids(df):
        return materialise(df.selectExpr("2 * id AS id")).distinct()

    input_df = materialise(spark.range(3))
    shared_dir = Path(get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    assert sorted(chain(input_df, [double_ids] * 3).collect()) == [(0,), (8,), (16,)]
    assert len(set(shared_dir.iterdir()) - paths_before) == 1 and input_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises_error(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(BarwiseError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_csv_round_trip_preserves_special_strings_and_precision(spark, tmp_path):
    texts = [
        " ",
        "\t",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\\N",
        "null",
        "NaN",
        "\r",
        "a\0b",
        "\ufeffa",
    ]
    rows = [(text, 0.1 + 1 / (n + 3)) for n, text in enumerate(texts)] + [("x", None)]
    table = CsvTable(spark, str(tmp_path))
    table.replace(make_df(spark, rows, "text STRING, number DOUBLE"))
    assert sorted(table.read().collect()) == sorted(rows)


@pytest.mark.parametrize(("n_slots", "n_contested"), [(sieve.N_SLOTS, 12), (1, 402)])
def test_read_deduplicates_only_revised_series(
    spark, tmp_path, monkeypatch, n_slots, n_contested
):
    def deduplicate_spy(table, df):
        counts.append(df.count())
        return deduplicate(table, df)

    table = KeyedTable(
        spark, str(tmp_path), ["name", "day"], part="day DIV 10", series="name"
    )
    old = {(name, day): "old" for name in range(20) for day in range(30)}
    new = {(3, 4): "revised", (99, 15): "added"}
    for values in (old, new):
        rows = [(*key, value) for key, value in values.items()]
        table.upsert(make_df(spark, rows, "name INT, day INT, value STRING"))
    counts, deduplicate = [], KeyedTable._winners
    monkeypatch.setattr(KeyedTable, "_winners", deduplicate_spy)
    monkeypatch.setattr(sieve, "N_SLOTS", n_slots)
    actual = open_table(spark, str(tmp_path)).read().collect()
    assert sorted(actual) == sorted((*key, value) for key, value in (old | new).items())
    assert counts == [n_contested]
