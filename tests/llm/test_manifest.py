"""Tests that the tiled manifest matches a reference Merkle tree and detects any change."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barwise.llm import manifest, queries
from barwise.llm.bitmap_ranks import with_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    load_sample_rows,
)
from tests.support import make_df, get_sample_dir

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def hash_parts(*parts: str | None) -> str:
    return hashlib.sha256("".join(filter(None, parts)).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return hash_parts(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)
    )


def build_reference_merkle_tree(nodes: list[str]) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root of the given nodes and an inclusion proof for each."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            sibling_index = leaf_index >> level ^ 1
            sibling = nodes[sibling_index] if sibling_index < len(nodes) else None
            proof.append({"sibling": sibling, "is_left": sibling_index % 2 == 0})
        nodes, level = [
            hash_parts(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(dict)
    for row in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: (r[0], hash_leaf(r))
    ):
        groups[row[2]].setdefault(row[0], hash_leaf(row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [build_reference_merkle_tree(list(groups[lang].values())) for lang in langs]
    root, group_proofs = build_reference_merkle_tree([subroot for subroot, _ in trees])
    return sort_rows(
        (
            doc_id,
            lang,
            position,
            leaf,
            subroot,
            root,
            leaf_proofs[position] + group_proof,
        )
        for lang, (subroot, leaf_proofs), group_proof in zip(
            langs, trees, group_proofs, strict=True
        )
        for position, (doc_id, leaf) in enumerate(groups[lang].items())
    )


def test_ranks_dense_sparse_and_boundary_ids(spark):
    rng = random.Random(5)
    ids = {
        "dense": [n for n in range(-300, 700) if rng.random() < 0.8],
        "sparse": [rng.randrange(-(2**63), 2**63) for _ in range(200)],
        "edges": [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1],
    }
    rows = [(group, n) for group in ids for n in ids[group]]
    ranked_df = with_ranks(
        make_df(spark, rng.sample(rows, len(rows)), "group STRING, id BIGINT")
    )
    expected = [
        (g, n, rank, len(ids[g])) for g in ids for rank, n in enumerate(sorted(ids[g]))
    ]
    assert collect_sorted_rows(ranked_df) == sort_rows(expected)


def test_handles_edge_case_rows_with_small_tiles_and_pages(spark):
    # The last two group keys sort in opposite orders by UTF-8 byte and by UTF-16 code unit.
    group_sizes = {
        None: 5,
        "": 1,
        "-": 2,
        "=": 4,
        "a": 16,
        "b": 17,
        "en": 70,
        "Ｚ": 3,
        "𝐀": 1,
    }
    rng = random.Random(7)
    rows = [
        (
            n,
            rng.choice([None, "", "-"]),
            lang,
            rng.choice([None, -1]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for lang, size in group_sizes.items()
        for n in rng.sample(range(-900, 900), size)
    ]
    rows += [rows[0], (*rows[1][:4], "another text"), (None, *rows[2][1:])]
    rows += [(5000, "s", "en", 1, "long " * 400_000)]
    colliding_columns = dict.fromkeys(
        ["leaf", "group", "id", "position", "tree", "root"], F.lit(1)
    )
    docs_df = make_df(spark, rows, SCHEMA).withColumns(colliding_columns)
    manifest_df = manifest.build_manifest(docs_df, tile_levels=2, page_bits=3)
    expected = build_reference_manifest(rows)
    assert collect_sorted_rows(manifest_df) == expected

    leaves = {entry[3] for entry in expected}
    verification_df = manifest.verify_rows(docs_df, manifest_df).select(
        "doc_id", "group", "verified"
    )
    assert collect_sorted_rows(verification_df) == sort_rows(
        (row[0], row[2], hash_leaf(row) in leaves) for row in rows
    )
    assert sum(hash_leaf(row) not in leaves for row in rows) == 2


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    docs_df = make_df(spark, [(7, None, "é", 0, "")], SCHEMA)
    leaf = hashlib.sha256("1:7-2:é1:00:".encode()).hexdigest()
    assert collect_sorted_rows(manifest.build_manifest(docs_df)) == [
        (7, "é", 0, leaf, leaf, leaf, [])
    ]
    assert (
        collect_sorted_rows(
            manifest.verify_rows(
                docs_df.limit(0), manifest.build_manifest(docs_df.limit(0))
            )
        )
        == []
    )


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sealed") / "manifest.parquet")
    queries.dataset_manifest(spark, get_sample_dir("sf0.01")).write.parquet(path)
    return path


def test_job_matches_reference_on_sample_data(spark, saved):
    expected = build_reference_manifest(load_sample_rows("documents", *manifest.FIELDS))
    assert collect_sorted_rows(spark.read.parquet(saved)) == expected
    assert (
        collect_sorted_rows(
            queries.dataset_changes(spark, get_sample_dir("sf0.01"), manifest_dir=saved)
        )
        == []
    )


def test_diff_detects_added_removed_and_altered_rows(spark, saved):
    rows = sorted(map(list, load_sample_rows("documents", *manifest.FIELDS)))
    langs = [row[2] for row in rows]
    rows[1][1], rows[2][3], rows[3][4], rows[4][2] = (
        None,
        rows[2][3] + 1,
        rows[3][4] + " ",
        "xx",
    )
    docs_df = make_df(spark, [*rows[1:], (-1, *rows[0][1:])], SCHEMA)
    expected = [(n, langs[n], "altered") for n in (1, 2, 3)]
    expected += [(0, langs[0], "removed"), (-1, langs[0], "added")]
    expected += [(4, langs[4], "removed"), (4, "xx", "added")]
    assert collect_sorted_rows(
        manifest.diff_against_manifest(docs_df, spark.read.parquet(saved))
    ) == sort_rows(expected)


def test_trusted_root_detects_tampering_with_both_manifest_and_rows(spark, saved):
    rows = sorted(load_sample_rows("documents", *manifest.FIELDS))
    manifest_df = spark.read.parquet(saved)
    trusted_root = build_reference_manifest(rows)[0][5]

    # Delete a row and its manifest entry. All remaining proofs still verify against the root.
    truncated_docs_df = make_df(spark, rows[1:], SCHEMA)
    truncated_manifest_df = manifest_df.where(F.col("doc_id") != rows[0][0])
    assert (
        manifest.verify_rows(
            truncated_docs_df, truncated_manifest_df, root=trusted_root
        )
        .where("NOT verified")
        .isEmpty()
    )
    with pytest.raises(
        manifest.ManifestError, match=build_reference_manifest(rows[1:])[0][5]
    ):
        manifest.diff_against_manifest(
            truncated_docs_df, truncated_manifest_df, root=trusted_root
        )

    # Deliberately corrupted test data: replace a text and forge a matching root in its entry.
    forged_docs_df = make_df(spark, [(*rows[0][:4], "another text"), *rows[1:]], SCHEMA)
    forged_manifest_df = manifest.verify_rows(forged_docs_df, manifest_df).withColumn(
        "root", F.col("folded_root")
    )
    forged_manifest_df = forged_manifest_df.select(manifest_df.columns)
    assert (
        collect_sorted_rows(
            manifest.diff_against_manifest(forged_docs_df, forged_manifest_df)
        )
        == []
    )
    expected = [(rows[0][0], rows[0][2], "altered")]
    assert (
        collect_sorted_rows(
            manifest.diff_against_manifest(
                forged_docs_df, forged_manifest_df, root=trusted_root
            )
        )
        == expected
    )
    assert manifest.compute_manifest_root(manifest_df.limit(0)) is None
