"""Merkle manifest for a dataset: a single root hash plus a short inclusion proof for each row.

A row's *leaf* is the SHA-256 of its fields, each encoded as ``-`` if null and otherwise as its byte
length, a colon and its text. Each group's leaves are ordered by ``doc_id`` and hashed pairwise (an
unpaired last node is hashed alone) up to one *subroot*. The subroots, in byte order of their groups
with null first, are reduced to the *root* in the same way. Digests are hashed as lower-case hex.

A leaf's position is the rank of its id in the group's bitmap, which avoids sorting any group. The
position determines a *tile* and a slot within it. A tile covers several tree levels, and its root
fills a slot of a tile in the next tier. Proofs are built top-down through the same tiles. Only ids
and digests are shuffled, and each task holds only its share of a group's tiles.

Null fields hash differently from empty strings, and long texts are hashed in full. Rows with a null
id are excluded. Duplicate rows produce one leaf. If different rows share a group and an id, the one
with the smallest leaf is kept and the others fail verification. Columns not listed in the fields
are ignored, and an empty table produces an empty manifest.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.errors import BarwiseError
from barwise.functions.folds import named_struct, scan_array
from barwise.llm.bitmap_ranks import PAGE_BITS, with_ranks
from barwise.operators.ranking import with_sum_below
from barwise.sources.workspace import materialise

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
GROUP_COLUMN = "lang"
TILE_LEVELS = 6


class ManifestError(BarwiseError):
    """Raised when a manifest does not match the expected root hash."""


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the leaf hash of a row."""
    values = (F.col(name).cast("string") for name in fields)
    prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _hash_concat(*(F.coalesce(field, F.lit("-")) for field in prefixed))


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof, without needing the rest of the dataset."""

    def hash_parent(node: Column, step: Column) -> Column:
        sibling = step["sibling"]
        return F.when(step["is_left"], _hash_concat(sibling, node)).otherwise(
            _hash_concat(node, sibling)
        )

    return F.aggregate(proof, leaf, hash_parent)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = GROUP_COLUMN,
    tile_levels: int = TILE_LEVELS,
    page_bits: int = PAGE_BITS,
) -> DataFrame:
    """Return each entry's ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot`` and ``root``.

    The ``proof`` column has one step per level from leaf to root: the ``sibling`` digest (null for
    an unpaired node) and ``is_left``, which is true if the sibling is the left child.
    """
    lower_tiers, upper_tiers = _build_merkle_trees(
        _build_leaves(df, fields, group_col), tile_levels, page_bits
    )
    empty_proof = (
        F.array()
        .cast("ARRAY<STRUCT<sibling: STRING, is_left: BOOLEAN>>")
        .alias("proof")
    )
    root = _tile_roots(upper_tiers[-1]).select(
        "group", "position", F.col("digest").alias("root"), empty_proof
    )
    group_proofs = _extend_proofs(upper_tiers, root, tile_levels).selectExpr(
        "id AS group", "0L AS position", "digest AS subroot", "root", "proof"
    )
    return _extend_proofs(lower_tiers, group_proofs, tile_levels).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("group") != "", F.substr("group", F.lit(2))).alias("group"),
        "position",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
    )


def compute_manifest_root(manifest: DataFrame) -> str | None:
    """Recompute the root from a manifest's leaves, or return ``None`` if it is empty.

    Stored roots and proofs are ignored. A proof shows that a row was included, but only recomputing
    the root shows that no entry has been removed.
    """
    _, upper_tiers = _build_merkle_trees(
        manifest.select("doc_id", "group", "leaf"), TILE_LEVELS, PAGE_BITS
    )
    root_row = _tile_roots(upper_tiers[-1]).first()
    return root_row and root_row["digest"]


def verify_rows(
    df: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = GROUP_COLUMN,
    root: str | None = None,
) -> DataFrame:
    """Return each row's manifest entry with its ``folded_root`` and a ``verified`` flag.

    ``folded_root`` is derived from the row's recomputed leaf and the entry's proof. It must equal
    ``root``, or the entry's stored root if none is given. A row missing from the manifest gets
    nulls and fails verification.
    """
    actual_leaves = _build_leaves(df, fields, group_col).withColumnRenamed(
        "leaf", "found"
    )
    entries = (
        manifest.withColumn("tree", _group_sort_key("group"))
        .drop("group")
        .hint("merge")
    )
    joined = actual_leaves.withColumn("tree", _group_sort_key("group")).join(
        entries, ["tree", "doc_id"], "left"
    )
    recomputed = joined.select(
        *manifest.columns, folded_root("found", "proof").alias("folded_root")
    )
    expected_root = F.col("root") if root is None else F.lit(root)
    return recomputed.withColumn(
        "verified", (F.col("folded_root") == expected_root).eqNullSafe(True)
    )


def diff_against_manifest(
    df: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_col: str = GROUP_COLUMN,
    root: str | None = None,
) -> DataFrame:
    """Return the ``doc_id``, ``group`` and ``change`` of each altered, added or removed row.

    A row that changed group is reported as removed from one and added to the other. Anyone who can
    modify the data can often modify the manifest too, so store its ``root`` separately and pass it
    here. Raises ``ManifestError`` if the manifest's leaves hash to a different root.
    """
    if root is not None and (actual_root := compute_manifest_root(manifest)) != root:
        raise ManifestError(
            f"The manifest's leaves come to the root {actual_root}, not {root}."
        )
    change_type = (
        F.when(F.col("leaf").isNull(), "added").otherwise("altered").alias("change")
    )
    unverified = verify_rows(df, manifest, fields, group_col, root).where(
        ~F.col("verified")
    )
    key_cols = ["doc_id", "group"]
    removed = manifest.select(key_cols).subtract(
        _build_leaves(df, fields, group_col).select(key_cols).distinct()
    )
    return unverified.select(*key_cols, change_type).union(
        removed.withColumn("change", F.lit("removed"))
    )


def _build_merkle_trees(
    leaves: DataFrame, tile_levels: int, page_bits: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the tile tiers over each group's leaves and those over the groups' subroots."""
    leaves = leaves.dropna(subset=["doc_id"])
    leaves = leaves.groupBy(_group_sort_key("group"), "doc_id").agg(F.min("leaf"))
    ranked = with_ranks(materialise(leaves.toDF("group", "id", "digest")), page_bits)
    lower_tiers = _build_tiers(
        ranked.withColumn("height", _tree_height(F.col("n_ids"))), tile_levels
    )

    subroots = _tile_roots(lower_tiers[-1]).select(
        F.col("group").alias("value"), "digest"
    )
    ranked_subroots = with_sum_below(
        subroots.withColumn("amount", F.lit(1).cast("long"))
    ).select(
        F.lit("").alias("group"),
        F.col("value").alias("id"),
        "digest",
        F.col("below").alias("position"),
        _tree_height(F.lit(subroots.count())).alias("height"),
    )
    return lower_tiers, _build_tiers(ranked_subroots, tile_levels)


def _hash_concat(*parts: Column) -> Column:
    """Return the SHA-256 digest of the concatenated non-null parts."""
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_leaves(df: DataFrame, fields: Sequence[str], group_col: str) -> DataFrame:
    columns = (
        F.col("doc_id").cast("long"),
        F.col(group_col).cast("string"),
        leaf_digest(fields),
    )
    return df.select(*columns).toDF("doc_id", "group", "leaf")


def _group_sort_key(group_col: str) -> Column:
    """Encode a group name as a non-null key that preserves its sort order."""
    return F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))


def _tree_height(n_nodes: Column) -> Column:
    """Return the number of levels needed to reduce ``n_nodes`` nodes to one."""
    return F.when(n_nodes > 1, F.length(F.bin(n_nodes - 1))).otherwise(0)


def _build_tiers(nodes: DataFrame, tile_levels: int) -> list[DataFrame]:
    """Build the tile tiers over each group's nodes bottom-up, ending with one tile per group.

    Each node has a ``group``, ``id``, ``digest``, ``position`` and the ``height`` of the tree
    above it. The root of a shorter tree passes through the remaining tiers unchanged.
    """
    tiers = [materialise(_build_tiles(nodes, tile_levels))]
    (height,) = tiers[0].agg(F.zeroifnull(F.max("height"))).first()
    for _ in range(math.ceil(height / tile_levels)):
        tiers.append(materialise(_build_tiles(_tile_roots(tiers[-1]), tile_levels)))
    return tiers


def _build_tiles(nodes: DataFrame, tile_levels: int) -> DataFrame:
    """Group nodes into tiles, each with its ``ids`` and digest ``levels`` from slots to root."""

    def hash_pairs(level: Column, _: Column) -> Column:
        left_indices = F.sequence(F.lit(1), F.size(level), F.lit(2))
        return F.transform(left_indices, lambda i: _hash_concat(F.slice(level, i, 2)))

    slot = (F.col("position") % 2**tile_levels).cast("int")
    slots = F.col("slots")
    nodes_by_slot = F.map_from_entries(
        F.collect_list(F.struct(slot, F.struct("id", "digest")))
    )
    tile_position = F.shiftright("position", tile_levels).alias("position")
    ordered_slots = F.transform(
        F.sequence(F.lit(0), F.size(slots) - 1), lambda i: slots[i]
    )
    n_levels = F.least("height", F.lit(tile_levels))
    parent_levels = scan_array(
        F.array_repeat(F.lit(0), n_levels), slots["digest"], hash_pairs
    )
    return (
        nodes.groupBy("group", tile_position, "height")
        .agg(nodes_by_slot.alias("slots"))
        .withColumn("slots", ordered_slots)
        .select(
            "group",
            "position",
            (F.col("height") - n_levels).alias("height"),
            slots["id"].alias("ids"),
            F.concat(F.array(slots["digest"]), parent_levels).alias("levels"),
        )
    )


def _tile_roots(tiles: DataFrame) -> DataFrame:
    root_digest = F.element_at("levels", -1)[0].alias("digest")
    return tiles.select(
        "group", F.col("position").alias("id"), root_digest, "position", "height"
    )


def _extend_proofs(
    tiers: list[DataFrame], roots: DataFrame, tile_levels: int
) -> DataFrame:
    """Extend each group root's ``proof`` down to all its nodes, propagating its other columns."""
    slot = F.col("slot")
    levels = F.col("levels")
    nodes = roots

    def build_proof_step(level: int) -> Column:
        node_index = F.shiftright(slot, level)
        sibling = F.get(F.get(levels, level), node_index.bitwiseXOR(1))
        return named_struct(sibling=sibling, is_left=node_index % 2 == 1)

    tile_proof = F.slice(
        F.array(*map(build_proof_step, range(tile_levels))), 1, F.size(levels) - 1
    )
    child_columns = {
        "position": F.shiftleft("position", tile_levels) + slot,
        "digest": levels[0][slot],
        "proof": F.concat(tile_proof, "proof"),
    }
    for tiles in reversed(tiers):
        parents = nodes.select(roots.columns).hint("shuffle_hash")
        slots = tiles.join(parents, ["group", "position"]).select(
            *roots.columns, "levels", F.posexplode("ids").alias("slot", "id")
        )
        nodes = slots.withColumns(child_columns)
    return nodes.select("id", "digest", *roots.columns)
