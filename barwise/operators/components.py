"""Connected components over an edge list, for graphs of any size and shape.

Iterative large-star and small-star contraction (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) turns every component into a star around its smallest id. Each task also runs
union-find on its own batch of edges, which saves iterations and leaves one edge per node and batch.
Each iteration is materialised in the shared workspace, so losing an executor costs at most one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.skew import salted_join
from barwise.session import reduce_partitions
from barwise.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edges`` has two columns of non-null ids, in either order. Duplicates and self-loops are allowed.
    """
    stars = _merge_within_batches(edges.select(F.array(*edges.columns).alias("ids")))
    while not _has_converged(stars):
        min_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "further")
        with_grandparents = salted_join(
            stars, min_roots, ["root"], spread_by="node", how="left"
        )
        roots = F.collect_set(F.coalesce("further", "root"))
        id_groups = with_grandparents.groupBy("node").agg(
            F.array_append(roots, F.col("node")).alias("ids")
        )
        stars = _merge_within_batches(id_groups.select("ids"))
    return stars.distinct()


def with_component(
    df: DataFrame, key: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of each row's ``key``, defaulting to the key."""
    joined = df.join(roots.toDF(key, output_col), key, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, key))


def _has_converged(stars: DataFrame) -> bool:
    """Check that no id has multiple roots and no root has a parent."""
    members = stars.select(F.explode(F.array("node", "root")).alias("member"), "root")
    conflict_flags = members.groupBy("member").agg(
        (F.min("root") < F.max("root")).alias("is_torn")
    )
    return reduce_partitions(conflict_flags.where("is_torn")).count() == 0


def _merge_within_batches(id_groups: DataFrame) -> DataFrame:
    """Map each id to the smallest id connected to it within its batch of ``ids`` arrays."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pc.list_flatten(batch["ids"])
            ids = members.unique().sort()
            nodes = np.asarray(pc.index_in(members, ids))
            sizes = np.asarray(pc.list_value_length(batch["ids"]))
            first_nodes = np.repeat(nodes[np.cumsum(sizes) - sizes], sizes)
            roots = _find_component_roots(len(ids), nodes, first_nodes)
            node_roots = pa.record_batch({"node": ids, "root": ids.take(roots)})
            yield node_roots.filter(roots < np.arange(len(ids)))

    id_type = id_groups.schema["ids"].dataType.elementType.simpleString()
    return materialise(
        reduce_partitions(id_groups).mapInArrow(
            merge_batches, f"node {id_type}, root {id_type}"
        )
    )


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find: link each root to a smaller neighbour, then compress paths."""
    parent = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent
