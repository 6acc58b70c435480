"""Kruskal's algorithm on a bounded set of edges."""

import numpy as np
import pyarrow as pa

_EDGE_SORT_KEYS = [
    ("correlation", "descending"),
    ("ticker_a", "ascending"),
    ("ticker_b", "ascending"),
]


def maximum_spanning_forest(edges: pa.Table) -> pa.Table:
    """Return the edges of the maximum spanning forest, weighted by correlation."""
    edges = edges.sort_by(_EDGE_SORT_KEYS)
    endpoints = pa.concat_arrays(
        [edges[col].combine_chunks() for col in ("ticker_a", "ticker_b")]
    )
    nodes = endpoints.dictionary_encode()
    sources, targets = nodes.indices.to_numpy().reshape(2, -1).tolist()
    parent = list(range(len(nodes.dictionary)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    forest_indices = []
    for index, (a, b) in enumerate(zip(sources, targets, strict=True)):
        if len(forest_indices) == len(parent) - 1:
            break
        if (root_a := find_root(a)) != (root_b := find_root(b)):
            parent[root_a] = root_b
            forest_indices.append(index)
    return edges.take(np.array(forest_indices, dtype=int))
