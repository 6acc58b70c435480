"""Connected components and the maximum spanning forest of a stock correlation graph.

The forest is built with Boruvka's algorithm: in each round, every node selects its strongest edge
and the selected edges are contracted, which at least halves the node count. Each round is
materialised in the shared workspace, so losing an executor costs at most one round. Rounds continue
until no edges remain, and the relabelling joins are salted to spread a giant component over many
tasks.

Edges have ``ticker_a``, ``ticker_b`` and ``correlation``. Ties are broken by ascending ticker.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.operators.components import connected_components, with_component
from barwise.operators.panel import union_all
from barwise.operators.ranking import top_per_group
from barwise.operators.skew import salted_join
from barwise.sources.workspace import materialise

EDGE_COLUMNS = ("ticker_a", "ticker_b", "correlation")


class _ContractionRound(NamedTuple):
    chosen_edges: DataFrame
    # Maps each non-root ``node`` to the ``root`` it was merged into in this round.
    merges: DataFrame


def build_maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are not already connected by stronger edges."""
    empty_edges = edges.select(*EDGE_COLUMNS).limit(0)
    return union_all(
        [
            empty_edges,
            *(contraction.chosen_edges for contraction in _contract_graph(edges)),
        ]
    )


def find_connected_groups(tickers: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ticker with its connected component's smallest ticker and size."""
    roots = connected_components(materialise(edges.select("ticker_a", "ticker_b")))
    labelled = materialise(with_component(tickers, "ticker", roots, "cluster_ticker"))
    sizes = labelled.groupBy("cluster_ticker").agg(F.count("*").alias("cluster_size"))
    with_sizes = salted_join(labelled, sizes, ["cluster_ticker"], spread_by="ticker")
    return with_sizes.select(*labelled.columns, "cluster_size")


def _strongest_first() -> list[Column]:
    return [F.desc("correlation"), F.asc("ticker_a"), F.asc("ticker_b")]


def _contract_graph(edges: DataFrame) -> Iterator[_ContractionRound]:
    endpoint_cols = {"left": F.col("ticker_a"), "right": F.col("ticker_b")}
    remaining = materialise(edges.select(*EDGE_COLUMNS).withColumns(endpoint_cols))
    endpoints = F.explode(F.array("left", "right"))
    while not remaining.isEmpty():
        incident_edges = remaining.withColumn("node", endpoints)
        strongest_edges = materialise(
            top_per_group(incident_edges, ["node"], _strongest_first(), 1)
        )
        merges = connected_components(strongest_edges.select("left", "right"))
        yield _ContractionRound(
            strongest_edges.select(*EDGE_COLUMNS).distinct(), merges
        )
        remaining = materialise(_get_inter_group_edges(remaining, merges))


def _relabel(
    df: DataFrame, column: str, merges: DataFrame, spread_by: str
) -> DataFrame:
    label_mapping = merges.select(
        F.col("node").alias(column), F.col("root").alias("renamed")
    )
    joined = salted_join(df, label_mapping, [column], spread_by, how="left")
    return joined.withColumn(column, F.coalesce("renamed", column)).select(df.columns)


def _get_inter_group_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the strongest edge between each pair of distinct components."""
    hashed = edges.withColumn("edge", F.xxhash64("left", "right"))
    relabelled = _relabel(hashed, "left", merges, spread_by="edge")
    relabelled = _relabel(relabelled, "right", merges, spread_by="edge").drop("edge")
    canonical_edges = relabelled.where(F.col("left") != F.col("right")).withColumns(
        {"left": F.least("left", "right"), "right": F.greatest("left", "right")}
    )
    return top_per_group(
        canonical_edges, ["left", "right"], _strongest_first(), 1
    ).drop("place")
