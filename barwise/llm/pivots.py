"""Exact top-k inner-product search with pivot-based pruning.

Every vector's distances to a few dozen *pivots* are computed once. By the triangle inequality, the
largest difference between two vectors' pivot distances is a lower bound on the distance between
them, which with their norms gives an upper bound on their inner product. A query evaluates its
candidates in descending order of bound and stops when no bound reaches its k-th best score (Micó,
Oncina and Vidal, "A New Version of the Nearest-Neighbour Approximating and Eliminating Search
Algorithm", 1994).

Candidates are partitioned into *cells* by nearest pivot, and a cell's distance ranges bound all its
candidates at once. A query first searches one block of its own cell, then probes only the cells
that could improve on those results.

Pruning is effective on clustered vectors. On uniformly distributed high-dimensional vectors the
bounds are loose, and nearly all candidates are evaluated.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barwise.llm.ragged import Ragged, run_offsets
from barwise.operators.panel import union_all
from barwise.operators.ranking import top_per_group
from barwise.sources.workspace import materialise

N_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 4096
BLOCK_ROWS = 2**15

# Number of bounds held in memory at once, and of vector components gathered per evaluation round.
_BOUND_CELLS = 2**17
_ROUND_CELLS = 2**20
# Slack added to bounds, relative to the distances. It far exceeds float32 rounding error.
_BOUND_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


class Block(NamedTuple):
    """A batch of vectors with their ids and pivot distances."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


class BlockSearchResult(NamedTuple):
    """One block's top candidates for a batch of queries, and the number of candidates evaluated."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_evaluated: int


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has only finite components."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or return null for a non-finite vector."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite_vector(vector), quantised)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    n_pivots: int = N_PIVOTS,
    pivot_sample_size: int = PIVOT_SAMPLE_SIZE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Ties go to the smaller id. Integer vectors give
    exact integer scores, clamped to 64 bits; others give doubles. Shorter vectors are zero-padded.
    Rows with a null id or a null or non-finite vector are dropped, and rows that share an id are
    deduplicated by keeping the greatest vector. Other columns are ignored, and the result is empty
    if either input is empty.

    Pivots are chosen from ``pivot_sample_size`` candidates, which affects only performance. A task
    holds blocks of about ``block_rows`` queries and candidates, and the pivots are the only vectors
    that are broadcast.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "DOUBLE"
    )
    queries, candidates = (
        materialise(_prepare_vectors(df, numeric_type)) for df in (queries, candidates)
    )
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(pivot_sample_size).toArrow()
    pivots = select_farthest_pivots(
        _matrix(sample.sort_by("vec_id")["embedding"]).astype(float), n_pivots
    )

    @F.arrow_udf("array<double>")
    def pivot_distances(vectors: pa.Array) -> pa.Array:
        distances = distances_to(pivots, _matrix(vectors, pivots.shape[1]))
        return Ragged(
            distances.ravel(), np.arange(len(distances) + 1) * len(pivots)
        ).to_lists()

    def assign_cells(df: DataFrame) -> DataFrame:
        # Skip the first pivot (the origin), which would be nearest to all uniformly spread vectors.
        other_distances = F.slice("distances", 2, len(pivots))
        cell = F.zeroifnull(
            F.array_position(other_distances, F.array_min(other_distances))
        ).cast("int")
        with_distances = df.withColumn("distances", pivot_distances("embedding"))
        return materialise(with_distances.withColumn("cell", cell))

    queries, cells = assign_cells(queries), _Cells.of(
        assign_cells(candidates), len(pivots), block_rows
    )

    def merge_top_k(*results: DataFrame) -> DataFrame:
        return top_per_group(
            union_all(results), ["query_id"], [F.desc("score"), "vec_id"], k
        )

    initial_probes = cells.with_block(queries).withColumn("floor", F.lit(-math.inf))
    initial_top_k = materialise(
        merge_top_k(cells.search(initial_probes, k, exclude_self, numeric_type))
    )
    thresholds = initial_top_k.where(F.col("place") == k).select(
        "query_id", F.col("score").cast("double")
    )
    probes = initial_probes.drop("floor").join(
        thresholds.toDF("vec_id", "floor"), "vec_id", "left"
    )
    probes = cells.further_visits(
        probes.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
    )
    top_k = merge_top_k(
        initial_top_k.drop("place"), cells.search(probes, k, exclude_self, numeric_type)
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


@dataclass(frozen=True)
class _Cells:
    """Candidates labelled by ``cell``, with each cell's block count and pivot distance ranges.

    A *probe* (or visit) is a query row with the ``cell`` and ``block`` to search and a ``floor``,
    the score threshold that ``k`` of its results already meet.
    """

    candidates: DataFrame
    n_blocks: list[int]
    nearest: np.ndarray
    farthest: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, candidates: DataFrame, n_pivots: int, block_rows: int) -> "_Cells":
        exploded = candidates.select(
            "cell", F.posexplode("distances").alias("pivot", "distance")
        )
        aggregates = F.count("*"), F.min("distance"), F.max("distance")
        sizes, min_distances, max_distances = stats = np.zeros((3, n_pivots, n_pivots))
        for cell, pivot, *values in (
            exploded.groupBy("cell", "pivot").agg(*aggregates).collect()
        ):
            stats[:, cell, pivot] = values
        parallelism = candidates.sparkSession.sparkContext.defaultParallelism
        sizes = sizes[:, 0]
        n_blocks = np.ceil(
            sizes / np.clip(sizes.sum() / parallelism, 1, block_rows)
        ).astype(int)
        return cls(
            candidates, n_blocks.tolist(), min_distances, max_distances, block_rows
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its cell's blocks by hashing its id."""
        return df.withColumn("block", _assign_block("block", self.n_blocks))

    def further_visits(self, probes: DataFrame) -> DataFrame:
        """Expand each initial probe into one per other block that could reach its threshold."""
        min_distances = self.nearest
        max_distances = self.farthest
        is_non_empty = np.array(self.n_blocks) > 0

        @F.arrow_udf("array<int>")
        def select_probe_cells(distances: pa.Array, thresholds: pa.Array) -> pa.Array:
            bounds = _cell_bounds(
                _matrix(distances), min_distances, max_distances
            ).clip(_LONG.min)
            should_probe = ~(bounds < np.asarray(thresholds)[:, None]) & is_non_empty
            cells = should_probe.nonzero()[1].astype(np.int32)
            return Ragged.of_lengths(cells, should_probe.sum(axis=1)).to_lists()

        block_key = F.struct("cell", "block")
        blocks = F.sequence(F.lit(0), _lookup_by_cell(self.n_blocks) - 1)
        routed = probes.withColumns(
            {"home": block_key, "cell": select_probe_cells("distances", "floor")}
        )
        exploded = routed.withColumn("cell", F.explode("cell")).withColumn(
            "block", F.explode(blocks)
        )
        return exploded.where(F.col("home") != block_key).drop("home")

    def search(
        self, probes: DataFrame, k: int, exclude_self: bool, numeric_type: str
    ) -> DataFrame:
        """Return each probe's top ``k``. A candidate block is shuffled once per query block."""
        n_query_blocks = [0] * len(self.n_blocks)
        for cell, n_probes in probes.groupBy("cell").count().collect():
            probes_per_block = n_probes / max(self.n_blocks[cell], 1)
            n_query_blocks[cell] = math.ceil(probes_per_block / self.block_rows)

        def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            lengths = (
                Ragged.of_lists(t["embedding"]).lengths
                for t in (query_table, candidate_table)
            )
            width = np.append(*lengths).max()
            blocks = (
                _rows_to_block(table, width) for table in (query_table, candidate_table)
            )
            result = search_block(
                *blocks, k, exclude_self, np.asarray(query_table["floor"])
            )
            return pa.table(list(result[:3]), ["query_id", "vec_id", "score"])

        group_keys = ("cell", "block", "query_block")
        queries = probes.withColumn(
            "query_block", _assign_block("query_block", n_query_blocks)
        )
        probed_candidates = self.with_block(self.candidates).where(
            _lookup_by_cell(n_query_blocks) > 0
        )
        query_block = F.explode(
            F.sequence(F.lit(0), _lookup_by_cell(n_query_blocks) - 1)
        )
        replicated = probed_candidates.withColumn("query_block", query_block)
        schema = f"query_id BIGINT, vec_id BIGINT, score {numeric_type}"
        return (
            queries.groupBy(*group_keys)
            .cogroup(replicated.groupBy(*group_keys))
            .applyInArrow(search_group, schema)
        )


def _lookup_by_cell(values: list[int]) -> Column:
    return F.lit(values)[F.col("cell")]


def _assign_block(salt: str, n_blocks: list[int]) -> Column:
    n_cell_blocks = F.greatest(_lookup_by_cell(n_blocks), F.lit(1))
    return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), n_cell_blocks).cast("int")


def _rows_to_block(table: pa.Table, width: int) -> Block:
    vectors = _matrix(table["embedding"], width)
    distances = _matrix(table["distances"])
    return Block(np.asarray(table["vec_id"]), vectors, distances)


def _cell_bounds(
    distances: np.ndarray, min_distances: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's inner products with the vectors in each cell."""
    lower_bounds = np.zeros((len(distances), len(min_distances)))
    for query_dist, min_dist, max_dist in zip(
        distances.T, min_distances.T, max_distances.T, strict=True
    ):
        lower_bounds = np.maximum(
            lower_bounds,
            np.maximum(min_dist - query_dist[:, None], query_dist[:, None] - max_dist),
        )
    scale = np.maximum(distances.max(axis=1, keepdims=True), max_distances.max())
    return (
        distances[:, :1] ** 2 + max_distances[:, 0] ** 2 - lower_bounds**2
    ) / 2 + _BOUND_TOLERANCE * scale**2


def select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, with the origin as the first."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def distances_to(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all vector-to-pivot distances. Vectors need at least as many dimensions as pivots."""
    vectors = vectors.astype(float)
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    diffs = (vectors - pivot for pivot in pivots)
    return np.sqrt(
        np.column_stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
    )


def search_block(
    queries: Block,
    block: Block,
    k: int,
    exclude_self: bool,
    thresholds: np.ndarray | float = -np.inf,
) -> BlockSearchResult:
    """Return each query's top ``k`` candidates in a block that score at least its threshold."""
    thresholds = np.full(len(queries.ids), thresholds)
    empty = np.empty(0, np.int64)
    results = [BlockSearchResult(empty, empty, empty.astype(block.vectors.dtype), 0)]
    if len(queries.ids) and len(block.ids):
        # Normalise by the largest distance to prevent float32 overflow.
        scale = max(queries.distances.max(), block.distances.max()) or 1.0
        block_distances = np.ascontiguousarray(block.distances.T / scale, np.float32)
        batch_size = math.ceil(_BOUND_CELLS / len(block.ids))
        for start in range(0, len(queries.ids), batch_size):
            batch = Block(*(column[start : start + batch_size] for column in queries))
            bounds = (
                _score_bounds(
                    (batch.distances / scale).astype(np.float32), block_distances
                )
                * scale**2
            )
            kth_best = thresholds[start : start + batch_size]
            results.append(
                _search_with_pruning(batch, block, bounds, kth_best, k, exclude_self)
            )
    *columns, counts = zip(*results, strict=True)
    return BlockSearchResult(*map(np.concatenate, columns), sum(counts))


def _score_bounds(
    query_distances: np.ndarray, block_distances: np.ndarray
) -> np.ndarray:
    """Return upper bounds on inner products. Distances to pivot 0 (the origin) give the norms."""
    lower_bounds = np.zeros(
        (len(query_distances), block_distances.shape[1]), np.float32
    )
    diff = np.empty_like(lower_bounds)
    for query_dist, block_dist in zip(query_distances.T, block_distances, strict=True):
        np.subtract(query_dist[:, None], block_dist, out=diff)
        np.maximum(lower_bounds, np.abs(diff, out=diff), out=lower_bounds)
    upper_bounds = (
        query_distances[:, :1] ** 2 + block_distances[0] ** 2 - lower_bounds**2
    ) / 2
    return upper_bounds.astype(float) + _BOUND_TOLERANCE


def _search_with_pruning(
    queries: Block,
    block: Block,
    bounds: np.ndarray,
    kth_best: np.ndarray,
    k: int,
    exclude_self: bool,
) -> BlockSearchResult:
    """Score candidates in growing batches until each query's next bound is below its k-th best."""
    if block.vectors.dtype.kind == "i":
        bounds = bounds.clip(_LONG.min)
    order = np.argsort(-bounds, axis=1)
    max_batch_size = max(_ROUND_CELLS // max(queries.vectors.size, 1), 1)
    query_idx, candidate_idx = np.empty((2, 0), np.int64)
    top_scores = np.empty(0, block.vectors.dtype)
    active = np.flatnonzero(~(bounds.max(axis=1) < kth_best))
    offset = 0
    n_evaluated = 0
    while len(active):
        batch = order[active, offset : offset + min(max(offset, 2 * k), max_batch_size)]
        scores = _inner_products(queries.vectors[active], block.vectors, batch)
        is_match = scores >= kth_best[active, None]
        if exclude_self:
            is_match &= block.ids[batch] != queries.ids[active, None]
        query_idx = np.append(query_idx, active[is_match.nonzero()[0]])
        candidate_idx = np.append(candidate_idx, batch[is_match])
        top_scores = np.append(top_scores, scores[is_match])

        sorted_idx = np.lexsort((~block.ids[candidate_idx], top_scores, query_idx))[
            ::-1
        ]
        ranks = Ragged(sorted_idx, run_offsets(query_idx[sorted_idx])).places()
        kth = sorted_idx[ranks == k - 1]
        top_k = sorted_idx[ranks < k]
        kth_best[query_idx[kth]] = top_scores[kth]
        query_idx = query_idx[top_k]
        candidate_idx = candidate_idx[top_k]
        top_scores = top_scores[top_k]

        offset = offset + batch.shape[1]
        n_evaluated = n_evaluated + batch.size
        if offset == order.shape[1]:
            break
        active = active[bounds[active, order[active, offset]] >= kth_best[active]]
    return BlockSearchResult(
        queries.ids[query_idx], block.ids[candidate_idx], top_scores, n_evaluated
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return each query's inner products with the ``vectors`` selected by its row of ``indices``."""
    gathered = vectors.take(indices, axis=0)
    if gathered.dtype.kind == "i" and gathered.size:
        max_abs = max(float(gathered.max()), -float(gathered.min()))
        if max_abs * np.abs(queries.astype(float)).sum(axis=1).max() >= _LONG.max / 2:
            exact = (gathered.astype(object) * queries.astype(object)[:, None]).sum(
                axis=2
            )
            return exact.clip(_LONG.min, _LONG.max).astype(np.int64)
    return np.einsum("qcd,qd->qc", gathered, queries)


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    vector = F.col("embedding")
    valid = df.where(F.col("vec_id").isNotNull() & is_finite_vector(vector))
    by_id = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max(vector.cast(f"ARRAY<{numeric_type}>")).alias("embedding"))


def _matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    rows = Ragged.of_lists(lists)
    matrix = np.zeros(
        (len(lists), rows.lengths.max(initial=min_width)), rows.values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix
