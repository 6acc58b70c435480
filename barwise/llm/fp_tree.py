"""A frequent-pattern tree (FP-tree) of documents with branch-and-bound top-k search.

Each document is a path of its terms in descending frequency order, so similar documents share a
prefix (Han, Pei and Yin, "Mining Frequent Patterns without Candidate Generation", 2000). Each
subtree records the maximum count of every term and the minimum length norm of its documents.
Scoring these as a document gives an upper bound on the score of every document in the subtree.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from barwise.llm.ragged import Ragged, bounded_slices, ranges

# Maximum children per node. Beyond this, adjacent branches are merged into one child. A node with
# at most this many documents is a leaf.
FAN_OUT = 16

# Approximate total number of terms in a batch of queries that traverse the tree together.
_TERMS_PER_WALK = 2**16

# A term's score contribution per unit of weight, given its count and the document's length norm.
# Must be non-decreasing in the count and non-increasing in the norm.
GainFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Vectors(NamedTuple):
    """Sparse vectors: each row's distinct ``terms``, with counts or weights in ``amounts``."""

    terms: Ragged
    amounts: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        starts = self.terms.offsets[rows]
        indices = ranges(starts, self.terms.offsets[rows + 1] - starts)
        return Vectors(
            indices.holding(self.terms.values[indices.values]),
            self.amounts[indices.values],
        )


class TopKDocuments:
    """The running top ``k`` documents per query, best first. A score of 0 marks an empty slot."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.zeros((n_queries, k), np.int64)
        self.doc_ids = np.full((n_queries, k), np.iinfo(np.int64).min)
        self.n_scored = 0

    def would_take(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Check which candidates would enter each query's top k. Ties go to the smaller doc id."""
        kth_score = self.scores[query_ids, -1]
        kth_id = self.doc_ids[query_ids, -1]
        return (scores > kth_score) | ((scores == kth_score) & (doc_ids < kth_id))

    def offer(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k, given a document-by-query matrix of ``scores``."""
        self.n_scored += scores.size
        needs_update = self.would_take(query_ids, scores, doc_ids[:, None]).any(axis=0)
        if len(query_ids := query_ids[needs_update]):
            scores = np.hstack([self.scores[query_ids], scores.T[needs_update]])
            doc_ids = np.hstack(
                [self.doc_ids[query_ids], np.tile(doc_ids, (len(query_ids), 1))]
            )
            top_indices = np.lexsort((doc_ids, -scores))[:, : self.scores.shape[1]]
            self.scores[query_ids] = np.take_along_axis(scores, top_indices, 1)
            self.doc_ids[query_ids] = np.take_along_axis(doc_ids, top_indices, 1)


@dataclass
class _Node:
    """A node covering documents ``[first, end)`` in path order, with children in ``branches``.

    The other fields have one row per child, or one row per document for a leaf.
    """

    first: int
    end: int
    branches: list["_Node"] = field(default_factory=list)
    most_counts: Vectors | None = None
    least_norms: np.ndarray | None = None
    least_ids: np.ndarray | None = None


class FpTree:
    """A path-compressed FP-tree over one or more documents.

    Each document's term ids must be sorted ascending, with lower ids for more frequent terms.
    """

    def __init__(
        self, docs: Vectors, norms: np.ndarray, doc_ids: np.ndarray, n_terms: int
    ) -> None:
        paths = docs.terms.holding(docs.terms.values.astype(">u4").view(np.uint32))
        order = np.asarray(pc.sort_indices(paths.to_binary())).astype(np.int64)
        self._docs = docs.take(order)
        self._norms = norms[order]
        self._ids = doc_ids[order]
        self._n_terms = n_terms
        self._root = _Node(0, len(order))
        nodes = [self._root]
        lcp = _common_prefix_lengths(self._docs.terms)
        for node in nodes:
            if node.end - node.first > FAN_OUT:
                node.branches = [
                    _Node(*bounds) for bounds in pairwise(_branch_boundaries(node, lcp))
                ]
                nodes += node.branches
        for node in reversed(nodes):
            self._bound_branches(node) if node.branches else self._list_documents(node)

    def search(
        self, queries: Vectors, gain: GainFunction, top_k: TopKDocuments
    ) -> None:
        """Update ``top_k`` with every document that could rank in a query's top k.

        Each query first descends greedily by upper bound to a small subtree and searches it, which
        raises the pruning threshold early. It then searches the rest of the tree depth-first.
        """
        traversal = _TreeTraversal(queries, gain, top_k, self._n_terms)
        non_empty = np.flatnonzero(queries.terms.lengths)
        for batch in bounded_slices(queries.terms.lengths[non_empty], _TERMS_PER_WALK):
            traversal.dive(self._root, non_empty[batch])
            traversal.depth_first(self._root, non_empty[batch])

    def _list_documents(self, node: _Node) -> None:
        offsets = self._docs.terms.offsets[node.first : node.end + 1]
        term_slice = slice(offsets[0], offsets[-1])
        doc_slice = slice(node.first, node.end)
        terms = Ragged(self._docs.terms.values[term_slice], offsets - offsets[0])
        node.most_counts = Vectors(terms, self._docs.amounts[term_slice])
        node.least_norms, node.least_ids = self._norms[doc_slice], self._ids[doc_slice]

    def _bound_branches(self, node: _Node) -> None:
        max_counts = np.zeros(
            (len(node.branches), self._n_terms), self._docs.amounts.dtype
        )
        for row, branch in zip(max_counts, node.branches, strict=True):
            np.maximum.at(
                row, branch.most_counts.terms.values, branch.most_counts.amounts
            )
        rows, terms = max_counts.nonzero()
        offsets = np.searchsorted(rows, np.arange(len(max_counts) + 1))
        node.most_counts = Vectors(
            Ragged(terms.astype(np.int32), offsets), max_counts[rows, terms]
        )
        node.least_norms = np.array(
            [branch.least_norms.min() for branch in node.branches]
        )
        node.least_ids = np.array([branch.least_ids.min() for branch in node.branches])


class _TreeTraversal:
    """A batched search of one tree. Queries that visit the same node are scored together."""

    def __init__(
        self, queries: Vectors, gain: GainFunction, top_k: TopKDocuments, n_terms: int
    ) -> None:
        self._items = queries
        self._gain = gain
        self._leaders = top_k
        self._gains = np.zeros((FAN_OUT, n_terms), np.int64)
        self._dived_into = np.zeros(len(top_k.scores), np.int64)

    def dive(self, root: _Node, batch: np.ndarray) -> None:
        """Descend greedily by upper bound for each query and search only the subtree reached."""
        queue = [(root, batch)]
        max_docs = FAN_OUT * self._leaders.scores.shape[1]
        for node, query_ids in queue:
            if node.end - node.first > max_docs:
                best = self._scores(node, query_ids).argmax(axis=0)
                queue += [
                    (node.branches[i], query_ids[best == i]) for i in np.unique(best)
                ]
            else:
                self.depth_first(node, query_ids)
                self._dived_into[query_ids] = id(node)

    def depth_first(self, root: _Node, batch: np.ndarray) -> None:
        """Search depth-first, pruning subtrees that cannot beat a query's current k-th result."""
        stack = [(root, batch, np.iinfo(np.int64).max, 0)]
        while stack:
            node, query_ids, upper_bounds, min_doc_id = stack.pop()
            can_improve = self._leaders.would_take(query_ids, upper_bounds, min_doc_id)
            if not len(
                query_ids := query_ids[
                    can_improve & (self._dived_into[query_ids] != id(node))
                ]
            ):
                continue
            scores = self._scores(node, query_ids)
            if node.branches:
                for i in np.lexsort((~node.least_ids, scores.mean(axis=1))):
                    stack.append(
                        (node.branches[i], query_ids, scores[i], node.least_ids[i])
                    )
            else:
                self._leaders.offer(query_ids, scores, node.least_ids)

    def _scores(self, node: _Node, query_ids: np.ndarray) -> np.ndarray:
        """Return a row of upper bounds per child, or a row of scores per document for a leaf."""
        (terms, counts), queries = node.most_counts, self._items.take(query_ids)
        indices = terms.owners(), terms.values
        self._gains[indices] = self._gain(counts, node.least_norms[indices[0]])
        weighted = self._gains[: len(node.least_ids)].take(queries.terms.values, axis=1)
        weighted *= queries.amounts
        self._gains[indices] = 0
        return np.add.reduceat(weighted, queries.terms.offsets[:-1], axis=1)


def _common_prefix_lengths(paths: Ragged) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of adjacent paths."""
    lcp = np.minimum(paths.lengths[:-1], paths.lengths[1:])
    left = ranges(paths.offsets[:-2], lcp)
    right = ranges(paths.offsets[1:-1], lcp)
    mismatches = left.where(paths.values[left.values] != paths.values[right.values])
    diverging = np.flatnonzero(mismatches.lengths)
    lcp[diverging] = (
        mismatches.values[mismatches.offsets[diverging]] - paths.offsets[diverging]
    )
    return lcp


def _branch_boundaries(node: _Node, lcp: np.ndarray) -> list[int]:
    """Choose roughly evenly spaced child boundaries from the points where paths first diverge."""
    node_lcp = lcp[node.first : node.end - 1]
    split_points = node.first + 1 + np.flatnonzero(node_lcp == node_lcp.min())
    n_docs = node.end - node.first
    n_branches = min(FAN_OUT, -(-n_docs // FAN_OUT))
    targets = node.first + n_docs * np.arange(1, n_branches) // n_branches
    boundaries = split_points.take(np.searchsorted(split_points, targets), mode="clip")
    return sorted({node.first, *boundaries.tolist(), node.end})
