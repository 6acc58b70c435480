"""Exact BM25 top-k search over a full corpus for a set of query items, using integer arithmetic.

A single scan reduces each document to its length and its query term frequencies. Corpus statistics
are computed from those vectors. Each task then builds frequent-pattern trees from its vectors and
searches them by branch and bound, so at most ``k`` rows per item and task are shuffled.

Given ``N`` non-empty documents with ``L`` terms in total, a term with document frequency ``df`` has
IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. A document's score is the sum, over the item's
terms including repeats, of that weight times the ``Bm25.gain`` of the term frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.llm.fp_tree import FpTree, TopKDocuments, Vectors
from barwise.llm.items import Vocabulary, broadcast, iter_item_blocks
from barwise.llm.ragged import Ragged, bounded_slices, to_contiguous_array, text_slices
from barwise.llm.words import count_distinct_per_row, split_terms
from barwise.operators.panel import union_all
from barwise.operators.ranking import top_per_group
from barwise.sources.workspace import materialise

# Bytes of item text whose terms are broadcast and searched in one pass over the corpus.
BLOCK_BYTES = 4 * 2**20
# Size of each FP-tree, as the sum of its documents' distinct term counts.
TREE_TERMS = 2**20


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation and document length normalisation.

    These are the standard ``k1``, in tenths, and ``b``, in hundredths.
    """

    k1: int = 8
    b: int = 75

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return length norms: 100 for an average-length document, higher for longer ones."""
        return (
            100
            - self.b
            + (lengths.astype(object) * self.b * n_docs // n_terms).astype(np.int64)
        )

    def gain(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated frequency of terms present in a document, in millionths."""
        counts = counts.astype(np.int64)
        return 10**9 * counts // (1000 * counts + self.k1 * norms)


def top_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    tree_terms: int = TREE_TERMS,
) -> DataFrame:
    """Return each item's top ``k`` documents: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    Only positive scores are returned, and ties are broken by ascending ``doc_id``. Null or empty
    texts have no terms, long texts are not truncated, and the result is empty if either input is.
    Rows with a null id are dropped. Documents with the same id are counted and ranked separately;
    items with the same id are deduplicated, keeping the text that sorts last. Other columns are
    ignored.

    Each additional ``block_bytes`` of items requires another pass over the documents.
    """
    if k < 1 or bm25.k1 < 0 or not 0 <= bm25.b <= 100:
        raise ValueError(
            "k must be positive, k1 must not be negative, and b is from 0 to 100."
        )
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna(subset=["doc_id"])
    items = (
        items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.max("text"))
    )
    schema = (
        StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    )
    candidates = union_all(
        _search_block(docs, block, k, bm25, tree_terms, schema)
        for block in iter_item_blocks(items.toDF("item_id", "text"), block_bytes)
    )
    top_k = top_per_group(candidates, ["item_id"], [F.desc("score"), "doc_id"], k)
    return top_k.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def term_weights(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Compute integer IDF weights from document frequencies."""
    ratios = ((2 * n_docs + 2) / (2 * doc_freqs + 1)).tolist()
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _search_block(
    docs: DataFrame,
    block: pa.Table,
    k: int,
    bm25: Bm25,
    tree_terms: int,
    schema: StructType,
) -> DataFrame:
    """Return the top ``k`` documents per partition for each item in a block."""
    item_terms = split_terms(block["text"])
    vocabulary = Vocabulary.of(item_terms)
    vectors = materialise(
        _restricted_vectors(docs, broadcast(docs.sparkSession, vocabulary))
    )
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("length")).first()
    term_stats = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    doc_freqs[np.asarray(term_stats["term"])] = np.asarray(term_stats["count"])

    term_ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
    terms, query_freqs = count_distinct_per_row(vocabulary.numbers(item_terms))
    weights = query_freqs * term_weights(doc_freqs, n_docs)[terms.values]
    query_vectors = Vectors(terms.holding(term_ranks[terms.values]), weights)
    queries_bc = broadcast(
        docs.sparkSession,
        (to_contiguous_array(block["item_id"]), query_vectors, term_ranks),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, queries, ranks = queries_bc.value
        top_k = TopKDocuments(len(item_ids), k)
        for batch in batches:
            for span in bounded_slices(
                Ragged.of_lists(batch["terms"]).lengths, tree_terms
            ):
                rows = batch[span]
                norms = bm25.norms(np.asarray(rows["length"]), n_docs, n_terms)
                tree = FpTree(
                    _to_tree_paths(rows, ranks),
                    norms,
                    np.asarray(rows["doc_id"]),
                    len(ranks),
                )
                tree.search(queries, bm25.gain, top_k)
        hit_indices = top_k.scores.nonzero()
        columns = [
            item_ids.take(hit_indices[0]),
            top_k.doc_ids[hit_indices],
            top_k.scores[hit_indices],
        ]
        yield pa.record_batch(columns, schema.names)

    return vectors.where(F.size("terms") > 0).mapInArrow(search_partition, schema)


def _restricted_vectors(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each non-empty document's ``length``, in-vocabulary ``terms`` and their ``counts``."""

    def vectorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            term_ids = vocabulary.value.numbers(split_terms(batch["text"]))
            terms, counts = count_distinct_per_row(term_ids.where(term_ids.values > 0))
            columns = {
                "doc_id": batch["doc_id"],
                "length": term_ids.lengths,
                "terms": terms.to_lists(),
                "counts": terms.holding(counts.astype(np.int32)).to_lists(),
            }
            yield pa.record_batch(columns).filter(term_ids.lengths > 0)

    schema = "doc_id BIGINT, length BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
    return docs.mapInArrow(vectorise_partition, schema)


def _to_tree_paths(rows: pa.RecordBatch, term_ranks: np.ndarray) -> Vectors:
    """Replace term ids with their document frequency ranks and sort each vector by rank."""
    terms = Ragged.of_lists(rows["terms"])
    counts = Ragged.of_lists(rows["counts"]).values
    packed, _ = count_distinct_per_row(
        terms.holding(term_ranks[terms.values] << 32 | counts)
    )
    return Vectors(
        packed.holding((packed.values >> 32).astype(np.int32)),
        packed.values.astype(np.int32),
    )
