"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata.

The model is fitted on a bounded sample of labelled documents, and then scores the full text of
every document in one pass without a shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.factorisation import FactorisationMachine, SparseRows
from barwise.llm.ragged import Ragged, ranges, text_slices
from barwise.llm.words import count_distinct_per_row, hash_shingles, split_words

MAX_EXAMPLES = 10_000
RANK = 8
STEPS = 300

_HASH_BITS = 16
_SLICE_BYTES = 2**20
# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*@^~",
    b"|<>{}[]=_/\\",
    b"\n",
    b" \t",
)
_SHINGLE_WIDTHS = (1, 2, 5)
_N_STATISTICS = 2 + len(_BYTE_CLASSES) + 2 * len(_SHINGLE_WIDTHS)
# Clip z-scores to limit the effect of statistics far outside the training distribution.
_MAX_Z_SCORE = 5
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with its standardisation parameters and metadata expressions."""

    machine: FactorisationMachine
    centre: np.ndarray
    deviation: np.ndarray
    metadata: tuple[str, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the full text. Null text is treated as empty."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in text_slices(
                map(pa.RecordBatch.from_struct_array, batches), _SLICE_BYTES
            ):
                rows = _build_sparse_rows(
                    _extract_features(batch), self.centre, self.deviation
                )
                yield pa.array(self.machine.probabilities(rows))

        text = F.col(text) if isinstance(text, str) else text
        return quality_score(
            F.struct(text.alias("text"), _hash_metadata_features(self.metadata))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
    steps: int = STEPS,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents whose ``label`` in ``labels`` is 0 or 1.

    Documents are sampled by a hash of ``doc_id``, and only their features are collected to the
    driver. ``metadata`` lists SQL expressions over ``docs``, such as column names, to use as
    categorical features; null is its own category. Null ids and labels are ignored, and multiple
    labels for an id are averaged. With no training examples, every score is 0.5. Extra columns
    not used in ``metadata`` are ignored, regardless of their names.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.avg("label"))
    )
    matched = valid_labels.toDF("doc_id", "label").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", "text", _hash_metadata_features(metadata)).join(
        F.broadcast(sample), "doc_id"
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _SLICE_BYTES):
            yield pa.record_batch(
                _extract_features(batch)
                | {"label": batch["label"], "lot": batch["lot"]}
            )

    features = texts.withColumn("lot", F.xxhash64("doc_id", "text")).mapInArrow(
        featurise,
        "words ARRAY<INT>, weights ARRAY<FLOAT>, statistics ARRAY<DOUBLE>, tags ARRAY<INT>, "
        "label DOUBLE, lot BIGINT",
    )
    # Reapply the limit, because duplicate ids can fan out the join.
    examples = features.orderBy("lot").limit(max_examples).toArrow().combine_chunks()
    statistics = Ragged.of_lists(examples["statistics"]).values.reshape(
        -1, _N_STATISTICS
    )
    statistics = statistics if len(statistics) else np.zeros((1, _N_STATISTICS))
    mean = statistics.mean(axis=0)
    stddev = statistics.std(axis=0).clip(_MIN_STDDEV)
    rows = _Examples(examples, mean, stddev)
    n_features = 2**_HASH_BITS + _N_STATISTICS + 1
    model = FactorisationMachine.fit(
        rows, np.asarray(examples["label"]), n_features, rank, steps
    )
    return QualityModel(model, mean, stddev, tuple(metadata))


class _Examples(NamedTuple):
    """Featurised training examples, converted to sparse rows lazily, one batch at a time."""

    described: pa.Table
    centre: np.ndarray
    deviation: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        return _build_sparse_rows(
            self.described.take(indices), self.centre, self.deviation
        )


def _hash_metadata_features(metadata: Sequence[str]) -> Column:
    """Hash each metadata expression and its value to a feature index."""
    hashes = (F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in metadata)
    indices = F.array(*(F.pmod(value, F.lit(2**_HASH_BITS)) for value in hashes))
    return indices.cast("array<int>").alias("tags")


def _extract_features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Extract L2-normalised hashed word features and structural statistics from each text.

    The statistics cover word count, mean word length, the fraction of bytes in each class and, for
    each shingle width, the duplicate ratios of all shingles and of the most frequent one.
    """
    words = split_words(batch["text"], lower_case=True).hashes()
    data = Ragged.of_binary(batch["text"])
    n_words = words.lengths.clip(1)
    n_bytes = data.lengths.clip(1)
    histograms = np.array([np.bincount(text, minlength=256) for text in data.rows()])
    ratios = [
        histograms[:, list(byte_class)].sum(axis=1) / n_bytes
        for byte_class in _BYTE_CLASSES
    ]
    for width in _SHINGLE_WIDTHS:
        distinct, counts = count_distinct_per_row(hash_shingles(words, width))
        duplicates = distinct.holding(counts - 1)
        ratios += [
            duplicates.reduce() / n_words,
            duplicates.reduce(np.maximum) / n_words,
        ]
    statistics = np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )

    buckets = (words.values >> (64 - _HASH_BITS)).astype(np.int32)
    hashed, counts = count_distinct_per_row(words.holding(buckets))
    weights = np.sqrt(counts / np.repeat(n_words, hashed.lengths), dtype=np.float32)
    return {
        "words": hashed.to_lists(),
        "weights": hashed.holding(weights).to_lists(),
        "statistics": _matrix_to_ragged(statistics).to_lists(),
        "tags": batch["tags"],
    }


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _build_sparse_rows(
    features: pa.Table | dict[str, pa.Array], mean: np.ndarray, stddev: np.ndarray
) -> SparseRows:
    """Assemble words, metadata, standardised statistics and a bias term into one row per text."""
    statistics = Ragged.of_lists(features["statistics"]).values.reshape(
        -1, _N_STATISTICS
    )
    z_scores = ((statistics - mean) / stddev).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    dense = np.column_stack([z_scores, np.ones(len(z_scores))])
    dense_indices = np.broadcast_to(
        2**_HASH_BITS + np.arange(dense.shape[1]), dense.shape
    )
    parts = [
        (
            Ragged.of_lists(features["words"]),
            Ragged.of_lists(features["weights"]).values,
        ),
        (Ragged.of_lists(features["tags"]), 1),
        (_matrix_to_ragged(dense_indices), dense.ravel()),
    ]
    offsets = sum(part.offsets for part, _ in parts)
    indices = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    cursors = offsets[:-1]
    for part, part_values in parts:
        dest = ranges(cursors, part.lengths).values
        indices[dest], values[dest], cursors = (
            part.values,
            part_values,
            cursors + part.lengths,
        )
    return SparseRows(Ragged(indices, offsets), values)
