"""A hidden Markov language model, trained on a full corpus and used to score its documents.

Texts are tokenised into lowercased words plus an end token; null texts are treated as empty. Hidden
states emit *symbols*: each frequent token has its own, and the rest are bucketed by suffix. Token
probabilities within a symbol use add-one smoothing, with one extra pseudocount for unseen words.

This keeps the HMM at a fixed size. The counts table covers every token in the corpus and is never
collected or broadcast. Tokens are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.llm.hmm import Hmm
from barwise.llm.ragged import Ragged, bounded_slices, text_slices
from barwise.llm.shards import (
    PARCELS_SCHEMA,
    SHARD_BYTES,
    Shards,
    Tally,
    count_shards,
    get_shard_id,
)
from barwise.llm.words import mix64, split_words
from barwise.sources.workspace import materialise

N_STATES = 16
ITERATIONS = 6
FREQUENT_TOKENS = 2048

# The low bits of a token's hash depend only on its last two bytes and give its suffix bucket.
_N_SUFFIXES = 256
_END_TOKEN = np.uint64(0)
_SYMBOL_BYTES_PER_BATCH = 2**21
_SUMS_PER_TASK = 64
_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"


@dataclass(frozen=True)
class _Alphabet:
    """HMM symbol table: suffix buckets first, followed by the ``frequent`` tokens."""

    frequent: np.ndarray
    # Sum of the add-one smoothed token counts for each symbol.
    shares: np.ndarray

    def spell(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.asarray(pc.index_in(tokens, pa.array(self.frequent)).fill_null(-1))
        suffix_ids = (tokens & (_N_SUFFIXES - 1)).astype(np.uint16)
        return np.where(
            indices < 0, suffix_ids, (indices + _N_SUFFIXES).astype(np.uint16)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` maps each training token's ``key`` to its count, ``amount``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: _Alphabet
    chain: Hmm

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Score every row of ``docs``, regardless of its id or any extra columns.

        The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``score`` (the model's log10 probability of the full text) and ``base_score``
        (a unigram baseline with add-one smoothing).
        """
        shards = Shards.of(docs.select("doc_id", "text"), shard_bytes)
        tally = Tally.exact(
            max(shards.count, math.ceil(16 * self.n_distinct / shard_bytes))
        )
        alphabet = self.alphabet
        hmm = self.chain
        total = self.n_tokens + self.n_distinct + 1

        def request_counts(rows: pa.Table) -> pa.Table:
            return tally.counts(get_shard_id(rows), hash_tokens(rows["text"]).values)

        def score_shard(rows: pa.Table, training_counts: pa.Table) -> pa.Table:
            tokens = hash_tokens(rows["text"])
            counts = tally.read(training_counts, tokens.values, default=0)
            symbols = alphabet.spell(tokens.values)
            token_log_sum = tokens.holding(np.log10(counts + 1)).reduce()
            symbol_log_sum = tokens.holding(np.log10(alphabet.shares)[symbols]).reduce()
            columns = {
                "doc_id": rows["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": tokens.holding(counts > 0).reduce(),
                "base_score": token_log_sum - tokens.lengths * math.log10(total),
                "score": hmm.log10_likelihoods(tokens.holding(symbols))
                + token_log_sum
                - symbol_log_sum,
            }
            return pa.table(columns)

        training_counts = tally.answers_from(
            self.counts, shards.apply(request_counts, PARCELS_SCHEMA)
        )
        schema = StructType(
            [shards.rows.schema["doc_id"], *StructType.fromDDL(_SCORES_SCHEMA)]
        )
        return shards.apply(score_shard, schema, training_counts)


def train_language_model(
    docs: DataFrame,
    n_states: int = N_STATES,
    iterations: int = ITERATIONS,
    frequent_tokens: int = FREQUENT_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> LanguageModel:
    """Count all tokens in the ``text`` column, then run Baum-Welch over the full corpus.

    Each text is one sequence, regardless of length. Empty input produces a model with an empty
    vocabulary that still returns finite scores.
    """
    if _N_SUFFIXES + frequent_tokens > 2**16:
        raise ValueError("There are too many frequent tokens for 16-bit symbols.")
    texts = docs.select("text")
    counts = materialise(_count_tokens(texts, shard_bytes))
    alphabet, n_tokens, n_distinct = _summarise_token_counts(counts, frequent_tokens)
    sequences = materialise(_encode_texts(texts, alphabet))
    frequencies = alphabet.shares / alphabet.shares.sum()
    hmm = Hmm.initial(frequencies, n_states)
    for _ in range(iterations if n_tokens else 0):
        expected_counts = _expected_counts(sequences, hmm)
        hmm = Hmm.from_counts(expected_counts, frequencies, n_states)
    return LanguageModel(counts, n_tokens, n_distinct, alphabet, hmm)


def hash_tokens(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return the token hashes of each text, including the end token."""
    words = split_words(texts, lower_case=True)
    data = words.texts.values
    last_idx = words.ends - 1
    suffixes = (
        data[np.maximum(last_idx - 1, words.starts)].astype(np.uint16) << 8
        | data[last_idx]
    )
    suffix_ids = mix64(np.arange(2**16, dtype=np.uint64)) & (_N_SUFFIXES - 1)
    keys = words.hashes().values & ~np.uint64(_N_SUFFIXES - 1) | suffix_ids[suffixes]
    offsets = words.offsets + np.arange(len(words.offsets))
    return Ragged(np.insert(keys, words.offsets[1:], _END_TOKEN), offsets)


def _count_tokens(texts: DataFrame, shard_bytes: int) -> DataFrame:
    tally = Tally.exact(count_shards(texts, shard_bytes))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, shard_bytes):
            yield from tally.counts(0, hash_tokens(batch["text"]).values).to_batches()

    return tally.totals(texts.mapInArrow(count_partition_tokens, PARCELS_SCHEMA))


def _summarise_token_counts(
    counts: DataFrame, frequent_tokens: int
) -> tuple[_Alphabet, int, int]:
    """Return the alphabet, the total token count and the distinct token count."""
    top = (
        counts.orderBy(F.desc("amount"), "key")
        .limit(frequent_tokens)
        .toArrow()
        .sort_by("key")
    )
    top_keys = np.asarray(top["key"])
    top_weights = np.asarray(top["amount"]) + 1
    by_suffix = counts.groupBy(F.col("key").bitwiseAND(_N_SUFFIXES - 1))
    n_tokens, n_distinct = np.zeros((2, _N_SUFFIXES), np.int64)
    for suffix_id, *totals in by_suffix.agg(F.sum("amount"), F.count("*")).collect():
        n_tokens[suffix_id], n_distinct[suffix_id] = totals
    suffix_weights = n_tokens + n_distinct + 1
    np.subtract.at(suffix_weights, top_keys & (_N_SUFFIXES - 1), top_weights)
    alphabet = _Alphabet(
        top_keys.view(np.uint64), np.concatenate([suffix_weights, top_weights])
    )
    return alphabet, int(n_tokens.sum()), int(n_distinct.sum())


def _encode_texts(texts: DataFrame, alphabet: _Alphabet) -> DataFrame:
    """Encode each text as packed symbols to avoid tokenising it again on every iteration."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens = hash_tokens(batch["text"])
            symbols = tokens.holding(alphabet.spell(tokens.values))
            yield pa.record_batch({"symbols": symbols.to_binary()})

    return texts.mapInArrow(encode_partition, "symbols BINARY")


def _expected_counts(sequences: DataFrame, hmm: Hmm) -> np.ndarray:
    """Sum expected counts across partitions, using tree aggregation to limit fan-in."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(hmm.start.size + hmm.transitions.size + hmm.emissions.size)
        for batch in batches:
            # Sequences are processed in lockstep, so batch those of similar length together.
            sizes = np.asarray(pc.binary_length(batch["symbols"]))
            longest_first = np.argsort(-sizes, kind="stable")
            for span in bounded_slices(sizes[longest_first], _SYMBOL_BYTES_PER_BATCH):
                encoded_texts = batch["symbols"].take(longest_first[span])
                total += hmm.expected_counts(Ragged.of_binary(encoded_texts, np.uint16))
        partition_id = TaskContext.get().partitionId()
        yield pa.record_batch({"counts": [total.tobytes()], "branch": [partition_id]})

    def sum_counts(rows: pa.Table) -> np.ndarray:
        counts = Ragged.of_binary(rows["counts"], np.float64).values
        return counts.reshape(len(rows), -1).sum(axis=0)

    def merge_counts(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"counts": [sum_counts(rows).tobytes()], "branch": rows["branch"][:1]}
        )

    partial_sums = sequences.mapInArrow(
        compute_partial_counts, "counts BINARY, branch BIGINT"
    )
    n_sums = sequences.rdd.getNumPartitions()
    while n_sums > _SUMS_PER_TASK:
        n_sums = math.ceil(n_sums / _SUMS_PER_TASK)
        rekeyed = partial_sums.withColumn("branch", F.col("branch") % n_sums)
        partial_sums = rekeyed.groupBy("branch").applyInArrow(
            merge_counts, partial_sums.schema
        )
    return sum_counts(partial_sums.toArrow())
