"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset, which is less than the period
(Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking", 2003). If
only the short n-grams (*anchors*) at those positions are hashed, two copies of a window still have
an anchor at the same relative offset, regardless of alignment. Only anchors shared by multiple
documents are expanded to their enclosing windows. There is no pairwise document comparison, so a
passage can appear in any number of documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.llm.ragged import Ragged, ranges
from barwise.llm.shards import (
    PARCELS_SCHEMA,
    SHARD_BYTES,
    Shards,
    Tally,
    reduce_by_key,
    get_shard_id,
)
from barwise.llm.words import (
    Words,
    count_distinct_per_row,
    hash_windows,
    split_words,
    window_starts,
)

WINDOW_WORDS = 13

_REPORT_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def difference_cover(period: int) -> list[int]:
    """Return a small set of residues whose pairwise differences cover all residues mod ``period``.

    Starts from the first ``step`` integers and the multiples of ``step``, where ``step`` is about
    the square root of the period, then greedily drops redundant residues.
    """

    def is_cover(residues: list[int]) -> bool:
        return len({(a - b) % period for a in residues for b in residues}) == period

    step = math.isqrt(period - 1) + 1
    cover = sorted({n % period for n in (*range(step), *range(0, period + step, step))})
    for residue in cover[::-1]:
        if is_cover(candidate := [other for other in cover if other != residue]):
            cover = candidate
    return cover


@dataclass(frozen=True)
class _Anchors:
    """Selects positions to hash so that identical windows of ``window`` words share an anchor."""

    window: int
    # Boolean mask of the residues modulo the period that are in the cover.
    in_cover: np.ndarray

    def find(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the start indices and hashes of each text's anchors."""
        period = len(self.in_cover)
        width = self.window - period + 1
        starts = window_starts(words, width)
        is_anchor = np.resize(self.in_cover, words.lengths.max(initial=0))
        starts = starts.where(is_anchor[starts.places()])
        return starts, hash_windows(words.values, starts.values, width)

    def extend(self, words: Ragged, anchors: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the start indices and hashes of each text's windows containing any of ``anchors``."""
        has_anchor = np.zeros(len(words.values), bool)
        for offset in range(len(self.in_cover)):
            has_anchor[np.maximum(anchors - offset, 0)] = True
        starts = window_starts(words, self.window)
        starts = starts.where(has_anchor[starts.values])
        return starts, hash_windows(words.values, starts.values, self.window)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    period: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    report: str = "passages",
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs under a lower ``doc_id``.

    All rows and columns are preserved, and a struct column named by ``report`` is added, replacing
    any existing column of that name. It holds ``n_words`` before removal, ``n_removed``, and the
    ``removed`` spans as zero-based, end-exclusive word indices. Each span is removed along with its
    trailing whitespace; the remaining text is unchanged, and null text stays null. Empty input
    produces empty output.

    Windows are matched against the original input by 64-bit hashes of their unnormalised words.
    Rows with the same id are not deduplicated against each other, and null ids sort last. A longer
    ``period`` gives fewer but shorter anchors; by default an anchor is half a window long.
    """
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError("The period must be from 1 to the window's length.")
    anchors = _Anchors(window, np.isin(np.arange(period), difference_cover(period)))
    docs = docs.drop(report)
    passthrough = F.struct("*").withField("text", F.lit(""))
    packed = docs.select(F.col("doc_id").cast("long"), "text", passthrough.alias("row"))
    shards = Shards.of(packed, shard_bytes)
    anchor_tally = Tally.compact(shards.count)
    window_tally = Tally.exact(shards.count)

    def count_anchors(rows: pa.Table) -> pa.Table:
        starts, hashes = anchors.find(split_words(rows["text"]).hashes())
        distinct_hashes, _ = count_distinct_per_row(starts.holding(hashes))
        return anchor_tally.counts(get_shard_id(rows), distinct_hashes.values)

    def find_candidate_windows(
        rows: pa.Table, words: Ragged, shared_anchors: pa.Table
    ) -> tuple:
        starts, hashes = anchors.find(words)
        is_shared = anchor_tally.read(shared_anchors, hashes, default=1) > 1
        starts, hashes = anchors.extend(words, starts.values[is_shared])
        doc_ids = np.asarray(rows["doc_id"].fill_null(np.iinfo(np.int64).max))
        return starts.values, hashes, np.repeat(doc_ids, starts.lengths)

    def compute_min_doc_ids(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        _, hashes, doc_ids = find_candidate_windows(
            rows, split_words(rows["text"]).hashes(), shared_anchors
        )
        return window_tally.minima(get_shard_id(rows), hashes, doc_ids)

    def deduplicate_shard(
        rows: pa.Table, shared_anchors: pa.Table, min_doc_ids: pa.Table
    ) -> pa.Table:
        words = split_words(rows["text"])
        starts, hashes, doc_ids = find_candidate_windows(
            rows, words.hashes(), shared_anchors
        )
        _, local_min_ids, group_indices = reduce_by_key(hashes, doc_ids, np.minimum)
        global_min_ids = window_tally.read(
            min_doc_ids, hashes, default=local_min_ids[group_indices]
        )
        return _remove_windows(rows, words, starts[global_min_ids < doc_ids], window)

    shared_anchors = anchor_tally.repeats(shards.apply(count_anchors, PARCELS_SCHEMA))
    min_doc_ids = window_tally.lower_minima(
        shards.apply(compute_min_doc_ids, PARCELS_SCHEMA, shared_anchors)
    )
    report_schema = StructType.fromDDL(_REPORT_SCHEMA)
    schema = StructType([packed.schema["row"], packed.schema["text"], *report_schema])
    deduplicated = shards.apply(deduplicate_shard, schema, shared_anchors, min_doc_ids)
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row"),
        F.struct(*report_schema.names).alias("findings"),
    ).select("row.*", F.col("findings").alias(report))


def _remove_windows(
    rows: pa.Table, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows at the ascending word indices ``starts`` and report the removed spans."""
    window_rows = np.searchsorted(words.offsets, starts, side="right") - 1
    breaks = np.ones(len(starts) + 1, bool)
    breaks[1:-1] = (np.diff(starts) > window) | (np.diff(window_rows) > 0)
    span_starts = starts[breaks[:-1]]
    span_ends = starts[breaks[1:]] + window
    span_rows = window_rows[breaks[:-1]]
    spans = Ragged(
        span_ends - span_starts,
        np.searchsorted(span_rows, np.arange(rows.num_rows + 1)),
    )

    data = words.texts
    next_word_starts = np.append(words.starts, len(data.values))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word_starts, data.offsets[span_rows + 1])
    keep_mask = np.ones(len(data.values), bool)
    keep_mask[ranges(byte_starts, byte_ends - byte_starts).values] = False
    n_bytes = data.lengths - spans.holding(byte_ends - byte_starts).reduce()
    texts = (
        Ragged.of_lengths(data.values[keep_mask], n_bytes).to_binary().view(pa.string())
    )

    row_offsets = words.offsets[span_rows]
    removed = pa.StructArray.from_arrays(
        [span_starts - row_offsets, span_ends - row_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "row": rows["row"],
            "text": pc.if_else(rows["text"].is_valid(), texts, None),
            "n_words": np.diff(words.offsets),
            "n_removed": spans.reduce(),
            "removed": spans.holding(removed).to_lists(),
        }
    )
