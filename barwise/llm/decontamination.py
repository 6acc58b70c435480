"""Detect and remove benchmark contamination using a broadcast hash set of the items' n-grams.

A *window* is ``window`` consecutive terms of a benchmark item, or all terms of a shorter item. Each
task hashes its documents' windows, probes the hash set, and verifies every hit term by term, so the
result is exact. Matching ignores case, spacing and ASCII punctuation. No text is shuffled.

Matching depends only on ``text``, so null ids, duplicate ids and extra columns have no effect. Null
or empty text has no words, and long text is scanned in full. An empty documents table yields no
rows, and an empty items table yields no hits. Items are deduplicated, and items that share an id
are treated as one item with all of their windows. Items with a null id still match but are omitted
from ``item_ids``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.folds import evaluate_once
from barwise.llm.items import Vocabulary, broadcast, iter_item_blocks
from barwise.llm.ragged import (
    Ragged,
    to_contiguous_array,
    lengths_to_offsets,
    ranges,
    text_slices,
)
from barwise.llm.words import Words, hash_windows, mix64, split_terms, window_starts
from barwise.sources.workspace import materialise

WINDOW = 10
MAX_CONTAMINATION_RATIO = 0.5
# Bytes of item text per broadcast. The hash set uses about eight times this in each Python worker.
BLOCK_BYTES = 16 * 2**20

_SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    report: str = "contamination",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a contamination struct column named by ``report``, replacing any column of that name.

    Its fields are ``n_words``, ``n_hit`` (words covered by a matching window), ``spans`` (``start``
    and ``end`` UTF-8 byte offsets of each run of those words) and the sorted matching ``item_ids``.
    Items are split into blocks of ``block_bytes``, and each block costs a pass over the documents.
    """
    with_report = F.col("row").withField(report, F.col("found")).alias("row")
    return (
        _scan_documents(docs, items, window, block_bytes)
        .select(with_report)
        .select("row.*")
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    max_share: float = MAX_CONTAMINATION_RATIO,
    block_bytes: int = BLOCK_BYTES,
    recheck: bool = False,
) -> DataFrame:
    """Drop rows whose matched-word ratio exceeds ``max_share`` and remove matches from the rest.

    A threshold of 0 drops every contaminated row, and 1 only removes spans. Text between spans and
    rows without hits are unchanged. If present, ``n_chars`` is recomputed for modified rows.

    If one passage is nested inside another, removing it rejoins the outer passage. ``recheck``
    rescans the modified texts and drops rows that still match, so that no benchmark window remains
    in the result.
    """
    report, row = F.col("found"), F.col("row")
    filtered = _scan_documents(docs, items, window, block_bytes).where(
        report["n_hit"] <= max_share * report["n_words"]
    )
    cleaned_row = row.withField("text", _remove_spans(row["text"], report["spans"]))
    if "n_chars" in docs.columns:
        dtype = docs.schema["n_chars"].dataType
        cleaned_row = evaluate_once(
            cleaned_row,
            lambda r: r.withField("n_chars", F.length(r["text"]).cast(dtype)),
        )
    has_hits = report["n_hit"] > 0
    cleaned = filtered.withColumn("row", F.when(has_hits, cleaned_row).otherwise(row))
    if recheck:
        modified_texts = cleaned.select(
            row, F.when(has_hits, row["text"]).alias("text")
        )
        cleaned = (
            _scan_documents(modified_texts, items, window, block_bytes)
            .where(~has_hits)
            .select("row.row")
        )
    return cleaned.select("row.*")


@dataclass(frozen=True)
class _WindowHashSet:
    """A hash set of the distinct windows of one ``width``, using separate chaining."""

    width: int
    # Start offset of each bucket's chain. The high bits of a hash select its bucket.
    chains: np.ndarray
    # Per window: its hash, its start offset in the item terms, and the items that contain it.
    hashes: np.ndarray
    firsts: np.ndarray
    holders: Ragged

    @classmethod
    def of(cls, terms: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int):
        """Build a set from the windows at ``starts`` in ``terms`` and their source ``items``."""
        ngrams = sliding_window_view(terms, width)[starts].ravel()
        encoded = (
            Ragged(ngrams, np.arange(len(starts) + 1) * width)
            .to_binary()
            .dictionary_encode()
        )
        hashes = hash_windows(_hash_integers(terms), starts, width)
        codes = np.asarray(encoded.indices)
        order = np.lexsort((codes, hashes))
        offsets = np.flatnonzero(np.diff(codes[order], prepend=-1, append=-1))
        distinct = order[offsets[:-1]]
        bucket_bits = len(distinct).bit_length() + 1
        buckets = (hashes[distinct] >> (64 - bucket_bits)).view(np.int64)
        chains = lengths_to_offsets(
            np.bincount(buckets, minlength=2**bucket_bits)
        ).astype(np.int32)
        return cls(
            width,
            chains,
            hashes[distinct],
            starts[distinct],
            Ragged(items[order], offsets),
        )

    def find(self, words: Ragged, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match offsets in ``words`` and window indices, verified against item ``terms``."""
        starts, n_known = window_starts(words, self.width).values, lengths_to_offsets(
            words.values > 0
        )
        starts = starts[n_known[starts + self.width] - n_known[starts] == self.width]
        hashes = hash_windows(_hash_integers(words.values), starts, self.width)
        buckets = (hashes >> (65 - len(self.chains).bit_length())).view(np.int64)
        probes = ranges(
            self.chains[buckets], self.chains[buckets + 1] - self.chains[buckets]
        )
        hits = probes.where(
            self.hashes[probes.values] == np.repeat(hashes, probes.lengths)
        )
        starts, item_starts = np.repeat(starts, hits.lengths), self.firsts[hits.values]
        term_matches = (
            words.values[starts + i] == terms[item_starts + i]
            for i in range(self.width)
        )
        is_match = reduce(np.logical_and, term_matches)
        return starts[is_match], hits.values[is_match]


@dataclass(frozen=True)
class WindowSet:
    """An index of all windows in a block of items, with one hash table per window width."""

    vocabulary: Vocabulary
    terms: np.ndarray
    tables: list[_WindowHashSet]
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "WindowSet":
        tokenised = split_terms(items["text"])
        vocabulary = Vocabulary.of(tokenised)
        terms = vocabulary.numbers(tokenised)
        ids = to_contiguous_array(items["item_id"]).dictionary_encode(
            null_encoding="encode"
        )
        widths = np.minimum(terms.lengths, window)
        tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            starts = ranges(
                terms.offsets[:-1], (widths == width) * (terms.lengths - width + 1)
            )
            item_indices = np.asarray(ids.indices)[starts.owners()]
            tables.append(
                _WindowHashSet.of(terms.values, starts.values, item_indices, width)
            )
        return cls(vocabulary, terms.values, tables, ids.dictionary)

    def scan(self, texts: pa.Array, prior_spans: pa.Array) -> pa.StructArray:
        """Build each text's contamination report, merging ``prior_spans`` from earlier blocks."""
        tokenised = split_terms(texts)
        words = self.vocabulary.numbers(tokenised)
        n_ids = max(len(self.item_ids), 1)
        deltas = np.zeros(len(words.values) + 1, np.int32)
        match_keys = [np.empty(0, np.int64)]

        def mark_ranges(starts: np.ndarray, ends: np.ndarray) -> None:
            deltas[starts] += 1
            deltas[ends] -= 1

        mark_ranges(*_spans_to_word_ranges(prior_spans, tokenised))
        for table in self.tables:
            starts, windows = table.find(words, self.terms)
            mark_ranges(starts, starts + table.width)
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            rows, windows = divmod(
                np.unique(rows * len(table.hashes) + windows), len(table.hashes)
            )
            begin = table.holders.offsets[windows]
            end = table.holders.offsets[windows + 1]
            item_indices = table.holders.values[ranges(begin, end - begin).values]
            match_keys.append(np.repeat(rows, end - begin) * n_ids + item_indices)

        rows, matched_items = divmod(np.unique(np.concatenate(match_keys)), n_ids)
        item_ids = self.item_ids.take(matched_items)
        offsets = np.searchsorted(
            rows[np.asarray(item_ids.is_valid())], np.arange(len(texts) + 1)
        )
        is_hit = np.cumsum(deltas[:-1]) > 0
        fields = {
            "n_words": words.lengths,
            "n_hit": np.diff(np.searchsorted(np.flatnonzero(is_hit), words.offsets)),
            "spans": _hit_byte_spans(is_hit, tokenised),
            "item_ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), item_ids.drop_null()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _hash_integers(values: np.ndarray) -> np.ndarray:
    return mix64(values.astype(np.uint64))


def _hit_byte_spans(is_hit: np.ndarray, words: Words) -> pa.Array:
    """Convert runs of matched words to byte spans relative to the start of each text."""
    in_run = np.append(is_hit, False) & np.append(False, is_hit)
    in_run[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~in_run[:-1])
    last_words = np.flatnonzero(is_hit & ~in_run[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    text_starts = np.repeat(words.texts.offsets[:-1], np.diff(offsets))
    bounds = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _spans_to_word_ranges(spans: pa.Array, words: Words) -> list[np.ndarray]:
    """Convert byte spans to half-open ranges of word indices."""
    text_starts = np.repeat(words.texts.offsets[:-1], pc.list_value_length(spans))
    bounds = pc.list_flatten(spans).flatten()
    return [
        np.searchsorted(words.starts, text_starts + np.asarray(bound))
        for bound in bounds
    ]


def _scan_documents(
    docs: DataFrame, items: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its matches from all blocks in ``found``."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = items.select("item_id", "text").distinct()
    ids_type = f"ARRAY<{items.schema['item_id'].dataType.simpleString()}>"
    empty_report = F.struct(F.array().cast(_SPANS_SCHEMA), F.array().cast(ids_type))
    df = docs.select(
        F.struct("*").alias("row"),
        empty_report.cast(
            f"STRUCT<spans: {_SPANS_SCHEMA}, item_ids: {ids_type}>"
        ).alias("found"),
    )
    for block_index, block in enumerate(iter_item_blocks(items, block_bytes)):
        scan_udf = _make_scan_udf(
            broadcast(docs.sparkSession, WindowSet.of(block, window)), ids_type
        )
        df = materialise(df) if block_index else df
        scanned = df.withColumn("new", scan_udf(F.struct("row.text", "found.spans")))
        item_ids = F.sort_array(F.array_union("found.item_ids", "new.item_ids"))
        df = scanned.select(
            "row", F.col("new").withField("item_ids", item_ids).alias("found")
        )
    return df


def _make_scan_udf(windows: Broadcast, ids_type: str):
    @F.arrow_udf(
        f"n_words BIGINT, n_hit BIGINT, spans {_SPANS_SCHEMA}, item_ids {ids_type}"
    )
    def benchmark_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in text_slices(map(pa.RecordBatch.from_struct_array, batches)):
            yield windows.value.scan(batch["text"], batch["spans"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return benchmark_hits.asNondeterministic()


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_unmatched(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0).cast("array<int>")
        ends = F.array_append(spans["start"].cast("array<int>"), F.length(data))
        segments = F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a)
        )
        return F.array_join(segments.cast("array<string>"), "")

    return evaluate_once(text.cast("binary"), concat_unmatched)
