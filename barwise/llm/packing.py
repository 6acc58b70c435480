"""Pack tokenised documents into training sequences of a fixed window size, with little padding.

Each document is split into full-window pieces and one remainder. Only the histogram of piece
lengths is collected to the driver. Non-negative least squares turns it into slots
(``packing_plan``), and each piece is assigned a slot by its rank among pieces of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.packing_plan import Slot, plan_slots
from barwise.llm.ragged import Ragged, ranges, run_offsets, text_slices
from barwise.llm.tokenising import ID_TYPE, TextEncoder
from barwise.sources.workspace import materialise

WINDOW = 1024
MAX_PADDING_RATIO = 0.02


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = WINDOW,
    padding_share: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece.

    Each document's token ids end with ``eos_id``; a null text yields only that token.

    The columns are ``doc_id``, ``doc_tokens``, the piece's ``start`` in the document, its
    ``length``, its ``sequence_id`` (consecutive from 0), its ``offset`` in that sequence, and its
    ``ids`` as little-endian 32-bit integers. Every input row is treated as a document, regardless
    of its id and other columns. Empty input produces no pieces.

    Padding is at most ``padding_share`` of the window in every sequence but the last: remainders
    that cannot be packed that tightly are split again. With a share of 1, a document that fits in
    a window is never split. Which pieces share a sequence depends on the input partitioning.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    pieces = _tokenise_and_split(texts, TextEncoder(tokenizer_path), eos_id, window)
    pieces = materialise(pieces, compression="zstd")
    piece_counts = materialise(_piece_counts_and_offsets(pieces))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in piece_counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    slots = np.array(plan_slots(histogram, int(padding_share * window)), np.int64)
    slots = pa.table(list(slots.reshape(-1, len(Slot._fields)).T), Slot._fields)

    # Full pieces hold most tokens but have few count rows, so they can be joined without a shuffle.
    is_full = F.col("length") == window
    join_keys = ["task", "length"]
    full_pieces = pieces.where(is_full).join(
        materialise(piece_counts.where(is_full)), join_keys
    )
    ranked = full_pieces.unionByName(
        pieces.where(~is_full).join(piece_counts, join_keys)
    )
    ranked = ranked.withColumn("rank", F.col("before") + F.col("number"))
    return _assign_positions(ranked, docs.sparkSession.createDataFrame(slots), window)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``lengths``.

    A sequence is padded to the window size unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    n = F.col("n")
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    n_bytes = (
        F.when(F.bit_count(n) == 1, n).otherwise(window).cast("int") * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        F.call_function("rpad", ids, n_bytes, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _tokenise_and_split(
    texts: DataFrame, encoder: TextEncoder, eos_id: int, window: int
) -> DataFrame:
    """Tokenise and split texts, giving pieces a zero-based ``number`` per ``task`` and length."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(window + 1, np.int64)
        for batch, ids in encoder.encode(text_slices(batches)):
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
            docs = Ragged.of_lengths(ids_with_eos, ids.lengths + 1)
            piece_indices = ranges(0, -(-docs.lengths // window))
            doc_indices = piece_indices.owners()
            starts = piece_indices.values * window
            lengths = np.minimum(docs.lengths[doc_indices] - starts, window)
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_tokens": docs.lengths[doc_indices],
                "start": starts,
                "length": lengths,
                "ids": Ragged.of_lengths(docs.values, lengths).to_binary(),
                "task": np.full(len(lengths), TaskContext.get().partitionId()),
            }
            order = np.argsort(lengths, kind="stable")
            local_ranks = (
                running_counts[lengths[order]]
                + Ragged(order, run_offsets(lengths[order])).places()
            )
            running_counts += np.bincount(lengths, minlength=window + 1)
            yield pa.record_batch(pieces).take(order).append_column(
                "number", local_ranks
            )

    return texts.mapInArrow(
        split_batches,
        "doc_id BIGINT, doc_tokens BIGINT, start BIGINT, length BIGINT, ids BINARY, task BIGINT, "
        "number BIGINT",
    )


def _piece_counts_and_offsets(pieces: DataFrame) -> DataFrame:
    """Count pieces per task and length; ``before`` is that length's total in earlier tasks."""
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    return (
        pieces.groupBy("task", "length")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )


def _assign_positions(ranked: DataFrame, slots: DataFrame, window: int) -> DataFrame:
    """Assign each piece its position, splitting any piece that crosses a sequence boundary."""
    rank = F.col("rank")
    length = F.col("length")
    position = F.col("position")
    matched = ranked.join(F.broadcast(slots), "length").where(
        (F.col("first") <= rank) & (rank < F.col("end"))
    )
    rank_in_slot = rank - F.col("first")
    run_size = F.col("side_by_side")
    positioned = matched.withColumn(
        "position",
        position
        + F.call_function("div", rank_in_slot, run_size) * window
        + rank_in_slot % run_size * length,
    )
    head_length = F.least(length, window - position % window)
    head = F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("size"))
    tail = F.struct(head_length.alias("skipped"), (length - head_length).alias("size"))
    skipped = F.col("skipped")
    size = F.col("size")
    id_bytes = ID_TYPE.itemsize
    ids = F.substring(
        "ids", (skipped * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
    )
    parts = positioned.select("*", F.inline(F.array(head, tail))).where(size > 0)
    return parts.select(
        "doc_id",
        "doc_tokens",
        (F.col("start") + skipped).alias("start"),
        size.alias("length"),
        F.call_function("div", position + skipped, F.lit(window)).alias("sequence_id"),
        ((position + skipped) % window).alias("offset"),
        ids.alias("ids"),
    )
