"""Rank ids within each group using a bitmap index, which avoids sorting the rows.

Each group's ids form a sparse bitmap that stores only non-empty 64-bit words. Words are built per
partition and then merged. A rank directory stores the cumulative population count before each
word, so the rank of an id is that count plus the number of lower bits set in its own word
(Jacobson, "Space-efficient Static Trees and Graphs", 1989).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.sources.workspace import materialise

# Bits of the word index covered by one directory page, giving at most 4,096 entries per page.
PAGE_BITS = 12

_WORD_BITS = 6
_WORD_KEY_COLUMNS = ["group", "word"]


def with_ranks(df: DataFrame, page_bits: int = PAGE_BITS) -> DataFrame:
    """Add ``position`` (zero-based dense rank of the id in its group) and ``n_ids`` (id count).

    Requires non-null ``group`` and 64-bit ``id`` columns. Duplicate ids are counted once.
    """
    mask = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    lower_mask = F.expr("~shiftleft(-1L, CAST(id & 63 AS INT))")
    keyed = df.withColumn("word", F.shiftright("id", _WORD_BITS))
    words = materialise(
        keyed.groupBy(_WORD_KEY_COLUMNS).agg(F.bit_or(mask).alias("bits"))
    )
    min_word, max_word = words.agg(
        F.zeroifnull(F.min("word")), F.zeroifnull(F.max("word"))
    ).first()
    entries = words.withColumns(
        {"entry": F.col("word") - min_word, "n_set": _popcount(F.col("bits"))}
    )
    directory = _build_rank_directory(
        entries, (max_word - min_word).bit_length(), page_bits
    )
    position = F.col("n_before") + _popcount(F.col("bits").bitwiseAND(lower_mask))
    indexed = keyed.join(directory.hint("shuffle_hash"), _WORD_KEY_COLUMNS)
    return indexed.select(*df.columns, position.alias("position"), "n_ids")


def _popcount(bits: Column) -> Column:
    return F.bit_count(bits).cast("long")


def _build_rank_directory(
    entries: DataFrame, entry_bits: int, page_bits: int
) -> DataFrame:
    """Add ``n_before`` (bits set before each ``entry`` in its group) and ``n_ids`` (group total).

    Prefix sums are computed within each page, then recursively over the page totals. This limits
    each window partition to one page, regardless of group size or id skew.
    """
    paged = entries.withColumn("page", F.shiftright("entry", page_bits))
    page_window = Window.partitionBy("group", "page")
    prefix_sum = F.sum("n_set").over(page_window.orderBy("entry")) - F.col("n_set")
    if entry_bits <= page_bits:
        return paged.withColumns(
            {"n_before": prefix_sum, "n_ids": F.sum("n_set").over(page_window)}
        )
    pages = paged.groupBy("group", F.col("page").alias("entry")).agg(
        F.sum("n_set").alias("n_set")
    )
    parent_level = _build_rank_directory(pages, entry_bits - page_bits, page_bits)
    parent_level = parent_level.select(
        "group", F.col("entry").alias("page"), "n_before", "n_ids"
    )
    joined = paged.join(parent_level.hint("shuffle_hash"), ["group", "page"])
    return joined.withColumn("n_before", F.col("n_before") + prefix_sum)
