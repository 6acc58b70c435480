"""Bloom-style prefiltering of rows against a set of keys, without shuffling the rows.

Keys are hashed into a fixed-size bitmap, so the broadcast size is bounded for any number of keys.
Hash collisions cause false positives, so an exact match must follow, but on far fewer rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bits in the bitmap (2 MB).
N_SLOTS = 2**24


def filter_possible_matches(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Return all rows that match ``keys`` on ``key_cols`` (null-safe), plus some false positives."""
    return _filter_by_bitmap(df, keys, key_cols, "semi")


def filter_definite_non_matches(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[Column | str]
) -> DataFrame:
    """Return exactly the rows that ``filter_possible_matches`` excludes."""
    return _filter_by_bitmap(df, keys, key_cols, "anti")


def _filter_by_bitmap(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[Column | str], how: str
) -> DataFrame:
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(N_SLOTS))
    word_index = F.shiftright(slot, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_marks")) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)
