"""Tests for word splitting, shingling and corpus counts against pure-Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm.ragged import Ragged, bounded_slices
from barwise.llm.shards import PARCELS_SCHEMA, Shards, Tally, get_shard_id
from barwise.llm.words import hash_shingles, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_random_words,
    collect_sorted_rows,
    make_shingles,
    words_of,
)

texts = st.lists(
    st.none()
    | st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("aAb\0é \n\x0b\x1c", max_size=60)
)


@settings(deadline=None)
@given(texts, st.integers(1, 6))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    hashes = hash_shingles(split_words(column, lower_case=True).hashes(), width)
    expected = [make_shingles(text, width) for text in texts]
    assert hashes.lengths.tolist() == [*map(len, expected)]
    pairs = set(
        zip(
            (shingle for row in expected for shingle in row),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    words = {
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(45)
        for suffix_len in range(45)
    }
    assert len(set(split_words(pa.array([" ".join(words)])).hashes().values)) == len(
        words
    )


def test_word_hash_resists_crafted_collision():
    # Synthetic test data: these two words collide if the hash does not feed the bytes forward.
    words = pa.array(["assmzvgaaaaaaaaa nnjhdlylhlbkmfbk"])
    assert len(set(split_words(words).hashes().values)) == 2


@given(st.lists(st.integers(0, 30)))
def test_bounded_slices_cover_all_rows_and_respect_size_budget(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in bounded_slices(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes and all(sum(batch[:-1]) < 10 for batch in batches)


def test_empty_rows_sum_to_zero():
    rows = Ragged.of_lists(pa.array([[], [1, 2], None, [5], []]))
    assert rows.reduce().tolist() == [0, 3, 0, 5, 0]


def test_tally_returns_global_counts_and_preaggregates_per_shard(spark):
    rows = [
        (n, " ".join(make_random_words(n, 20, n_distinct=3000) + ["common"] * 10))
        for n in range(300)
    ]
    shards = Shards.of(make_documents_df(spark, rows), shard_bytes=2000)
    tally = Tally.exact(shards.count)

    def count_words(shard: pa.Table) -> pa.Table:
        return tally.counts(
            get_shard_id(shard), split_words(shard["text"]).hashes().values
        )

    def look_up_counts(shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        word_hashes = split_words(shard["text"]).hashes()
        counts = word_hashes.holding(
            tally.read(global_counts, word_hashes.values, default=1)
        )
        return pa.table({"doc_id": shard["doc_id"], "counts": counts.to_lists()})

    partial_counts_df = shards.apply(count_words, PARCELS_SCHEMA)
    result_df = shards.apply(
        look_up_counts,
        "doc_id BIGINT, counts ARRAY<BIGINT>",
        tally.repeats(partial_counts_df),
    )
    totals = Counter(word for _, text in rows for word in words_of(text))
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, [totals[w] for w in words_of(text)]) for n, text in rows
    )
    n_shuffled_keys = sum(
        len(keys) // 8 for (keys,) in partial_counts_df.select("keys").collect()
    )
    assert shards.count > 30 and n_shuffled_keys <= 20 * len(rows) + shards.count
