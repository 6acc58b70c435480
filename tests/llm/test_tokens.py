"""Tests that token counts and byte-level BPE match the reference tokenizer libraries."""

import hashlib
import random
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwise.llm import queries
from barwise.llm.byte_bpe import ByteBpe
from barwise.llm.merging import BoundedCache, PackedHeap, merge_pairs
from barwise.llm.perfect_hash import PerfectHash
from barwise.llm.pre_tokens import SPLIT_PATTERN, distinct_pre_tokens
from barwise.llm.token_counts import PieceModel, token_count
from barwise.llm.tokenising import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    load_sample_rows,
    load_tiktoken_encoding,
    get_tokenizer_path,
)
from tests.support import make_df, get_sample_dir

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
LONG_TEXT = "the quick, brown fox. " * 150_000
tricky_texts = st.lists(
    st.text(" \n\r\t'strevmldA1.,é▁漢  \x1c🙂", max_size=24), min_size=1
)


@pytest.fixture(scope="module")
def pieces():
    path = get_tokenizer_path(PIECES)
    return PieceModel.load(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(get_tokenizer_path(RANKS))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    n_merges, links = merge_pairs("abc", {"ab": 2, "bc": 1}.get)
    assert (n_merges, links[0], links[1]) == (1, 1, 3)
    n_merges, links = merge_pairs("aaaaa", {"aa": 0, "aaaa": 1}.get)
    assert (n_merges, links[0], links[4]) == (3, 4, 5)
    assert merge_pairs("", {}.get)[0] == 0


@given(st.lists(st.none() | st.integers(0, 99)))
def test_packed_heap_pops_smallest_entry(operations):
    heap, expected = PackedHeap(per_rank=10), []
    for entry in [*operations, *[None] * len(operations)]:
        if entry is not None:
            heap.push(entry)
            expected = sorted([*expected, entry])
        elif expected:
            assert heap.pop() == expected.pop(0)
        assert bool(heap) == bool(expected)


@pytest.mark.parametrize("syllables", [["the", "in", "er", "on", "at"], ["aa"]])
def test_encodes_long_text_without_whitespace_in_bounded_memory(pieces, bpe, syllables):
    text = "".join(random.Random(1).choices(syllables, k=20_000))
    assert next(pieces[0].count([pa.array([text])])).to_pylist() == [
        len(pieces[1].encode(text))
    ]
    (token_ids,) = next(bpe.encode_batches([pa.array([text])])).to_pylist()
    assert token_ids == load_tiktoken_encoding(RANKS).encode_ordinary(text)
    tracemalloc.start()
    try:
        merge_pairs(text.encode(), bpe.ranks.get)
        assert tracemalloc.get_traced_memory()[1] < 32 * len(text)
    finally:
        tracemalloc.stop()


def test_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MOST_ENTRIES", 3)
    cache = BoundedCache(len)
    assert [cache[b"x" * n] for n in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= BoundedCache.LONGEST_KEY


@settings(deadline=None, max_examples=300)
@given(texts=tricky_texts)
def test_counts_match_sentencepiece(pieces, texts):
    model, reference = pieces
    assert next(model.count([pa.array(texts)])).to_pylist() == [
        *map(len, reference.encode(texts))
    ]


def test_counts_tokens_in_edge_case_rows(spark, pieces):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (None, "no id"), (3, "one")]
    docs_df = make_documents_df(spark, rows, "n_tokens")
    counts_df = docs_df.select(
        "doc_id", token_count("text", get_tokenizer_path(PIECES))
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        (doc_id, len(pieces[1].encode(text or ""))) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(
                token_count("text", get_tokenizer_path(PIECES))
            )
        )
        == []
    )


def test_token_count_job(spark, pieces):
    counts = [
        (doc_id, len(text.encode()), len(pieces[1].encode(text)))
        for doc_id, text in load_sample_rows("documents", "doc_id", "text")
    ]
    expected = sort_rows((*row, row[2] > 4096) for row in counts)
    assert (
        collect_sorted_rows(queries.token_counts(spark, get_sample_dir("sf0.01")))
        == expected
    )


@settings(deadline=None)
@given(st.sets(st.binary(max_size=40), min_size=1, max_size=200), st.lists(st.binary()))
def test_perfect_hash_is_minimal_and_detects_unknown_keys(keys, probe_keys):
    keys = sorted(keys)
    table = PerfectHash.of(pa.array(keys, pa.binary()))
    assert sorted(table.positions) == list(range(len(keys)))
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert table.find(pa.array(keys + probe_keys, pa.binary())).tolist() == expected


@settings(deadline=None, max_examples=500)
@given(texts=tricky_texts)
def test_pre_tokens_match_split_pattern(bpe, texts):
    distinct_tokens, indices = distinct_pre_tokens(pa.array(texts), bpe.classes)
    actual = [
        [token.decode() for token in distinct_tokens.take(row).to_pylist()]
        for row in indices.rows()
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_code_point_classes_match_tiktoken(bpe):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    # "'s" stays a single pre-token only after a letter, a number or whitespace.
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[n::64])
        for n in range(64)
    ]
    actual = pa.concat_arrays(list(bpe.encode_batches([pa.array(texts)])))
    expected = pa.array(
        load_tiktoken_encoding(RANKS).encode_ordinary_batch(texts), actual.type
    )
    assert actual.equals(expected)


@pytest.mark.parametrize("name", [RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    tokenizer = ByteBpe.load(get_tokenizer_path(name))
    reference = load_tiktoken_encoding(name)
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (None, "no id"), (3, "one")]
    encoded_df = make_documents_df(spark, rows, "ids").withColumn(
        "ids", tokenizer.encode("text")
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        encoded_df.select("doc_id", "ids", tokenizer.decode("ids"))
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(
            make_documents_df(spark, []).select(
                tokenizer.decode(tokenizer.encode("text"))
            )
        )
        == []
    )


def test_unknown_ids_decode_to_null(spark, bpe):
    rows = enumerate([[64, 65], [], None, [64, None], [-1], [50256], [64, 10**9]])
    ids_df = make_df(spark, list(rows), "n INT, ids ARRAY<INT>")
    decoded = [
        value for _, value in collect_sorted_rows(ids_df.select("n", bpe.decode("ids")))
    ]
    assert decoded == [b"ab", b"", None, None, None, None, None]


def test_round_trip_job(spark):
    def compute_count_and_digests(text: str) -> tuple:
        token_ids = reference.encode_ordinary(text)
        hash_inputs = (" ".join(map(str, token_ids)), text)
        return len(token_ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    reference = load_tiktoken_encoding(RANKS)
    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in load_sample_rows("documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(
        queries.byte_bpe_round_trip(spark, get_sample_dir("sf0.01"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_matches_tokenizers_library(name):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in load_sample_rows("documents", "text")[:100]),
    ]
    batches = [pa.record_batch({"text": texts})] * 2
    for _, token_ids in TextEncoder(get_tokenizer_path(name)).encode(batches):
        for text, row in zip(texts, token_ids.rows(), strict=True):
            expected = reference.encode(text or "", add_special_tokens=False).ids
            np.testing.assert_array_equal(row, expected)
