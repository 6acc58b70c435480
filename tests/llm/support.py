"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import base64
import os
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from barwise.llm.pre_tokens import SPLIT_PATTERN
from tests.support import make_df, get_sample_dir

# Synthetic test data: texts that are null, blank, duplicated, or hard to tokenize and encode.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one",
    "  two   words  ",
    "Ünïcödé ÉÀ no break em\u0085next\x1cfile\x00nul",
    "漢字かな 🙂🙂 é \U0010fffd ▁ ▁▁a a▁ b",
    "it's 'll we're''ve I'M 'd x'",
    "<s> a</s> <unk> <0x41> <|endoftext|> b<|endoftext|>",
    "line\r\n\r\n  indented\n\n\n\ttab 12345 ٣٤ ½",
    "a" * 3000 + " " * 100 + "ab" * 1500,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with extra columns to test for column name collisions."""
    schema = ", ".join(
        ["doc_id BIGINT, text STRING", *(f"`{name}` STRING" for name in extra_columns)]
    )
    return make_df(spark, [(*row, *extra_columns) for row in rows], schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as row tuples in a deterministic order."""
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def make_random_words(seed: int, n_words: int, n_distinct: int = 10**6) -> list[str]:
    """Generate reproducible random words from a synthetic vocabulary of size `n_distinct`."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_distinct)}" for _ in range(n_words)]


def words_of(text: str | None, lower_case: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower_case else {}),
    )


def make_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = words_of(text, lower_case=True)
    return [
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    ]


def brute_force_jaccard_pairs(
    rows: Sequence[tuple], percent: int = 75, width: int = 5
) -> list[tuple]:
    """Compare all rows and return the id pairs with a Jaccard similarity of at least `percent`%."""
    shingle_sets = [
        (doc_id, set(make_shingles(text, width)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y), 1)
        and (100 + percent) * len(x & y) >= percent * (len(x) + len(y))
    ]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id in `edges` to the smallest id in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def remove_duplicate_spans(rows: Sequence[tuple], window: int = 13) -> list[list[str]]:
    """Return each row's words, minus windows found in a row with a smaller id (nulls last)."""
    tokenized = [
        (float("inf") if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(tokenized):
        for n in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[n : n + window]), doc_id)
    deduplicated = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1)
        duplicate_starts = (
            n for n in starts if min_id_by_window[tuple(words[n : n + window])] < doc_id
        )
        removed = {
            position for n in duplicate_starts for position in range(n, n + window)
        }
        deduplicated.append(
            [word for position, word in enumerate(words) if position not in removed]
        )
    return deduplicated


def terms_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def make_benchmark_df(
    spark: SparkSession, rows: Iterable[tuple], id_type: str = "BIGINT"
) -> DataFrame:
    """Build an (item_id, text) DataFrame, with an extra doc_id column to test for collisions."""
    return make_df(
        spark,
        [(*row, 0) for row in rows],
        f"item_id {id_type}, text STRING, doc_id INT",
    )
