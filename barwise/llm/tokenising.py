"""The ids of whole texts by a ``tokenizers`` file, packed as little-endian 32-bit numbers."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barwise.llm.merging import BoundedCache
from barwise.llm.pre_tokens import character_classes, distinct_pre_tokens
from barwise.llm.ragged import Ragged, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_PRE_TOKENS_PER_CALL = 2048


class TextEncoder:
    """A tokenizer that travels with the tasks. It adds no special tokens and never truncates.

    The strings of special tokens inside a text become those tokens, as is the library's default.
    A plain byte-level BPE encodes each pre-token by itself, so a task asks it only about those that
    it has not met yet, which is several times faster than passing it the texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        parts = json.loads(self._definition)
        self._specials = [token["content"] for token in parts["added_tokens"]]
        self._classes = character_classes() if _is_plain_byte_level(parts) else None

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Each batch with the ids of its ``text`` column. A null text has none."""
        library = Tokenizer.from_str(self._definition)
        library.no_truncation()
        library.no_padding()
        pre_tokens = _PreTokenIdCache(library)
        for batch in batches:
            texts = batch["text"].fill_null("")
            goes_whole = np.full(len(texts), self._classes is None)
            for special in self._specials:
                goes_whole |= np.asarray(pc.match_substring(texts, special))
            ids = pa.repeat(b"", len(texts))
            if not goes_whole.all():
                distinct, numbers = distinct_pre_tokens(texts, self._classes)
                ids = numbers.expand(pre_tokens.look_up(distinct)).to_binary()
            whole = texts.filter(goes_whole).to_pylist()
            encoded = library.encode_batch_fast(whole, add_special_tokens=False)
            packed = pa.array(
                [np.array(one.ids, ID_TYPE).tobytes() for one in encoded], ids.type
            )
            yield batch, Ragged.of_binary(
                pc.replace_with_mask(ids, goes_whole, packed), ID_TYPE
            )


class _PreTokenIdCache:
    """The ids of pre-tokens, remembered within the same bounds as a ``Memo``."""

    def __init__(self, library: Tokenizer) -> None:
        self._library, self._known = library, {}
        # A byte-level token is spelt with one character per byte.
        spellings = map(library.id_to_token, range(library.get_vocab_size()))
        self._n_bytes = np.array([len(spelling or "") for spelling in spellings])

    def look_up(self, pre_tokens: pa.Array) -> Ragged:
        if len(self._known) >= BoundedCache.MOST_ENTRIES:
            self._known.clear()
        keys = np.asarray(pre_tokens)
        found = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_new = np.asarray(found.is_null())
        new = pre_tokens.filter(is_new)
        new_ids = self._encode(new).to_binary()
        is_short = np.asarray(pc.binary_length(new)) <= BoundedCache.LONGEST_KEY
        self._known.update(
            zip(keys[is_new][is_short], np.asarray(new_ids)[is_short], strict=True)
        )
        return Ragged.of_binary(pc.replace_with_mask(found, is_new, new_ids), ID_TYPE)

    def _encode(self, pre_tokens: pa.Array) -> Ragged:
        strings = np.asarray(pre_tokens.cast(pa.string())).tolist()
        ids = []
        for start in range(0, len(strings), _PRE_TOKENS_PER_CALL):
            some = [strings[start : start + _PRE_TOKENS_PER_CALL]]
            ids += self._library.encode_batch_fast(
                some, True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, ID_TYPE)
        byte_offsets = Ragged.of_binary(pre_tokens).offsets
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), byte_offsets)
        )


def _is_plain_byte_level(parts: dict) -> bool:
    splitter = parts["pre_tokenizer"] or {}
    model = parts["model"]
    extras = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        parts["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(extra) for extra in extras)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
