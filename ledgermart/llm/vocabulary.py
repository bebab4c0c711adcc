"""Byte-level BPE vocabulary loaded from the Hugging Face ``tokenizers`` file format."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_tokenizer_definition(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def is_plain_byte_level(definition: str) -> bool:
    """Check that a tokenizer only matches special tokens, splits on the default regex and applies byte-level merges."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and _build_symbol_to_byte_map().keys() <= model["vocab"].keys()
    )


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 bytes represent themselves; the rest use code points from 256, in order."""
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(other_bytes)
    }


class Vocabulary:
    """The tokens and merge rules of a plain byte-level BPE tokenizer."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._ids: dict[str, int] = config["model"]["vocab"]
        self._rules: list[str | list[str]] = config["model"]["merges"]
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        symbol_to_byte = _build_symbol_to_byte_map()
        self._byte_ids = [
            self._ids[symbol]
            for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)
        ]
        to_latin1 = str.maketrans(symbol_to_byte)
        id_to_bytes = {
            id_: token.translate(to_latin1).encode("latin-1", "replace")
            for token, id_ in self._ids.items()
        }
        id_to_bytes |= {id_: content for content, id_ in self.special_ids.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self.token_lengths: np.ndarray = pc.binary_length(self._spellings).to_numpy()

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each mergeable pair of token ids to its rank and merged token id."""
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule for rule in self._rules
        )
        ids = self._ids
        return {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

    def merge(self, word: bytes) -> Sequence[int]:
        """Encode one word as token ids, merging the lowest-ranked pair first and breaking ties from the left.

        A heap over a linked list of symbols keeps the running time near linear, even for a word of millions of bytes.
        """
        if word in self.special_ids:
            return [self.special_ids[word]]
        get_rule, length = self._merges.get, len(word)
        symbols: list[int | None] = [*map(self._byte_ids.__getitem__, word), None]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        heap = [
            (rule, pos)
            for pos, rule in enumerate(map(get_rule, zip(symbols, symbols[1:])))
            if rule
        ]
        heapify(heap)
        while heap:
            rule, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rule((symbols[pos], symbols[second_pos])) is not rule:
                continue
            merged_id = rule[1]
            left = prev_pos[pos]
            right = next_pos[second_pos]
            symbols[pos], symbols[second_pos] = merged_id, None
            next_pos[pos], prev_pos[right] = right, pos
            if rule := get_rule((symbols[left], merged_id)):
                heappush(heap, (rule, left))
            if rule := get_rule((merged_id, symbols[right])):
                heappush(heap, (rule, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id)
        )
        offsets = np.concatenate(
            [[0], ids.value_lengths().fill_null(0).to_numpy().cumsum()]
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens),
            pa.scalar(b"", pa.large_binary()),
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    """Return the vocabulary for a tokenizer definition, cached so that each worker parses it only once across tasks."""
    return Vocabulary(definition)
