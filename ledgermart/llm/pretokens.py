"""Batch pre-tokenization: split texts into the words that a byte-level BPE tokenizer encodes independently.

A word is a run of letters, digits or other visible characters, including an optional leading space; an English
contraction such as ``'ll``; a special token; or any remaining whitespace. Since words are encoded independently, each
distinct word in a batch only needs to be encoded once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

ID_LIST_TYPE = pa.list_(pa.int32())

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _SPACE = range(5)
_CONTRACTION_PATTERN = re.compile(rb"'(?:[stmd]|re|ve|ll)")
_MAX_CACHE_BYTES = 4 << 20

_char_class_cache = np.zeros(sys.maxunicode + 1, np.uint8)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch. Text ``i`` is ``distinct[sequence[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, special_tokens: Collection[bytes]) -> WordBatch:
        """Split texts into words. The texts must be non-null, valid UTF-8."""
        texts = texts.cast(pa.large_binary())
        text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = (
            texts.buffers()[2][text_offsets[0] : text_offsets[-1]].to_pybytes()
            if text_offsets[-1] > text_offsets[0]
            else b""
        )
        text_offsets = text_offsets - text_offsets[0]
        word_offsets = np.flatnonzero(
            _find_word_starts(content, text_offsets, special_tokens)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def assemble(self, distinct_word_ids: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given the token ids of each distinct word."""
        ids_per_word = distinct_word_ids.take(self.sequence)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(self.bounds), ids_per_word.values
        )


def _find_word_starts(
    content: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return a mask of word starts, with one entry per byte and one for the end. Words never cross ``text_offsets``."""
    data = np.frombuffer(content, np.uint8)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[text_offsets] = True
    special_spans = _find_special_token_spans(content, text_offsets, special_tokens)
    for start, end in special_spans:
        is_hard_boundary[start] = is_hard_boundary[end] = True

    char_classes = _classify_bytes(data)
    is_whitespace = char_classes == _SPACE
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    # Split off the last whitespace character before a word. A space prefixes the word; any other becomes its own word.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_word_start[last_whitespace] = True

    for match in _CONTRACTION_PATTERN.finditer(content):
        start, end = match.span()
        if is_word_start[start] and not (
            is_hard_boundary[start + 1] or is_hard_boundary[end - 1]
        ):
            is_word_start[start + 1], is_word_start[end] = False, True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    return is_word_start


def _find_special_token_spans(
    content: bytes, text_offsets: np.ndarray, special_tokens: Collection[bytes]
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    return [
        match.span()
        for start, end in zip(text_offsets, text_offsets[1:])
        for match in pattern.finditer(content, start, end)
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    char_classes = np.resize(_classify_characters(np.arange(128)), 256)[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_classes[non_ascii] = _classify_characters(code_points)[
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return char_classes


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Each Unicode version adds letters, so the class is determined by probing the tokenizers library, and then cached.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ).tolist():
        samples = (("a", _LETTER), ("1", _DIGIT), ("!", _OTHER))
        matches = (
            char_class
            for sample, char_class in samples
            if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _SPACE)
    return _char_class_cache[code_points]


def encode_missing(
    known_ids: pa.ListArray, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of ``words`` from ``known_ids``, calling ``encode`` to fill in the null entries."""
    missing = np.flatnonzero(known_ids.is_null().to_numpy(zero_copy_only=False))
    indexes = np.arange(len(words))
    indexes[missing] = len(words) + np.arange(len(missing))
    return pa.concat_arrays([known_ids, encode(words.take(missing))]).take(indexes)


class CachingEncoder:
    """Wraps a function that encodes distinct words to token ids, caching a few megabytes of recently encoded words."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        return encode_missing(
            self._ids.take(pc.index_in(words, self._words)), words, self._learn
        )

    def _learn(self, words: pa.Array) -> pa.ListArray:
        ids = self._encode(words)
        retained_count = np.searchsorted(
            pc.binary_length(self._words).to_numpy().cumsum(), _MAX_CACHE_BYTES
        )
        self._words = pa.concat_arrays([words, self._words[:retained_count]])
        self._ids = pa.concat_arrays([ids, self._ids[:retained_count]])
        return ids
