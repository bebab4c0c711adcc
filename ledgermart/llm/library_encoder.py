"""Batch text encoding with the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgermart.llm.pretokens import ID_LIST_TYPE, CachingEncoder, WordBatch
from ledgermart.llm.vocabulary import is_plain_byte_level, load_vocabulary

_WORDS_PER_CALL = 1000


class LibraryEncoder:
    """Encode texts like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For plain byte-level tokenizers, words are deduplicated so that each is encoded only once. All other tokenizers
    encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = (
            load_vocabulary(definition) if is_plain_byte_level(definition) else None
        )
        self._ids_of_words = CachingEncoder(self._encode_words)

    @property
    def largest_id(self) -> int:
        """The maximum token ID in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._vocabulary is None:
            return pa.array(
                [self._encode(text) for text in texts.to_pylist()], ID_LIST_TYPE
            )
        words = WordBatch.of(texts, self._vocabulary.special_ids)
        return words.assemble(self._ids_of_words(words.distinct))

    def _encode(self, text: str | list[str]) -> list[int]:
        is_split = isinstance(text, list)
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_split, add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word.

        Tokens cover the input byte for byte, so word boundaries can be recovered from cumulative token lengths.
        """
        strings = words.cast(pa.large_string()).to_pylist()
        batches = (
            self._encode(strings[i : i + _WORDS_PER_CALL])
            for i in range(0, len(strings), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(batches), np.int32)
        token_ends = self._vocabulary.token_lengths[ids].cumsum()
        word_ends = np.searchsorted(
            token_ends, pc.binary_length(words).to_numpy().cumsum(), side="right"
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], word_ends]).astype(np.int32), ids
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> LibraryEncoder:
    """Load the encoder for a tokenizer definition, cached so that each worker reuses it across tasks."""
    return LibraryEncoder(definition)
