"""Global ordering of word n-grams by estimated frequency, rarest first.

A similarity join is exact under any ordering shared by all sets, but it is fast only if sets start with rare n-grams.
Exact frequencies would require shuffling every n-gram, so they are estimated from two fixed-size tables of hashed
counters built over the whole corpus. The n-gram table identifies n-grams repeated in many documents, which sort last.
The word table holds word counts, and the remaining n-grams are ordered by the frequency of their words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from ledgermart.llm.shingles import hash_windows, hash_words
from ledgermart.llm.workers import batch_rows, map_rows
from ledgermart.runtime.sizes import get_shuffle_partitions

_WORD_BITS, _NGRAM_BITS = 20, 22
_NUM_COUNTERS = (1 << _WORD_BITS) + (1 << _NGRAM_BITS)
_COUNTER_CHUNKS = 64
# An n-gram's sort key is a one-byte frequency level followed by the high 55 bits of its hash, so it fits a signed long.
_REPEATED_LEVEL = 128
_NOISE_DEVIATIONS = 5


def _hash_words_and_ngrams(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = hash_words(text.lower().split())
    return word_hashes, hash_windows(word_hashes, min(width, len(word_hashes)))


def _counter_index(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


@dataclass(frozen=True)
class NgramOrder:
    """Log-scale frequency levels for the hashed word and n-gram counters. Takes 5 MiB regardless of corpus size."""

    width: int
    word_levels: np.ndarray
    repeat_levels: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, width: int) -> NgramOrder:
        """Build the ordering by counting words and ``width``-word n-grams in a single column of UTF-8 bytes."""

        def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            counters = np.zeros(_NUM_COUNTERS, np.int64)
            for batch in batch_rows(rows):
                word_hashes, ngram_hashes = map(
                    np.concatenate,
                    zip(*(_hash_words_and_ngrams(text, width) for (text,) in batch)),
                )
                np.add.at(counters, _counter_index(word_hashes, _WORD_BITS), 1)
                np.add.at(
                    counters[1 << _WORD_BITS :],
                    _counter_index(ngram_hashes, _NGRAM_BITS),
                    1,
                )
            chunks = enumerate(counters.reshape(_COUNTER_CHUNKS, -1))
            return (
                (chunk_id, _pack_counters(chunk))
                for chunk_id, chunk in chunks
                if chunk.any()
            )

        def merge_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
            for chunk_id, group in groupby(rows, itemgetter(0)):
                yield chunk_id, _pack_counters(
                    sum(_unpack_counters(packed) for _, packed in group)
                )

        schema = "chunk int, counters binary"
        num_partitions = max(
            get_shuffle_partitions(texts),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        partial_counts = map_rows(
            texts.coalesce(num_partitions), count_partition, schema
        )
        by_chunk = partial_counts.repartitionById(
            min(num_partitions, _COUNTER_CHUNKS), "chunk"
        ).sortWithinPartitions("chunk")
        counters = np.zeros(
            (_COUNTER_CHUNKS, _NUM_COUNTERS // _COUNTER_CHUNKS), np.float32
        )
        for chunk_id, packed in map_rows(by_chunk, merge_counts, schema).collect():
            counters[chunk_id] = _unpack_counters(packed)

        word_counts, ngram_counts = np.split(counters.ravel(), [1 << _WORD_BITS])
        baseline = np.median(ngram_counts)
        excess = np.where(
            ngram_counts > baseline + _NOISE_DEVIATIONS * np.sqrt(baseline) + 2,
            ngram_counts - baseline,
            0,
        )
        word_levels = np.minimum(3 * np.log2(1 + word_counts), _REPEATED_LEVEL - 1)
        return cls(
            width, word_levels.astype(np.uint8), np.log2(1 + excess).astype(np.uint8)
        )

    def ordered_set(self, text: bytes) -> np.ndarray:
        """Return a text's distinct n-grams as ascending sort keys. Fewer than ``width`` words form a single n-gram."""
        word_hashes, ngram_hashes = _hash_words_and_ngrams(text, self.width)
        if not len(ngram_hashes):
            return ngram_hashes
        width = len(word_hashes) - len(ngram_hashes) + 1
        word_levels = self.word_levels[_counter_index(word_hashes, _WORD_BITS)]
        mean_word_levels = (
            np.convolve(word_levels, np.ones(width, np.uint64), "valid") // width
        )
        repeat_levels = self.repeat_levels[_counter_index(ngram_hashes, _NGRAM_BITS)]
        sort_keys = (
            np.where(repeat_levels, _REPEATED_LEVEL + repeat_levels, mean_word_levels)
            << 55
            | ngram_hashes >> 9
        )
        sort_keys.sort()
        return sort_keys[np.concatenate([[True], sort_keys[1:] != sort_keys[:-1]])]


def _pack_counters(counters: np.ndarray) -> bytes:
    """Downcast counters to the smallest dtype that fits, compress them, and prepend a one-byte dtype code."""
    downcast = counters.astype(np.min_scalar_type(counters.max()))
    return downcast.dtype.char.encode() + zlib.compress(downcast.tobytes(), 1)


def _unpack_counters(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed[1:]), chr(packed[0])).astype(np.int64)
