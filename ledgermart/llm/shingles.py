"""64-bit hashing of words and shingles (word n-grams)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with no regular bit pattern.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` words, in order. The high bits are the best mixed."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return hashes
