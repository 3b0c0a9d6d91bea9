"""Hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, A-Z like a-z."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, given by their hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for at in range(size):
        total *= MIX
        total += words[at : at + count]
    total ^= total >> np.uint64(29)
    total *= MIX
    return total ^ (total >> np.uint64(32))
