"""Hashes of words and word sequences, computed on text as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit ``values`` with every bit depending on all others."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: Sequence[bytes], length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive words, in order."""
    runs = len(words) - length + 1
    if runs < 1:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(runs, length, np.uint64)
    for i in range(length):
        out = mixed(out + hashes[i : i + runs])
    return out
