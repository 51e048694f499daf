"""Deterministic 64-bit hashes of words and word sequences, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

_C1, _C2, _C3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(a: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    a = (a ^ (a >> np.uint64(30))) * _C2
    a = (a ^ (a >> np.uint64(27))) * _C3
    return a ^ (a >> np.uint64(31))


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, remembering up to ``limit`` words. The
    frequent ones come early; remembering many more takes memory in every
    Python worker and saves no time."""

    def __init__(self, limit: int = 50_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word hashes; if there are
    fewer words, one hash of the whole sequence; none for no words."""
    if len(hashes) == 0:
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * _C1 + hashes[i : i + n])
    return out
