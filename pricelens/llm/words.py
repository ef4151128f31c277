"""Words as 64-bit hashes, and hashes of every run of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying loses no bits


class WordHashes(dict):
    """XXH64 of each word, remembered while the table is small."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.most:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix that spreads 64-bit values evenly."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each ``length`` consecutive words, by start position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= _MULTIPLIER
        out += hashes[i:i + n]
    return scramble(out)


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` consecutive values, by start position."""
    n = max(0, len(values) - length + 1)
    out = values[:n].copy()
    for i in range(1, length):
        np.minimum(out, values[i:i + n], out=out)
    return out
