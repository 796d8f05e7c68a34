"""Sets of word runs (shingles), as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words whose hash a task remembers.
REMEMBERED = 1_000_000
_MIX = np.random.default_rng(7).integers(0, 1 << 63, 2, np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def shingles(text: str, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``words`` words; all its words if it has fewer.

    Only A-Z are lower-cased, and only ASCII white space parts words.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total * _MIX[1] + h[i:len(h) - size + 1 + i])
    return np.unique(total)
