"""Five-word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x94D049BB133111EB], np.uint64)  # odd constants, one for each place


class WordHashes(dict):
    """Hashes of words, remembered for as long as they fit."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over the whole range."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingles(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingles in order, how often each occurs).

    Upper and lower case are the same. A text of one to four words is one shingle,
    and a text without words has none.
    """
    words = (text or "").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(values) < SHINGLE:
        values = np.append(values, np.zeros(SHINGLE - len(values), np.uint64))
    n = max(0, len(values) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE if n else 0):
        total += values[k:k + n] * _STEPS[k]
    return np.unique(mix(total), return_counts=True)
