"""Words of a text and hashes of runs of words, for the jobs that compare documents.

A word is a maximal run of characters other than the space and the ASCII
control characters 9 to 13.  ``bytes.split`` cuts UTF-8 text at exactly those.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: The same words as a pattern for Spark's regular expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text; ``lower`` folds A-Z only.  A null text has none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(_LOWER) if lower else data).split()


class WordHashes(dict):
    """64-bit hash of each word, remembered for words seen before, up to ``limit`` of them."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; empty when there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[offset : offset + count]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct window hashes; a text with fewer words counts as one window."""
    if len(hashes) == 0:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
