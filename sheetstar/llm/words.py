"""Words and word shingles of texts, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the space and the control characters
U+0009 to U+000D. Only the letters A to Z are lower-cased, so the result does
not depend on a locale or a Unicode version.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MEMO_WORDS = 500_000


class WordHashes(dict):
    """Hash of each word, remembered; bounded by ``trim`` between texts."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def trim(self) -> None:
        if len(self) > _MEMO_WORDS:
            self.clear()

    def of(self, text: str | None) -> np.ndarray:
        """One hash per word of the whole text, in order; null has no words."""
        self.trim()
        found = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, found), dtype=np.uint64, count=len(found))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words, in order, repeats included.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    rolled = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        rolled *= _STEP
        rolled += words[k : k + count]
    rolled ^= rolled >> np.uint64(29)
    rolled *= _STEP
    rolled ^= rolled >> np.uint64(32)
    return rolled
