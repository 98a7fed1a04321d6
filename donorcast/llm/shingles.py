"""Words and word shingles as 64-bit hashes.

Words are maximal runs of bytes other than ASCII white space, compared with
A-Z in lower case.  A text's shingles are its distinct runs of ``width``
words; a shorter text counts as one shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    rows = len(words) - width + 1
    mixed = np.full(rows, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k : k + rows]) * _MULTIPLIER
        mixed ^= mixed >> _HALF
    return np.unique(mixed)
