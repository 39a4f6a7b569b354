"""Words of a text as numbers, shared by the operators that compare or score texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np

_WORD = re.compile(r"\w+")


def word_ids(text: str | None) -> np.ndarray:
    """A 32-bit id for every word of the text, in order; case and punctuation don't count."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter((crc32(w.encode()) for w in found), np.uint64, len(found))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if size == 0:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = mixed(runs + words[k : len(words) - size + 1 + k] + np.uint64(0x9E3779B97F4A7C15))
    return runs


def in_groups(sizes: Iterable[int], most: int) -> Iterator[slice]:
    """Slices over consecutive items whose sizes add up to about ``most``, one item at least."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield slice(start, end)
            start, total = end, 0
    if start < end:
        yield slice(start, end)
