"""Minimal perfect hashing of distinct numbers: ``n`` keys get the slots 0 to n - 1.

Each level has two bits for every key that is still without a slot.  Keys alone on
their bit set it and are done, the others go on to the next level.  A key's slot is
the number of set bits before its own, so about five bits a key are stored.
"""

from __future__ import annotations

import numpy as np

from wipeframe.llm.text import mix


class PerfectHash:
    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The function for ``keys``, which must be distinct."""
        sizes, levels = [], []
        while len(keys):
            sizes.append(64 * (-(-len(keys) // 32)))
            at = _places(keys, len(sizes), sizes[-1])
            taken = np.bincount(at, minlength=sizes[-1])
            levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            keys = keys[taken[at] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]).astype(np.uint64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key.  Other keys get -1 or the slot of a known one, so
        keep the keys by slot and compare."""
        slots, left, begin = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist(), 1):
            at = _places(keys[left], level, size)
            word, bit = begin + (at >> 6), (at & 63).astype(np.uint64)
            own = self.words[word] >> bit & np.uint64(1) > 0
            below = self.words[word[own]] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            slots[left[own]] = self.before[word[own]] + np.bitwise_count(below)
            left, begin = left[~own], begin + (size >> 6)
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64(level << 48)) % np.uint64(size)).astype(np.int64)
