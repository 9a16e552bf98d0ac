"""Minimal perfect hash over 64-bit keys: each known key has its own slot from 0 to n-1.

Keys are hashed into a bitmap; those that meet no other key set their bit, the
others go on to the next, smaller bitmap. A key's slot is the number of bits set
before its own. Keys that collide in every bitmap are held in a sorted list. Each
slot stores a fingerprint, by which unknown keys are told apart.
"""

from __future__ import annotations

import numpy as np

_LEVELS = 24


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """A bijection of 64-bit integers for each salt."""
    x = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, arrays: dict[str, np.ndarray]):
        """``arrays`` as ``build`` makes them: words (the bitmaps, one after the
        other), sizes (bits of each), ranks (set bits before each word), rest
        (sorted keys left over) and prints (a fingerprint per slot)."""
        self.arrays = arrays

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct 64-bit integers."""
        left, maps, sizes = keys.astype(np.uint64), [], []
        while len(left) and len(maps) < _LEVELS:
            size = (len(left) * 2 + 63) // 64 * 64
            at = mixed(left, len(maps)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            maps.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at.astype(np.int64)]]
        words = np.concatenate(maps) if maps else np.zeros(0, "<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        arrays = {"words": words, "sizes": np.array(sizes, np.int64), "ranks": np.cumsum(counts) - counts}
        found = cls(arrays | {"rest": np.sort(left), "prints": np.zeros(len(keys), np.uint32)})
        found.arrays["prints"][found._slots(keys)] = cls._prints(keys)
        return found

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        a, keys = self.arrays, keys.astype(np.uint64)
        slots, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(a["sizes"]):
            bit = (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + start
            word, shift = a["words"][bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            slots[open_[hit]] = (a["ranks"][bit >> 6] + below)[hit]
            open_, start = open_[~hit], start + int(size)
        if len(a["rest"]):
            at = np.minimum(np.searchsorted(a["rest"], keys[open_]), len(a["rest"]) - 1)
            known = a["rest"][at] == keys[open_]
            slots[open_[known]] = len(a["prints"]) - len(a["rest"]) + at[known]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where the key is not in the index."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.arrays["prints"][slots[known]] == self._prints(keys[known])
        return np.where(known, slots, -1)
