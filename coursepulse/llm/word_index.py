"""Suffix arrays over the words of texts, and range successors in them."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Distinct numbers below ``len(values)`` in some order. Finds, for many ranges of
    that order at once, how many of a range's numbers lie below a limit, and the k-th
    smallest; together, the next number from a limit on (the range successor)."""

    def __init__(self, values: np.ndarray):
        self.bits = len(values).bit_length()
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (limit >> bit & 1).astype(bool)
            left, right = zeros[low], zeros[high]
            found += np.where(one, right - left, 0)
            low = np.where(one, low - left + zeros[-1], left)
            high = np.where(one, high - right + zeros[-1], right)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest number (from 0) of each range, which must hold more than k."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            left, right = zeros[low], zeros[high]
            one = k >= right - left
            found += one.astype(np.int64) << bit
            k = np.where(one, k - (right - left), k)
            low = np.where(one, low - left + zeros[-1], left)
            high = np.where(one, high - right + zeros[-1], right)
        return found


class WordIndex:
    """Texts one after another, as numbers of which equal ones are equal words of the
    same text; each text ends with a number found nowhere else.

    Sorting by blocks of 1, 2, 4, ... words gives the suffix array, and on the way each
    block a name: the place of the first suffix that begins with it. Only blocks that
    occur twice are sorted further, so ordinary text is done after a few rounds.
    """

    def __init__(self, words: np.ndarray, shortest: int = 8):
        n = len(words)
        order = np.argsort(words)
        places, keys = np.arange(n), words[order]
        name = np.zeros(n, np.int64)
        self.names: list[np.ndarray] = []
        self.blocks: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []
        repeated, length = places[:0], 1
        while len(places):
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(first, len(places)))
            at = order[places]
            name = name.copy()
            name[at] = np.repeat(places[first], sizes)
            self.names.append(name)
            sizes = np.repeat(sizes, sizes)
            places, at, sizes = places[sizes > 1], at[sizes > 1], sizes[sizes > 1]
            if length == shortest:
                repeated = places
            if length >= shortest:
                own = at % length == 0
                self.blocks.append((length, at[own], name[at[own]], sizes[own]))
            keys = name[at] * n + name[at + length]
            sort = np.argsort(keys)
            keys, order[places] = keys[sort], at[sort]
            length *= 2
        #: Starts of the repeated blocks of ``shortest`` words, in text order.
        self.starts = np.sort(order[repeated])
        self.repeated, self.order = repeated, order

    def tree(self) -> WaveletTree:
        """Over the part of the suffix array with repeated blocks, with places in ``starts``."""
        return WaveletTree(np.searchsorted(self.starts, self.order[self.repeated]))

    def ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from i on equal those from j on, where i and j differ."""
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            total += (self.names[k][i + total] == self.names[k][j + total]).astype(np.int64) << k
        return total

    def behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before i equal those before j, where i < j."""
        total = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.names))):
            one, two = i - total - (1 << k), j - total - (1 << k)
            same = self.names[k][np.maximum(one, 0)] == self.names[k][np.maximum(two, 0)]
            total += ((one >= 0) & same).astype(np.int64) << k
        return total
