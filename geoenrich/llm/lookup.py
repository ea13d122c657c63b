"""Hash tables that look up whole numpy arrays of 64-bit keys."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Lookup:
    """Numbers of distinct keys, by open addressing in an array of ``2**bits`` places.

    Key 0 stands for an empty place and is never found.
    """

    def __init__(self, bits: int):
        self.bits, self.size = bits, 0
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        at = self._places(keys)
        there = self.keys[at]
        numbers = self.numbers[at]
        numbers[there == 0] = -1
        open_ = np.flatnonzero((there != keys) & (there != 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[at[open_]]
            numbers[open_] = np.where(there == 0, -1, self.numbers[at[open_]])
            open_ = open_[(there != keys[open_]) & (there != 0)]
        return numbers

    def add(self, keys: np.ndarray) -> None:
        """Number new distinct keys, in order, from the current size on."""
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        at = self._places(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[at] == 0)
            self.keys[at[free]] = keys[free]
            placed = self.keys[at] == keys
            self.numbers[at[placed]] = numbers[placed]
            keys, numbers, at = keys[~placed], numbers[~placed], (at[~placed] + 1) & (len(self.keys) - 1)


class Memory:
    """Results of ``learn`` for words already met, so that each distinct word is worked on once.

    ``learn`` takes indices of new distinct words and returns one row of
    values for all and how many each has. The memory is emptied when
    ``limit`` words are reached.
    """

    def __init__(self, kind: type, limit: int = 1_000_000):
        self.kind, self.limit = kind, limit
        self._clear()

    def _clear(self) -> None:
        self.lookup = Lookup((2 * self.limit).bit_length())
        self.starts, self.counts = np.zeros(self.limit, np.int64), np.zeros(self.limit, np.int64)
        self.values, self.used = np.zeros(self.limit, self.kind), 0

    def get(self, hashes: np.ndarray, learn: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``values`` each word's results start, and how many they are."""
        numbers = self.lookup.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            if self.lookup.size and self.lookup.size + len(new) > self.limit:
                self._clear()
                return self.get(hashes, learn)
            fresh, first = np.unique(hashes[new], return_index=True)
            values, counts = learn(new[first])
            size, end = self.lookup.size, self.used + len(values)
            if size + len(fresh) > len(self.counts):  # one slice with more words than the limit
                grow = size + len(fresh)
                self.starts, self.counts = np.resize(self.starts, grow), np.resize(self.counts, grow)
                self.lookup = Lookup((2 * grow).bit_length())
            if end > len(self.values):
                self.values = np.concatenate([self.values, np.zeros(max(end, len(self.values)), self.kind)])
            self.values[self.used:end] = values
            self.counts[size:size + len(fresh)] = counts
            self.starts[size:size + len(fresh)] = self.used + np.cumsum(counts) - counts
            self.used = end
            self.lookup.add(fresh)
            numbers[new] = self.lookup.find(hashes[new])
        return self.starts[numbers], self.counts[numbers]
