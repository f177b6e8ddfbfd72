"""An FM-index over a sequence of numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        follow = np.append(rank[width:], np.full(min(width, len(rank)), -1)) + 1
        pair = rank * (len(rank) + 2) + follow
        order = np.argsort(pair, kind="stable")
        new = np.append(0, np.cumsum(pair[order][1:] != pair[order][:-1]))
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        if not len(rank) or new[-1] == len(rank) - 1:
            return order
        width *= 2


class BitRank:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """Burrows-Wheeler transform in a wavelet tree, level by level.

    Symbols are numbers from 0; the sequence must end with a symbol that
    patterns do not hold.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        count = np.bincount(symbols)
        self.first = np.cumsum(count) - count
        column = symbols[suffix_order(symbols) - 1]
        self.levels = []
        for bit in reversed(range(max(1, int(len(count) - 1).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, BitRank(ones), int(len(ones) - ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.base = self._descend(np.arange(len(count)), np.zeros(len(count), np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def extend_left(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns after putting one symbol before each."""
        ends = self._descend(np.tile(symbol, 2), np.concatenate([low, high])) \
            - np.tile(self.base[symbol] - self.first[symbol], 2)
        return ends[:len(symbol)], ends[len(symbol):]

    def repeated(self, symbols: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
        """Whether each pattern symbols[start:start+length] occurs twice or more."""
        found = np.zeros(len(start), bool)
        alive = np.arange(len(start))
        low, high = np.zeros(len(start), np.int64), np.full(len(start), self.size)
        for step in range(length - 1, -1, -1):
            low, high = self.extend_left(symbols[start[alive] + step], low, high)
            several = high - low > 1
            alive, low, high = alive[several], low[several], high[several]
        found[alive] = True
        return found
