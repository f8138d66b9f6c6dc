"""An FM-index over word ids: backward search on a wavelet matrix, sampled suffix positions."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    order, width = np.argsort(rank, kind="stable"), 1
    while n and rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:max(0, n - width)] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        changed = np.ones(n, dtype=np.int64)
        changed[0] = 0
        changed[1:] = key[order[1:]] != key[order[:-1]]
        rank[order] = np.cumsum(changed)
        width *= 2
    return order


class Bits:
    """A bit vector with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        words.view(np.uint8)[:len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        mask = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)


class WaveletMatrix:
    """Counts of any symbol before any position of a sequence, one bit plane at a time."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.planes = []
        for shift in range(max(1, int(top).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            zeros = int(len(bits) - bits.sum())
            self.planes.append((shift, Bits(bits.astype(np.uint8)), zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, bits, zeros in self.planes:
            one = ((symbol >> shift) & 1).astype(bool)
            low, high = bits.ones(start), bits.ones(at)
            start = np.where(one, zeros + low, start - low)
            at = np.where(one, zeros + high, at - high)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for shift, bits, zeros in self.planes:
            one = bits.get(at).astype(bool)
            ones = bits.ones(at)
            symbol |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return symbol


class FMIndex:
    """Finds many patterns at once in a sequence of ids from 1 on; 0 must not occur in it.

    Every ``sample``-th text position is kept; other occurrences walk back to a kept one.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        text = np.append(np.asarray(symbols, dtype=np.int64), 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        top = int(text.max())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.matrix = WaveletMatrix(self.last, top)
        kept = order % sample == 0
        self.kept, self.positions, self.size = Bits(kept.astype(np.uint8)), order[kept], len(text)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of patterns given as rows of ids, right-aligned, with 0 on the left."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), self.size, dtype=np.int64)
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            alive = alive[high[alive] > low[alive]]
            at = alive[patterns[alive, column] > 0]
            symbol = patterns[at, column]
            known = symbol < len(self.smaller) - 1
            high[at[~known]] = low[at[~known]]
            at, symbol = at[known], symbol[known]
            low[at] = self.smaller[symbol] + self.matrix.rank(symbol, low[at])
            high[at] = self.smaller[symbol] + self.matrix.rank(symbol, high[at])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows."""
        rows, found = rows.copy(), np.full(len(rows), -1, dtype=np.int64)
        steps, open_rows = 0, np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            hit = self.kept.get(at).astype(bool)
            found[open_rows[hit]] = self.positions[self.kept.ones(at[hit])] + steps
            open_rows, at = open_rows[~hit], at[~hit]
            symbol = self.last[at]
            rows[open_rows] = self.smaller[symbol] + self.matrix.rank(symbol, at)
            steps += 1
        return found
