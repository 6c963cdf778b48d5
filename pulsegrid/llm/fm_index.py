"""An FM-index over a sequence of whole numbers, with all steps vectorised over many patterns.

The Burrows-Wheeler transform lies in a wavelet matrix, one bit row for each bit of a
symbol. Backward search needs ranks only; places are found by walking back to the next
sampled suffix.
"""

from __future__ import annotations

import numpy as np

#: Every so many places of the sequence, the suffix's position is kept.
SAMPLE = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. The last symbol must be smaller than all others.

    Sorts by as many symbols as fit into 63 bits, then doubles that depth for the suffixes that still tie.
    """
    n, bits = len(symbols), max(1, int(symbols.max(initial=0)).bit_length())
    depth = 63 // bits
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(depth):
        key = key << bits | padded[i:i + n]
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots, ties = np.arange(n), key[order]
    while True:
        first = np.ones(len(slots), bool)
        first[1:] = ties[1:] != ties[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        alone = first & np.append(first[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        starts = order[slots]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + depth, n)] + 1
        again = np.argsort(key)
        order[slots], ties = starts[again], key[again]
        depth *= 2


class _Bits:
    """A row of bits with constant-time ranks."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many ones lie before each place."""
        block, rest = at >> 6, (at & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.words[block] & ((np.uint64(1) << rest) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FMIndex:
    """Finds patterns in a sequence of symbols from 0 up; a smaller end mark is added to it."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_order(symbols)
        last = symbols[order - 1]
        counts = np.bincount(symbols)
        self.starts = np.concatenate([[0], np.cumsum(counts)])  # first suffix with each symbol
        self.levels = []
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        self.bases = self._down(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        sampled = order % SAMPLE == 0
        self.is_sampled, self.samples = _Bits(sampled), order[sampled]

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, row in self.levels:
            ones = row.ones(at)
            at = np.where(symbols >> bit & 1, row.zeros + ones, at - ones)
        return at

    def _step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that start one symbol earlier lie."""
        return self.starts[symbols] + self._down(symbols, at) - self.bases[symbols]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(low, high) of the suffixes that start with each pattern. Rows are aligned right; -1 fills the left of short ones."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.starts[-1])
        for column in patterns.T[::-1]:
            alive = np.flatnonzero((low < high) & (column >= 0))
            symbols = column[alive].astype(np.int64) + 1
            known = symbols < len(self.bases)
            high[alive[~known]] = low[alive[~known]]
            alive, symbols = alive[known], symbols[known]
            low[alive], high[alive] = self._step(symbols, low[alive]), self._step(symbols, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the given suffixes."""
        found, at, walking, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(walking):
            here = at[walking]
            done = self.is_sampled.get(here)
            found[walking[done]] = self.samples[self.is_sampled.ones(here[done])] + steps
            walking, here = walking[~done], here[~done]
            symbols, down = np.zeros(len(here), np.int64), here
            for bit, row in self.levels:
                one, ones = row.get(down), row.ones(down)
                symbols |= one.astype(np.int64) << bit
                down = np.where(one, row.zeros + ones, down - ones)
            at[walking] = self.starts[symbols] + down - self.bases[symbols]
            steps += 1
        return found
