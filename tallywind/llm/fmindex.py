"""FM-index over word numbers: backward search through wavelet-matrix ranks."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text keep their place, for locating occurrences.
SAMPLED = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes, sorted, by prefix doubling.

    0 is a separator. Each separator ranks as a symbol of its own, so comparisons never run past it.
    """
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + breaks.sum())
    length = 1
    while True:
        follower = np.zeros_like(rank)
        follower[:-length or None] = rank[length:] + 1
        key = rank << 32 | follower
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if fresh[-1] == len(symbols) - 1:
            return order
        rank[order] = fresh
        length *= 2


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, highest: int):
        self.levels = []
        for level in reversed(range(max(1, highest.bit_length()))):
            bit = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.ones(places)
            places = np.where(symbols >> level & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.descend(symbols, places) - self.descend(symbols, np.zeros_like(places))


class FMIndex:
    """Index of a text of symbols 1 to ``highest``, cut by separators 0; it must end with one."""

    def __init__(self, symbols: np.ndarray, highest: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the symbol before each sorted suffix
        self.size = len(symbols)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        self.ranks = WaveletMatrix(self.last, highest)
        kept = (order % SAMPLED == 0) | (self.last == 0)  # a walk back ends at a separator at the latest
        self.kept, self.samples = Bits(kept), order[kept]
        self.is_kept = kept

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.starts[symbols] + self.ranks.rank(symbols, places)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that start with each row; rows are padded with 0 in front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            live = np.flatnonzero((phrases[:, column] > 0) & (low < high))
            symbols = phrases[live, column]
            low[live], high[live] = self.step(symbols, low[live]), self.step(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text places of sorted suffixes: steps back to the nearest sampled place."""
        places, at, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(rows):
            done = self.is_kept[rows]
            places[at[done]] = self.samples[self.kept.ones(rows[done])] + steps
            rows, at = rows[~done], at[~done]
            rows = self.step(self.last[rows], rows)
            steps += 1
        return places
