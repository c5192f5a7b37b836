"""FM-index over a sequence of symbols, in numpy.

Searches run for many patterns at once. Occurrences are counted by backward
search through the ranks of a wavelet matrix and located by walking to the next
sampled suffix position.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    n, length = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        length *= 2


class WaveletMatrix:
    """Ranks and access over a sequence, one bit vector per bit of the symbols."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(sequence) - before[-1]))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        symbol = np.zeros_like(at)
        for bit, before, zeros in self.levels:
            one = before[at + 1] > before[at]
            symbol |= one.astype(at.dtype) << bit
            at = np.where(one, zeros + before[at], at - before[at])
        return symbol


class FMIndex:
    """Index over non-negative symbols; every ``sample``-th position is stored for locating."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        last = text[order - 1]
        counts = np.bincount(text)
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.ranks = WaveletMatrix(last, max(1, int(text.max()).bit_length()))
        self.sampled = order % sample == 0
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of ``[patterns, length]`` symbols, by backward search."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for column in patterns.T[::-1]:
            symbol = column.astype(np.int64) + 1
            known = symbol < len(self.first) - 1
            symbol = np.where(known, symbol, 0)
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = np.where(known, self.first[symbol] + self.ranks.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, out, steps = rows.copy(), np.empty_like(rows), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            done = self.sampled[at]
            out[open_rows[done]] = self.positions[self.sample_rank[at[done]]] + steps
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.ranks.access(at)
            rows[open_rows] = self.first[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return out
