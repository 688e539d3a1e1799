"""A full-text index over a sequence of whole numbers, searched backwards through wavelet-tree ranks."""

from __future__ import annotations

import numpy as np

#: Every n-th position of the text keeps its suffix position; the others are found by walking to one.
SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step, order = 1, np.argsort(rank)
    while n and step < n:
        follow = np.zeros(n, np.int64)
        follow[: n - step] = rank[step:] + 1
        both = rank * (n + 1) + follow
        order = np.argsort(both)
        new = np.cumsum(np.concatenate([[0], both[order[1:]] != both[order[:-1]]]))
        rank[order] = new
        if new[-1] == n - 1:
            break
        step *= 2
    return order


class FmIndex:
    """Index of ``symbols`` (0 is a separator that no phrase contains)."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols + 1, 0).astype(np.int64)  # the end of the text sorts before everything else
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.bits = max(1, int(text.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (last >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(last) - int(self.ones[-1][-1]))
            last = np.concatenate([last[bit == 0], last[bit == 1]])
        kept = order % SAMPLE_EVERY == 0
        self.kept, self.sample_rank, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its row in the last column."""
        start = np.zeros_like(row)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            bit = (symbol >> level) & 1 == 1
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return row - start

    def _before(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that is one position longer."""
        symbol, at = np.zeros_like(row), row
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            bit = ones[at + 1] - ones[at]
            symbol = symbol * 2 + bit
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return self.smaller[symbol] + self._rank(symbol, row)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of all phrases: phrase numbers and start positions.

        Row i of ``phrases`` holds ``lengths[i]`` symbols at its right end.
        """
        live = np.flatnonzero(phrases.max(1, initial=0) + 1 < len(self.smaller) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size)
        found, rows = [], []
        for step in range(1, phrases.shape[1] + 1):
            symbol = phrases[live, -step] + 1
            low = self.smaller[symbol] + self._rank(symbol, low)
            high = self.smaller[symbol] + self._rank(symbol, high)
            done = (lengths[live] == step) & (low < high)
            times = (high - low)[done]
            found.append(np.repeat(live[done], times))
            rows.append(np.repeat(low[done] - np.cumsum(times) + times, times) + np.arange(times.sum()))
            more = (lengths[live] > step) & (low < high)
            live, low, high = live[more], low[more], high[more]
        phrase = np.concatenate([np.zeros(0, np.int64), *found])
        row = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
        walked = np.zeros(len(row), np.int64)
        away = np.flatnonzero(~self.kept[row])
        while len(away):
            row[away] = self._before(row[away])
            walked[away] += 1
            away = away[~self.kept[row[away]]]
        return phrase, self.samples[self.sample_rank[row]] + walked
