"""An FM-index over a sequence of small numbers: finds many phrases at once.

The Burrows-Wheeler transform of the sequence lies in a wavelet matrix, whose bit ranks answer how
often a symbol occurs before a place. A phrase is searched from its last symbol to its first; the
positions of the hits come from sampled suffix positions, reached by stepping backwards.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the length that ranks cover."""
    rank, width = np.unique(text, return_inverse=True)[1].astype("i8"), 1
    while True:
        after = np.zeros(len(text), "i8")
        after[: len(text) - width] = rank[width:] + 1
        key = rank * (len(text) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), "i8")
        rank[order] = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        width *= 2
        if width >= len(text) or rank[order[-1]] == len(text) - 1:
            return order


class FMIndex:
    def __init__(self, text: np.ndarray) -> None:
        """``text`` has symbols from 1; a 0 is put at its end."""
        text = np.append(text, 0).astype("i8")
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.sampled = np.where(suffixes % SAMPLE == 0, suffixes, -1)
        self.before = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.levels = []
        row = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = row >> bit & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)).astype("i4"), int(len(row) - ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before its place."""
        first = np.zeros(len(places), "i8")
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            places = np.where(up, zeros + ones[places], places - ones[places])
            first = np.where(up, zeros + ones[first], first - ones[first])
        return places - first

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` (all of one length) that occur, and where: a pair for every hit."""
        low, high = np.zeros(len(phrases), "i8"), np.full(len(phrases), len(self.last))
        rows = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[rows, column]
            known = symbols < len(self.before) - 1
            rows, symbols, low, high = rows[known], symbols[known], low[known], high[known]
            low, high = self.before[symbols] + self.rank(symbols, low), self.before[symbols] + self.rank(symbols, high)
            rows, low, high = rows[low < high], low[low < high], high[low < high]
        counts = high - low
        places = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        steps, open_ = np.zeros(len(places), "i8"), np.flatnonzero(self.sampled[places] < 0)
        while len(open_):
            symbols = self.last[places[open_]]
            places[open_] = self.before[symbols] + self.rank(symbols, places[open_])
            steps[open_] += 1
            open_ = open_[self.sampled[places[open_]] < 0]
        return np.repeat(rows, counts), self.sampled[places] + steps
