"""An FM-index over word codes: suffix array, wavelet matrix, vectorised backward search."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every so many text positions keep their suffix-array entry


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, step, n = np.unique(text, return_inverse=True)[1].astype(np.int64), 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1 if step < n else 0
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], key[order][1:] != key[order][:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Finds word sequences in ``text``: codes above 0, of any number of documents.

    The text needs no end mark; the index adds code 0.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]  # the Burrows-Wheeler transform
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % SAMPLE == 0, order, -1)
        self.levels = []
        row = self.last
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            ones = row >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(row) - int(ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.first_of = self._descend(np.arange(len(self.below) - 1), np.zeros(len(self.below) - 1, np.int64))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            up = ones[at]
            at = np.where(code >> bit & 1, zeros + up, at - up)
        return at

    def _step(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The row that the rows before ``at`` with this code lead to."""
        return self.below[code] + self._descend(code, at) - self.first_of[code]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and text position of every occurrence; ``patterns`` has one per row."""
        alive = np.flatnonzero((patterns < len(self.below) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        for k in range(patterns.shape[1] - 1, -1, -1):
            code = patterns[alive, k]
            low, high = self._step(code, low), self._step(code, high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        count = high - low
        which = np.repeat(alive, count)
        return which, self._locate(np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count))

    def _locate(self, row: np.ndarray) -> np.ndarray:
        found, steps, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            place = self.sampled[row]
            done = place >= 0
            found[left[done]] = place[done] + steps
            left, row = left[~done], row[~done]
            row, steps = self._step(self.last[row], row), steps + 1
        return found
