"""A two-way FM-index that counts all phrases of a text up to a few words.

The index has the Burrows-Wheeler transforms of a text and of its reverse. A phrase
is an interval of rows in each of them, and both are kept in step: the symbols in
front of a phrase's rows are its left extensions, those behind its rows in the
reversed text the right ones. As no phrase is longer than ``depth``, suffixes only
need sorting by that many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by at least their first ``depth`` symbols."""
    rank, known = text, 1
    while known < depth:
        pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -known)
        rank, known = np.unique(pairs, return_inverse=True)[1], 2 * known
    return np.argsort(rank, kind="stable")


class _Transform:
    """Symbols in front of the sorted suffixes, and the row to which each one leads."""

    def __init__(self, text: np.ndarray, depth: int):
        self.symbols = text[_sorted_suffixes(text, depth) - 1]
        self.leads_to = np.empty(len(text), np.int64)
        self.leads_to[np.argsort(self.symbols, kind="stable")] = np.arange(len(text))


@dataclass
class Phrases:
    words: np.ndarray     # one phrase per row
    count: np.ndarray
    forward: np.ndarray   # first row of each phrase in the text's index
    backward: np.ndarray  # and in that of the reversed text


class PhraseIndex:
    """Phrases of ``text``, whose words are codes from 1; code 0 stands between passages, at the start and at the end."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text, self.depth = text.astype(np.int64), depth

    @cached_property
    def _forward(self) -> _Transform:
        return _Transform(self.text, self.depth)

    @cached_property
    def _backward(self) -> _Transform:
        return _Transform(self.text[::-1], self.depth)

    def _extended(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase with every word that stands on one side of it."""
        own, other = (phrases.forward, phrases.backward) if left else (phrases.backward, phrases.forward)
        transform = self._forward if left else self._backward
        which = np.repeat(np.arange(len(own)), phrases.count)
        within = np.arange(len(which)) - np.repeat(np.cumsum(phrases.count) - phrases.count, phrases.count)
        row = own[which] + within
        symbol = transform.symbols[row]
        order = np.argsort(which * (int(self.text.max()) + 1) + symbol, kind="stable")
        which_sorted, symbol_sorted = which[order], symbol[order]
        begins = np.flatnonzero(np.concatenate([[True], (which_sorted[1:] != which_sorted[:-1]) | (symbol_sorted[1:] != symbol_sorted[:-1])]))[:len(which)]
        count = np.diff(np.append(begins, len(which)))
        phrase, word = which_sorted[begins], symbol_sorted[begins]
        own_new = transform.leads_to[row[order[begins]]]
        other_new = other[phrase] + within[begins]  # sorting leaves each phrase's rows where they were
        words = np.concatenate([word[:, None], phrases.words[phrase]] if left else [phrases.words[phrase], word[:, None]], 1)
        real = word > 0
        forward, backward = (own_new, other_new) if left else (other_new, own_new)
        return Phrases(words[real], count[real], forward[real], backward[real])

    def phrases(self) -> Iterator[Phrases]:
        """All phrases of one word, then of two, up to ``depth``, with how often each occurs."""
        count = np.bincount(self.text)
        first = np.cumsum(count) - count
        found = Phrases(np.arange(1, len(count))[:, None], count[1:], first[1:], first[1:])
        yield found
        for length in range(1, self.depth):
            found = self._extended(found, left=length % 2 == 1)
            yield found
