"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of word bytes inside one text. Because every byte of a
multi-byte UTF-8 character is 0x80 or more, ASCII classes can be tested byte by
byte. Hashes depend only on the word's bytes, so they agree between tasks.
"""

from __future__ import annotations

import re

import numpy as np

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20
_powers: list[np.ndarray] = []


def byte_class(pattern: str) -> np.ndarray:
    return np.array([bool(re.fullmatch(pattern, chr(b))) for b in range(256)])


#: Everything but ASCII white space.
SPACED = byte_class(r"[^\x20\x09-\x0D]")
#: ASCII digits and letters, and every character beyond ASCII.
ALNUM = byte_class(r"[0-9A-Za-z\x80-\xFF]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Start, end and row of each word: maximal runs of ``word_bytes`` within a row."""
    inside = word_bytes[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    lasts = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[lasts] = inside[lasts]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        inverse = pow(_STEP, -1, 1 << 64)
        _powers[:] = [np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, k, np.uint64))])
                      for k in (_STEP, inverse)]
    return _powers


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """One 64-bit hash per word; with ``lower``, A-Z count as a-z."""
    table = _BYTE[_LOWER] if lower else _BYTE
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):  # blocks of bytes bound the memory for long texts
        stop = max(at + 1, int(np.searchsorted(end, start[at] + _BLOCK, "right")))
        base, top = start[at], end[stop - 1]
        up, down = _power_tables(max(_BLOCK, int(top - base)) + 1)
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(table[data[base:top]] * up[:top - base], out=sums[1:])
        s, e = start[at:stop] - base, end[at:stop] - base
        out[at:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = stop
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; the caller drops runs across rows."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(length):
        total += words[k:k + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
    return mix(total)


def window_starts(row: np.ndarray, length: int) -> np.ndarray:
    """Indices of the words at which ``length`` words of the same row begin."""
    n = len(row) - length + 1
    return np.flatnonzero(row[:n] == row[length - 1:]) if n > 0 else np.zeros(0, np.int64)
