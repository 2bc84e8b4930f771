import random
import re

import numpy as np
import pytest

from mailrisk.llm import shingle_join


def sets_of(texts, length):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}
        out.append(runs or ({tuple(words)} if words else set()))
    return out


def brute_force(texts, length, percent):
    sets = sets_of(texts, length)
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (12, 40, 90, 200, 200)]
    near = [edited(rng, b, rng.randrange(0, 1 + len(b) // 25)) for b in base for _ in range(14)]
    odd = [None, "", " \t\n", "one", "ONE", "one two three", "one  two\nthree", "é È", "É È", "x " * 3000, "x " * 20]
    rng.shuffle(near)
    return near + odd + near[:5]


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_matches_brute_force(documents, texts, length, percent):
    got = shingle_join.near_duplicates(documents(texts), length, percent / 100)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, length, percent)


def test_small_tiles_lose_no_link(documents, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_ROWS", 3)
    got = shingle_join.near_duplicates(documents(texts), 4, 0.85)
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 4, 85)


def test_empty_table(documents):
    assert shingle_join.near_duplicates(documents([]).where("false")).count() == 0


def test_linked_sets_lie_in_neighbouring_bands():
    lows = shingle_join.size_bands(10**6)
    tops = lows[1:-1] - 1
    assert (tops * 100 // 80 < lows[2:] * 100).all() and (np.diff(lows) > 0).all()
    assert all(t * 100 // 80 < after for t, after in zip(lows[1:-2] - 1, lows[2:-1]))
