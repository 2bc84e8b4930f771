import random
import re

import numpy as np

from mailrisk.llm.token_counts import LongestMatch, count_tokens, pieces_of
from mailrisk.llm.token_ids import tokenizer_file


def greedy(word, final, inner):
    """Longest match from the left, piece by piece; an end mark left alone costs nothing."""
    n, at = 0, 0
    while at < len(word):
        ends = [len(word)] if word[at:] in final else []
        inside = [e for e in range(at + 1, len(word) + 1) if word[at:e] in inner]
        at = max(ends + inside)
        n += 1
    return n


def test_matches_greedy_matching_on_random_vocabularies():
    rng = random.Random(2)
    for _ in range(30):
        make = lambda: {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 6))) for _ in range(12)}
        final, inner = make() | {b"a", b"b", b"c"}, make() | {b"a", b"b", b"c"}
        words = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 15))) for _ in range(60)]
        length = np.array([len(w) for w in words])
        got = LongestMatch(sorted(final), sorted(inner)).count(
            np.frombuffer(b"".join(words), np.uint8), np.cumsum(length) - length, length)
        for word, n in zip(words, got):
            assert greedy(word, final, inner) == n


def test_counts_of_documents(spark, documents):
    source = tokenizer_file(spark)
    final, inner = map(set, pieces_of(source.value))
    texts = [None, "", " \n", "Hello HELLO, world!", "12 3", "é" * 40, "antidisestablishmentarianism ...", "z" * 300]
    rows = sorted(map(tuple, count_tokens(documents(texts), source).collect()))
    for (i, n_words, n_tokens), text in zip(rows, texts):
        words = [w.lower().encode() for w in re.findall(r"[^\W\d_]+|\d|[^\w\s]+", text or "")]
        assert n_words == len(words)
        assert n_tokens == sum(greedy(w, final, inner) for w in words)
    assert count_tokens(documents([]).where("false"), source).count() == 0
