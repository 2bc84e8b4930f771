import random
import re
from collections import Counter

import numpy as np

from mailrisk.llm.collocations import collocations
from mailrisk.llm.phrase_index import PhraseIndex


def by_counting(rows, least, top, contained=80):
    """The same report from plain counters."""
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if n >= least and len(p) > 1}
        scored = []
        for phrase, a in frequent.items():
            inside = any(100 * n >= contained * a and len(other) > len(phrase) and any(
                other[i:i + len(phrase)] == phrase for i in range(len(other))) for other, n in frequent.items())
            if not inside:
                score, _, l, r = min((2000000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    phrases = ["New York City", "as far as I know", "é clair ﬁn", "a a a a a", "of the", "of", "the", "x\x1cy z"]
    return [("".join(rng.choice(phrases) + rng.choice([" ", "  ", "\t", ", ", "\n", " ", " "]) for _ in range(rng.randint(0, 30))),
             rng.choice(["en", "de", None])) for _ in range(120)] + [(None, "en"), ("", None), (" \t.,", "fr"), ("word " * 3000, "fr")]


def test_matches_plain_counts(spark):
    rows = made_up_texts() + made_up_texts()[:5]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string, n int").repartition(3)
    for least, top in ((5, 2000), (30, 3)):
        assert sorted(tuple(r) for r in collocations(docs, least, top).collect()) == by_counting(rows, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_index_counts_every_phrase_and_keeps_both_intervals():
    rng = np.random.default_rng(2)
    text = np.concatenate([[0], rng.integers(0, 4, 500), [0]])
    seen = Counter(tuple(text[i:i + n]) for n in range(1, 5) for i in range(len(text) - n + 1))
    for found in PhraseIndex(text, 4).phrases():
        length = found.words.shape[1]
        assert {tuple(w): n for w, n in zip(found.words, found.count)} == {p: n for p, n in seen.items() if len(p) == length and 0 not in p}
        starts = lambda t: sorted(tuple(t[i:i + length]) for i in range(len(t)))
        for words, row, back in zip(found.words, found.forward, found.backward):
            assert starts(text).index(tuple(words)) == row
            assert starts(text[::-1]).index(tuple(words[::-1])) == back
