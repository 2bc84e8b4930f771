import hashlib
import random
import re

from mailrisk.llm.repeated_passages import WINDOW, remove_repeated_passages


def brute_force(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - WINDOW + 1):
            first.setdefault(tuple(w[k:k + WINDOW]), i)
    out = []
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w) - WINDOW + 1) if first[tuple(w[k:k + WINDOW])] < i for j in range(WINDOW)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_matches_brute_force(documents):
    rng = random.Random(11)
    word = lambda: rng.choice(["de", "la", "é", "x"]) + str(rng.randrange(60))
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    texts = [None, "", " \n", "few words"]
    for _ in range(60):
        parts = [x for _ in range(rng.randrange(1, 4)) for x in ([word() for _ in range(rng.randrange(25))], rng.choice(passages))]
        texts.append(rng.choice([" ", "  ", "\n", "\t "]).join(x for p in parts for x in p))
    texts += texts[:20] + ["again " * 400, "again " * 30, "again " * 13, "again " * 12, "a" * 50000]
    rng.shuffle(texts)
    assert sorted(map(tuple, remove_repeated_passages(documents(texts)).collect())) == brute_force(texts)


def test_repeated_rows_and_empty_tables(documents):
    docs = documents(["one two three " * 9, "one two three " * 7])
    got = remove_repeated_passages(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in got) == [(0, 27, 0)] * 2 + [(1, 21, 21)] * 2
    assert remove_repeated_passages(docs.where("false")).count() == 0
