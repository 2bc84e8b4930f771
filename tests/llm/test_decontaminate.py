import hashlib
import re

import numpy as np
import pytest

from mailrisk.llm import decontaminate
from mailrisk.llm.fm_index import FMIndex


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window):
    out = []
    for i, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for name, item in items:
            run = words_of(item)
            n = min(window, len(run))
            runs = {tuple(run[k:k + n]) for k in range(len(run) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if n and tuple(words[k:k + n]) in runs:
                    hit.update(range(k, k + n))
                    found.add(str(name))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(words), len(hit), len(found), digest, bool(hit)))
    return out


ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
ITEMS = [(1, ITEM), (2, "Short ones, too"), (10, ITEM + " nu"), (3, None), (None, "alpha beta"), (4, "... !"), (2, "Short ones, too")]
TEXTS = ["plain words only", f"before {ITEM.upper()} after", ITEM.replace(" ", ", "), "short ones too short ones too",
         None, "", "ones too short", "éa " * 9, "beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu" * 3,
         "x " * 30000 + ITEM, ITEM + " " + ITEM, "alpha beta"]


@pytest.mark.parametrize("block_chars", [10, 10**6])
def test_matches_brute_force(spark, documents, tmp_path, block_chars, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    documents(TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    monkeypatch.setattr(decontaminate.find_test_passages, "__defaults__", (10, block_chars))
    got = decontaminate.contaminated_documents(spark, str(tmp_path))
    want = brute_force(TEXTS, [x for x in ITEMS if x[0] is not None], 10)
    assert sorted(map(tuple, got.collect())) == want


def test_removal_keeps_the_rest_and_all_columns(spark, documents):
    items = spark.createDataFrame(ITEMS[:2], "item_id long, text string")
    docs = documents(TEXTS)
    out = decontaminate.remove_test_passages(docs, items)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[0] == TEXTS[0] and texts[4] is None and texts[1] == "before  after" and texts[10] == ""


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(1, 5, 500)
    patterns = rng.integers(1, 7, (60, 3))
    which, place = FMIndex(text).search(patterns)
    want = {(i, k) for i, p in enumerate(patterns) for k in range(498) if (text[k:k + 3] == p).all()}
    assert set(zip(which.tolist(), place.tolist())) == want and len(which) == len(want)
