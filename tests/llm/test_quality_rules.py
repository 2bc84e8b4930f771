import random
import re
from collections import Counter

import numpy as np

from mailrisk.llm import quality_rules


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if counts[r] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(rng, n=120):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_statistics_match_brute_force(documents):
    rng = random.Random(1)
    texts = [None, "", "  \n", "a b", "a b c", "a b c a b c", "x x x x x", "é $ü <b>\né $ü <b>\n\n é", "a\tb\x0bc\rd"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)]
    texts += ["\n".join(rng.choice(["one", "two ", " "]) for _ in range(9)) for _ in range(9)] + ["w " * 20000]
    rows = quality_rules.with_statistics(documents(texts)).select("doc_id", *quality_rules.STATISTICS).collect()
    assert sorted(map(tuple, rows)) == [(i, *statistics(t)) for i, t in enumerate(texts)]


def test_rejects_outliers_and_keeps_ordinary_documents(documents):
    rng = random.Random(4)
    clean = [prose(rng, rng.randrange(60, 400)) for _ in range(150)]
    noisy = [re.sub(" ", "%%% ", prose(rng)) for _ in range(20)]
    odd = [None, "", prose(rng, 49), prose(rng, 20) + " again and again" * 30]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(clean + noisy + odd)).collect()}
    assert all(rows[i].kept for i in range(150))
    assert not any(rows[i].kept for i in range(150, 174))
    assert [rows[i].base_failed for i in range(168, 174)] == [False, False, True, True, True, True]


def test_repetition_alone_makes_an_outlier_in_a_clean_group(documents):
    rng = random.Random(7)
    phrase = prose(rng, 9)
    texts = [prose(rng, 200) for _ in range(150)]
    texts += [" ".join([prose(rng, 200 - 9 * n)] + [phrase] * n) for n in (10, 6)]
    rows = {r.doc_id: r for r in quality_rules.judge(documents(texts)).collect()}
    assert [rows[i].n_repeat_words for i in (150, 151)] == [90, 54]
    assert not rows[150].base_failed and not rows[150].kept and rows[151].kept
    assert all(rows[i].kept for i in range(150))


def test_distance_is_that_of_the_estimated_covariance(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 4)) @ np.array([[1, .5, 0, 0], [0, 1, .3, 0], [0, 0, 1, .8], [0, 0, 0, 1]])
    rows = spark.createDataFrame([("en", None or "", *map(float, p)) for p in points], "lang string, source string, x_0 double, x_1 double, x_2 double, x_3 double")
    cores = quality_rules._core_estimates(rows)
    core = cores.collect()[0]
    factor = np.array([[core[f"l_{i}{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
    centre = np.array([core[f"m_{i}"] for i in range(4)])
    want = [(p - centre) @ np.linalg.inv(factor @ factor.T) @ (p - centre) for p in points]
    got = [r.d2 for r in quality_rules._with_distance(rows, cores).orderBy("x_0").collect()]
    assert np.allclose(got, np.array(want)[np.argsort(points[:, 0])])
    assert 0.6 < np.trace(factor @ factor.T) / np.trace(np.cov(points.T)) < 1.5


def test_empty_table(documents):
    assert quality_rules.judge(documents([]).where("false")).count() == 0
