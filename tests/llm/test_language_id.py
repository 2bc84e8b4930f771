import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mailrisk.llm import language_id
from mailrisk.llm.language_id import Lattice, Vocabulary, distinct_words
from mailrisk.llm.token_ids import tokenizer_file


def test_forward_pass_sums_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"abc", b"ca", b"bca"])
    chance = np.random.default_rng(1).random((len(vocabulary.hashes), 2)) / 10
    words = ["abcab", "c", "zabca"]
    data, start, length, code, _ = distinct_words(pa.array([" ".join(words)]))
    got = Lattice(vocabulary, data, start, length).log_chances(chance)[code]
    piece = lambda p: vocabulary.find(language_id._hash_of(np.frombuffer(p.encode(), np.uint8), np.array([0]), len(p)))[0]
    for word, row in zip(words, got):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            found = [piece(word[a:b]) for a, b in zip(at, at[1:])]
            if min(found) >= 0:
                total += np.prod(chance[found], 0)
        assert np.allclose(np.exp(row), total)


WORDS = {"en": "the of and thing was ninety with house", "de": "der und nicht zwölf über haus schön ist", "fr": "être avec où ça les maison vingt des"}


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=12)), lang, "made-up") for i, lang in enumerate(list(WORDS) * 40)]
    odd = [(900, None, "en", "x"), (901, "", "de", "x"), (902, "12 — …!", "fr", "x"), (903, "the house " * 20000, None, "x"), (None, "und nicht", None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string").withColumn("score", F.lit(1))
    got = {r.doc_id: r for r in language_id.identify(docs, tokenizer_file(spark).value, F.col("doc_id") % 5 == 0).collect()}
    assert all(got[i].lang_pred == lang and got[i].held_out == (i % 5 == 0) for i, _, lang, _ in rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labelled_documents(documents, spark):
    docs = documents(["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify(docs, tokenizer_file(spark).value, F.lit(False)).collect()} == {"und"}
    assert language_id.identify(docs.where("false"), "", F.lit(False)).count() == 0
