"""Phrases whose words occur together more often than apart, per language.

Texts are cut at punctuation and line ends. Phrases of two to ``LONGEST`` words with
at least ``least`` occurrences are scored by their count against those of the two
parts they can be cut into; the least favourable cut counts. Phrases that mostly
occur inside one longer phrase are dropped.

Each task indexes its texts in shards (see :mod:`mailrisk.llm.phrase_index`), which
list their phrases with counts, and Spark adds the shards up. That takes two passes:
the first counts words and pairs of words. A longer phrase can only be frequent if
all its pairs are, so the second pass cuts the texts at rare pairs first. The
frequent pairs travel as a bit table of fixed size; pairs that share a bit with a
frequent one only cost work, and every count is exact.

A null text is empty, a null language is ``und``. Repeated rows count each time, ids
play no part, and extra columns are ignored. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk.llm.phrase_index import PhraseIndex
from mailrisk.llm.tables import stored, text_bytes, text_slices
from mailrisk.llm.words import byte_class, mix, window_hashes, word_hashes, word_spans
from mailrisk.sources.tables import read_table

LONGEST = 4
PAIR_BITS = 1 << 27      # of the table of frequent pairs: 16 MB at any size of corpus
UNKNOWN = "und"
_WORD = byte_class(r"[^\x20\x09.,;:!?\x0A-\x0D]")
_BREAK = byte_class(r"[.,;:!?\x0A-\x0D]")
COUNTS = "lang string, words int, phrase string, n long"


def _coded(batch: pa.RecordBatch):
    """Hash of each word and its language, whether it continues the word before it, its bytes' place and its row."""
    data, offsets = text_bytes(pc.ascii_lower(batch.column("text").fill_null("")))
    start, end, row = word_spans(data, offsets, _WORD)
    langs = pa.array(batch.column("lang").to_pylist(), pa.string())
    code, names = pd.factorize(np.array(langs.fill_null(UNKNOWN).to_pylist(), object))
    lang_bytes, lang_offsets = text_bytes(pa.array(names, pa.string()))
    seeds = word_hashes(lang_bytes, lang_offsets[:-1], lang_offsets[1:], lower=False) if len(lang_bytes) else np.zeros(len(names), np.uint64)
    hashes = mix(word_hashes(data, start, end, lower=False) ^ (mix(seeds)[code[row]] if len(row) else np.zeros(0, np.uint64)))
    breaks = np.append(np.int32(0), np.cumsum(_BREAK[data], dtype=np.int32))
    follows = np.zeros(len(start), bool)
    follows[1:] = (row[1:] == row[:-1]) & (breaks[start[1:]] == breaks[end[:-1]])
    return hashes, follows, (data, start, end), code[row] if len(row) else row, names


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    """The bit of each two neighbouring words."""
    return (window_hashes(hashes, 2) & np.uint64(PAIR_BITS - 1)).astype(np.int64)


def _shard_counts(batches: Iterator[pa.RecordBatch], shortest: int, longest: int, pairs: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Counts of each shard's phrases of ``shortest`` to ``longest`` words, without those that hold a rare pair."""
    for batch in text_slices(batches):
        hashes, follows, (data, start, end), lang, names = _coded(batch)
        if pairs is not None and len(hashes) > 1:
            slot = _pair_slots(hashes)
            follows[1:] &= (pairs.value[slot >> 3] >> (slot & 7) & 1).astype(bool)
        begins = np.flatnonzero(~follows)
        length = np.diff(np.append(begins, len(hashes)))
        kept = np.flatnonzero(np.repeat(length >= shortest, length))
        if not len(kept):
            continue
        code, distinct = pd.factorize(hashes[kept])
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = kept[::-1]
        raw = data.tobytes()
        words = pa.array([raw[start[k]:end[k]].decode() for k in first], pa.string())
        fresh = np.flatnonzero(~follows[kept])
        index = PhraseIndex(np.concatenate([np.insert(code + 1, fresh, 0), [0]]), longest)
        for size, found in enumerate(index.phrases(), 1):
            for at in range(0, len(found.count) if size >= shortest else 0, 100_000):
                part = found.words[at:at + 100_000] - 1
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(column)) for column in part.T], " ")
                yield pa.RecordBatch.from_arrays([
                    pa.array(names[lang[first[part[:, 0]]]], pa.string()), pa.array(np.full(len(part), size), pa.int32()),
                    phrase, pa.array(found.count[at:at + 100_000])], ["lang", "words", "phrase", "n"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        hashes, _, _, _, _ = _coded(batch)
        slot = _pair_slots(hashes)[::2]  # each row has two words
        yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(slot & 63, pa.int32())], ["block", "bit"])


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """The bits of all frequent pairs, at most ``PAIR_BITS`` of them."""
    blocks = pairs.select(F.col("phrase").alias("text"), "lang").mapInArrow(_slots, "block long, bit int") \
        .groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(PAIR_BITS // 64, np.int64)
    table[blocks.column("block").to_numpy()] = blocks.column("bits").to_numpy()
    return table.view(np.uint8)


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``LONGEST`` words with at least ``least`` occurrences, and the number of words of each language."""
    texts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))

    def summed(shortest, longest, pairs=None):
        found = texts.mapInArrow(partial(_shard_counts, shortest=shortest, longest=longest, pairs=pairs), COUNTS)
        return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))

    # Rare words count towards their language's total, so they are kept until it is known.
    short = stored(summed(1, 2).where(f"n >= {least} or words = 1"), "short-phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(_pair_table(short.where("words = 2")))
    long = stored(summed(3, LONGEST, pairs).where(f"n >= {least}"), "long-phrases")
    return short.where(f"n >= {least}").union(long), short.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, contained: int = 80) -> DataFrame:
    """The ``top`` phrases of each language, by score.

    ``a``, ``l`` and ``r`` count the phrase and both parts of its least favourable
    cut, ``n`` all words of the language. A phrase is dropped if a longer one has at
    least ``contained`` per cent of its occurrences.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ", -1)
    joined = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    # A phrase of one more word is the best case of all longer ones.
    longer = counts.where("words > 2").select("lang", "n", F.explode(F.array(
        joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    free = counts.where("words > 1").join(longer, ["lang", "phrase"], "left") \
        .where(f"inside is null or cast(inside as decimal(38,0)) * 100 < cast(n as decimal(38,0)) * {contained}")
    cuts = free.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("head"),
                joined(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("tail"))
    side = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (l + r) as long)")
    scored = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")) \
        .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    dealt = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))  # a language may hold most phrases
    best = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
