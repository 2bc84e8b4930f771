"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which a
forward pass computes without listing them; a text's is the product over its
words. Piece probabilities are learned by expectation-maximisation from labelled
documents: the expected use of each piece over all segmentations.

Learning reads at most about ``TRAINING_DOCS`` documents of each language,
chosen by hash. Prediction reads every whole text. A slice of documents scores
each distinct word once. Words are runs of letters; ASCII letters count in lower
case, and words over ``SPAN`` bytes are scored in stretches of that length.

Texts that are null or have no letter get ``und`` with score 0, as does every
text when no labelled document exists. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import text_bytes, text_slices
from mailrisk.llm.token_counts import pieces_of
from mailrisk.llm.token_ids import tokenizer_file
from mailrisk.llm.words import byte_class, word_hashes, word_spans
from mailrisk.sources.tables import read_table

TRAINING_DOCS = 400
ITERATIONS = 4
LONGEST_PIECE = 10  # bytes
SPAN = 32           # bytes of a word that are scored together
_LETTERS = byte_class(r"[A-Za-z\x80-\xFF]")
_BLOCK = 20_000     # words in one lattice


class Vocabulary:
    """Finds pieces by hash; ``first`` leads from a hash's top bits to its place among the sorted hashes."""

    def __init__(self, pieces: list[bytes]):
        pieces = sorted({p.lower() for p in pieces if len(p) <= LONGEST_PIECE} | {bytes([b]) for b in range(256)})
        length = np.array([len(p) for p in pieces])
        ends = np.cumsum(length)
        hashes = word_hashes(np.frombuffer(b"".join(pieces), np.uint8), ends - length, ends, lower=False)
        order = np.argsort(hashes)
        self.hashes, self.length = hashes[order], length[order]
        self.first = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        self.deepest = int(np.diff(self.first).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash's piece, or -1."""
        top = (hashes >> np.uint64(44)).astype(np.int64)
        low, high = self.first[top], self.first[top + 1]
        found = np.full(len(hashes), -1)
        for k in range(self.deepest):
            some = np.flatnonzero(low + k < high)
            same = some[self.hashes[low[some] + k] == hashes[some]]
            found[same] = low[same] + k
        return found


def distinct_words(texts: pa.Array):
    """The bytes of all texts, each distinct word's start and length, and every word's number and row."""
    data, offsets = text_bytes(texts)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = lower[data]
    start, end, row = word_spans(data, offsets, _LETTERS)
    parts = -(-(end - start) // SPAN)
    if len(parts) and parts.max() > 1:
        step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * SPAN
        start, end, row = np.repeat(start, parts) + step, np.repeat(end, parts), np.repeat(row, parts)
        end = np.minimum(end, start + SPAN)
    code, distinct = pd.factorize(word_hashes(data, start, end, lower=False))
    first = np.empty(len(distinct), np.int64)
    first[code[::-1]] = np.arange(len(code))[::-1]
    return data, start[first], (end - start)[first], code, row


class Lattice:
    """All pieces inside some words, by where they end."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray, length: np.ndarray):
        self.words, self.length = len(start), length
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for end in range(1, int(length.max(initial=0)) + 1):
            long_enough = np.flatnonzero(length >= end)
            to = start[long_enough] + end
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                found = vocabulary.find(_hash_of(data, to - size, size))
                some = found >= 0
                if some.any():
                    self.steps.append((end - size, end, long_enough[some], found[some]))

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Probability of each beginning of each word, per language: ``[position, word, language]``."""
        alpha = np.zeros((SPAN + 1, self.words, chance.shape[1]))
        alpha[0] = 1
        for begin, end, word, piece in self.steps:
            alpha[end, word] += alpha[begin, word] * chance[piece]
        return alpha

    def log_chances(self, chance: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(self.forward(chance)[self.length, np.arange(self.words)], 1e-300))

    def expected_use(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece, when each word occurs ``weight`` times in each language."""
        alpha, rest = self.forward(chance), np.zeros((SPAN + 1, self.words, chance.shape[1]))
        every = np.arange(self.words)
        rest[self.length, every] = weight / np.maximum(alpha[self.length, every], 1e-300)
        use = np.zeros_like(chance)
        for begin, end, word, piece in reversed(self.steps):
            after = rest[end, word] * chance[piece]
            rest[begin, word] += after
            np.add.at(use, piece, after * alpha[begin, word])
        return use


def _hash_of(data: np.ndarray, start: np.ndarray, size: int) -> np.ndarray:
    """``word_hashes`` for stretches of one common size, which may overlap."""
    return word_hashes(data[start[:, None] + np.arange(size)].ravel(), np.arange(len(start)) * size,
                       np.arange(1, len(start) + 1) * size, lower=False)


def learn(texts: list[str], labels: list[str], pieces: list[bytes]) -> tuple[list[str], Vocabulary, np.ndarray]:
    """Languages, vocabulary and piece probabilities, one column per language."""
    languages, language = np.unique(np.array(labels, object).astype(str), return_inverse=True)
    vocabulary = Vocabulary(pieces)
    data, start, length, code, row = distinct_words(pa.array(texts, pa.string()))
    weight = np.zeros((len(start), len(languages)))
    np.add.at(weight, (code, language[row]), 1)
    chance = np.repeat(256.0 ** -vocabulary.length[:, None] + 1e-6, len(languages), 1)
    lattices = [(slice(at, at + _BLOCK), Lattice(vocabulary, data, start[at:at + _BLOCK], length[at:at + _BLOCK]))
                for at in range(0, len(start), _BLOCK)]
    for _ in range(ITERATIONS):
        use = sum(lattice.expected_use(chance, weight[part]) for part, lattice in lattices) + 0.01
        chance = use / use.sum(0)
    return languages.tolist(), vocabulary, chance


def _predict(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    languages, vocabulary, chance = model.value
    for batch in text_slices(batches):
        data, start, length, code, row = distinct_words(batch.column("text"))
        scores = np.concatenate([np.zeros((0, len(languages))), *(
            Lattice(vocabulary, data, start[at:at + _BLOCK], length[at:at + _BLOCK]).log_chances(chance)
            for at in range(0, len(start), _BLOCK))])
        total = np.stack([np.bincount(row, weights=scores[code, k], minlength=batch.num_rows) for k in range(len(languages))], 1)
        odds = np.exp(total - total.max(1, keepdims=True))
        best = odds.argmax(1)
        known = batch.column("lettered").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("held_out"),
            pa.array(np.where(known, np.array(languages, object)[best], "und"), pa.string()),
            pa.array(np.where(known, odds.max(1) / odds.sum(1), 0.0))], ["doc_id", "held_out", "lang_pred", "score"])


def training_sample(labelled: DataFrame, size: int = TRAINING_DOCS) -> DataFrame:
    """About ``size`` documents of each language at most, the same ones each time."""
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()  # one row per language
    if not counts:
        return labelled.select("text", "lang")
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, size / r.n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < share[F.col("lang")]).select("text", "lang")


def identify(docs: DataFrame, tokenizer: str, held_out: Column) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``; learns only from rows where ``held_out`` is false."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    sample = training_sample(rows.where("not held_out and lang is not null and text is not null")).collect()
    plain = rows.select("doc_id", "text", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not sample:
        return plain.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    final, inner = pieces_of(tokenizer)
    model = spark.sparkContext.broadcast(learn([r.text for r in sample], [r.lang for r in sample], final + inner))
    return plain.mapInArrow(partial(_predict, model=model), "doc_id long, held_out boolean, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them, by checksum of the id, is never learned from."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return identify(read_table(spark, data_dir, "documents"), tokenizer_file(spark).value, fold == 0)
