"""Benchmark decontamination: find and remove test passages in training documents.

A test item contributes every run of ``window`` consecutive words, or all its
words if it has fewer. Documents are read in shards. Each shard builds an
FM-index over its words and searches all test runs in it backwards; sampled
suffix positions locate the occurrences, and overlapping ones merge into spans.

Before indexing, a shard keeps only runs of words that the test items use and
that are long enough to hold a test run. Nothing else can match, so the result
stays exact while ordinary documents cost one pass.

The test items are read in blocks of bounded text size, and each block is
searched in all documents. A null text has no words; a null item id or an item
without words matches nothing. Extra columns of the documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.fm_index import FMIndex
from mailrisk.llm.tables import ragged, stored, text_bytes, text_slices
from mailrisk.llm.words import ALNUM, word_hashes, word_spans
from mailrisk.sources.tables import read_table

WINDOW = 10
BLOCK_CHARS = 8_000_000  # of test items that one search holds
SHARD_BYTES = 8 << 20    # of document text that one index covers

FOUND = "text string, n_words long, starts array<long>, ends array<long>, items array<string>"


def _words(texts: pa.Array):
    data, offsets = text_bytes(texts)
    start, end, row = word_spans(data, offsets, ALNUM)
    return data, offsets, start, end, row


def _item_blocks(items: DataFrame, limit: int) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, held = [], [], 0
    for name, text in items.toLocalIterator():
        if held and held + len(text) > limit:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(name)
        texts.append(text)
        held += len(text)
    yield ids, texts


def item_runs(ids: list[str], texts: list[str], window: int) -> dict:
    """Vocabulary of the items and, by length, their distinct runs with the items that hold them."""
    data, _, start, end, row = _words(pa.array(texts, pa.string()))
    vocabulary, code = np.unique(word_hashes(data, start, end, lower=True), return_inverse=True)
    code, count = code + 2, np.bincount(row, minlength=len(ids))  # 0 and 1 end texts and runs
    first = np.cumsum(count) - count
    runs = {}
    for length in np.unique(np.minimum(count[count > 0], window)):
        short = length < window
        begins = np.concatenate([np.zeros(0, np.int64), *(
            first[i] + np.arange(1 if short else count[i] - window + 1)
            for i in np.flatnonzero(count == length if short else count >= window))]).astype(np.int64)
        patterns, which = np.unique(code[begins[:, None] + np.arange(length)], axis=0, return_inverse=True)
        held = np.unique(np.stack([which.ravel(), row[begins]], 1), axis=0)
        runs[int(length)] = patterns, np.searchsorted(held[:, 0], np.arange(len(patterns) + 1)), held[:, 1]
    return {"ids": np.array(ids, object), "vocabulary": vocabulary, "runs": runs}


def _occurrences(codes: np.ndarray, row: np.ndarray, runs: dict):
    """Word index, length and item number of every occurrence of a test run."""
    if not runs or not len(codes):
        return
    shortest = min(runs)
    cut = np.flatnonzero((codes[1:] == 0) | (codes[:-1] == 0) | (row[1:] != row[:-1])) + 1
    begins = np.concatenate([[0], cut])
    length = np.diff(np.concatenate([begins, [len(codes)]]))
    keep = (codes[begins] > 0) & (length >= shortest)
    if not keep.any():
        return
    begins, length = begins[keep], length[keep] + 1  # one more for the mark after each run
    ends = np.cumsum(length)
    origin = np.arange(ends[-1]) + np.repeat(begins - ends + length, length)
    text = codes[np.minimum(origin, len(codes) - 1)]
    text[ends - 1] = 1
    index = FMIndex(text)
    for size, (patterns, bounds, items) in runs.items():
        which, place = index.search(patterns)
        yield origin[place], size, which, bounds, items


def _search(batches: Iterator[pa.RecordBatch], tests) -> Iterator[pa.RecordBatch]:
    known = tests.value
    vocabulary = known["vocabulary"]
    for batch in text_slices(batches, limit=SHARD_BYTES):
        rows = batch.num_rows
        data, _, start, end, row = _words(batch.column("text"))
        words = word_hashes(data, start, end, lower=True)
        place = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
        codes = np.where(vocabulary[place] == words, place + 2, 0) if len(vocabulary) else np.zeros(len(words), np.int64)
        change = np.zeros(len(words) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for at, size, which, bounds, items in _occurrences(codes, row, known["runs"]):
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            count = bounds[which + 1] - bounds[which]
            item = items[np.arange(count.sum()) + np.repeat(bounds[which] - np.cumsum(count) + count, count)]
            pairs.append(np.stack([np.repeat(row[at], count), item], 1))
        hit = np.cumsum(change[:-1]) > 0
        first = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
        fresh = np.concatenate([[True], row[1:] != row[:-1]])[:len(row)]
        begins = np.flatnonzero(hit & (fresh | ~np.concatenate([[False], hit[:-1]])[:len(hit)]))
        ends = np.flatnonzero(hit & ~np.concatenate([hit[1:] & ~fresh[1:], [False]])[:len(hit)]) + 1
        spans = np.bincount(row[begins], minlength=rows)
        found = np.unique(np.concatenate(pairs), axis=0)
        yield pa.RecordBatch.from_arrays([
            batch.column("document"), batch.column("text"), pa.array(np.diff(first)),
            ragged(begins - first[row[begins]], spans, pa.int64()), ragged(ends - first[row[begins]], spans, pa.int64()),
            ragged(known["ids"][found[:, 1]], np.bincount(found[:, 0], minlength=rows), pa.string()),
        ], ["document", "text", "n_words", "starts", "ends", "items"])


def find_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document with its word count, the word spans of test passages and the items they come from.

    Columns: ``document`` (the input row), ``text``, ``n_words``, ``starts``,
    ``ends`` (word numbers, end exclusive; spans of different blocks may overlap)
    and ``items`` (ids as strings).
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna().distinct()
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").cast("string"))
    schema = f"document {plain.schema['document'].dataType.simpleString()}, {FOUND}"
    result = None
    for ids, block in _item_blocks(texts, block_chars):
        tests = spark.sparkContext.broadcast(item_runs(ids, block, window))
        if result is None:
            result = plain.mapInArrow(partial(_search, tests=tests), schema)
            continue
        before = stored(result, "test-passages").select(F.struct("document", "starts", "ends", "items").alias("document"), "text")
        nested = f"document {before.schema['document'].dataType.simpleString()}, {FOUND}"
        result = before.mapInArrow(partial(_search, tests=tests), nested).select(
            "document.document", "text", "n_words", *[F.concat(f"document.{c}", c).alias(c) for c in ("starts", "ends", "items")])
    return result


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes from the first to the last word of each span."""
    for batch in text_slices(batches):
        texts = batch.column("text").to_pylist()
        spans = zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())
        for i, (starts, ends) in enumerate(spans):
            if not starts:
                continue
            raw = texts[i].encode()
            _, _, start, end, _ = _words(pa.array([texts[i]]))
            kept, at = [], 0
            for a, b in sorted(zip(starts, ends)):
                kept.append(raw[at:max(at, start[a])])
                at = max(at, end[b - 1])
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())], ["document", "text"])


def remove_test_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with the same columns, their texts without test passages."""
    found = find_test_passages(docs, items, window).select("document", "text", "starts", "ends")
    kind = found.schema["document"].dataType.simpleString()
    cut = found.mapInArrow(_cut, f"document {kind}, text string")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the benchmark items found."""
    found = find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    spans = F.array_sort(F.arrays_zip("starts", "ends"))
    reach = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to"))
    covered = F.aggregate(spans, reach, lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["ends"] - F.greatest(done["to"], s["starts"]))).alias("n"),
        F.greatest(done["to"], s["ends"]).alias("to")), lambda done: done["n"])
    names = F.array_sort(F.array_distinct("items"))
    return found.select(F.col("document.doc_id").alias("doc_id"), "n_words", covered.alias("n_hit"),
                        F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (covered > 0).alias("contaminated"))
