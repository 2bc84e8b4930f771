"""Substring deduplication: remove passages that an earlier document already holds.

A passage is ``WINDOW`` consecutive words. A word goes if any passage covering
it also starts in a document with a smaller doc_id; passages are judged on the
input texts. Steps:

1. Anchors: every passage has one word 5-gram with the smallest hash. Equal
   passages have equal anchors, so only anchors that two documents share matter.
   They are about a fifth as many as the words.
2. Confirmation: documents with shared anchors publish the passages around
   them. A slice of documents settles what repeats inside it, and only one row
   per passage leaves it, so a passage that a third of all documents hold stays
   cheap. The rest is settled after a shuffle by passage.
3. Automata: each shard of candidate documents compiles its confirmed passages
   into an Aho-Corasick automaton, one character per word, and streams its
   documents through it to locate every occurrence.

Documents whose words equal an earlier document's are settled without these
steps. Null texts have no words, null ids are never compared, rows that repeat
a doc_id get one common decision, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import SLICE_BYTES, packed_texts, ragged, stored, text_bytes, text_slices, unpacked
from mailrisk.llm.words import SPACED, mix, window_hashes, window_starts, word_hashes, word_spans
from mailrisk.sources.tables import read_table

WINDOW = 13
_ANCHOR = 5
_SHARD_BYTES = 1 << 18  # compressed text whose passages one automaton holds


def _passages(texts: pa.Array):
    """Word hashes and rows, and for each passage its first word and its anchor."""
    data, offsets = text_bytes(texts)
    start, end, row = word_spans(data, offsets, SPACED)
    words = word_hashes(data, start, end, lower=False)
    at = window_starts(row, WINDOW)
    anchor = np.zeros(0, np.uint64)
    if len(at):
        grams = window_hashes(words, _ANCHOR)
        anchor = grams[at]
        for k in range(1, WINDOW - _ANCHOR + 1):
            anchor = np.minimum(anchor, grams[at + k])
    return words, row, at, anchor


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, row, at, anchor = _passages(batch.column("text"))
        digests = [_digest((t or "").encode().split()) for t in batch.column("text").to_pylist()]
        owner = row[at]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        sends = np.zeros(batch.num_rows, bool)
        sends[np.unique(digests, return_index=True)[1]] = True  # equal texts send their anchors once
        fresh &= sends[owner]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.bincount(row, minlength=batch.num_rows)), pa.array(digests),
            ragged(anchor[fresh].view(np.int64), np.bincount(owner[fresh], minlength=batch.num_rows), pa.int64()),
        ], ["doc_id", "n_words", "digest", "anchors"])


def _runs(values: np.ndarray) -> np.ndarray:
    """Index of the first of each run of equal values, for every value."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(begins, np.arange(len(values)), 0))


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of more than one document, with these documents."""
    rows = pa.Table.from_batches(list(batches), pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64())]))
    anchor, doc = rows.column("anchor").to_numpy(), rows.column("doc_id").to_numpy()
    order = np.lexsort((doc, anchor))
    anchor, doc = anchor[order], doc[order]
    first = _runs(anchor)
    several = np.zeros(len(doc), bool)
    np.logical_or.at(several, first, doc != doc[first])
    keep = several[first]
    yield pa.RecordBatch.from_arrays([pa.array(anchor[keep]), pa.array(doc[keep])], ["anchor", "doc_id"])


def _candidate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages around shared anchors; ``earlier`` names a smaller document of the slice that has it too."""
    for batch in text_slices(batches, "packed", SLICE_BYTES // 4):
        words, row, at, anchor = _passages(unpacked(batch.column("packed")))
        shared = batch.column("anchors").flatten().to_numpy().view(np.uint64)
        kept = np.isin(anchor, shared)
        at = at[kept]
        passage = window_hashes(words, WINDOW)[at] if len(at) else np.zeros(0, np.uint64)
        doc = batch.column("doc_id").to_numpy()[row[at]]
        place = at - np.searchsorted(row, row[at])
        order = np.lexsort((doc, passage))
        passage, doc, place = passage[order], doc[order], place[order]
        first = doc[_runs(passage)]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (passage[1:] != passage[:-1]) | (doc[1:] != doc[:-1])
        passage, doc, place, first = passage[fresh], doc[fresh], place[fresh], first[fresh]
        yield pa.RecordBatch.from_arrays([
            pa.array(passage.view(np.int64)), pa.array(doc), pa.array(place), pa.array(first, mask=first == doc),
        ], ["passage", "doc_id", "place", "earlier"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages that a smaller document of any slice holds."""
    columns = ("passage", "doc_id", "place")
    rows = pa.Table.from_batches(list(batches), pa.schema([(c, pa.int64()) for c in columns]))
    passage, doc, place = (rows.column(c).to_numpy() for c in columns)
    order = np.lexsort((doc, passage))
    passage, doc, place = passage[order], doc[order], place[order]
    first = doc[_runs(passage)] if len(doc) else doc
    late = doc > first
    yield pa.RecordBatch.from_arrays([pa.array(x[late]) for x in (doc, place, first)], ["doc_id", "place", "earlier"])


def _as_characters(words: np.ndarray) -> str:
    """One character per word; thirteen of them hold 260 bits of hash."""
    return (mix(words) % np.uint64(0x110000 - 0xE000) + np.uint64(0xE000)).astype("<u4").tobytes().decode("utf-32-le")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes every occurrence of the shard's confirmed passages."""
    for batch in text_slices(batches, "packed", _SHARD_BYTES):
        texts = unpacked(batch.column("packed"))
        words, row, _, _ = _passages(texts)
        first = np.searchsorted(row, np.arange(batch.num_rows + 1))
        coded = _as_characters(words)
        automaton = ahocorasick.Automaton()
        for i, found in enumerate(batch.column("found").to_pylist()):
            for x in found:
                phrase = coded[first[i] + x["place"]:first[i] + x["place"] + WINDOW]
                automaton.add_word(phrase, min(x["earlier"], automaton.get(phrase, x["earlier"])))
        automaton.make_automaton()
        removed, digests = [], []
        for i, (doc, text) in enumerate(zip(batch.column("doc_id").to_pylist(), texts.to_pylist())):
            own, gone = text.encode().split(), np.zeros(first[i + 1] - first[i] + 1, np.int64)
            for last, earlier in automaton.iter(coded[first[i]:first[i + 1]]):
                if earlier < doc:
                    gone[last - WINDOW + 1] += 1
                    gone[last + 1] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            removed.append(int(covered.sum()))
            digests.append(_digest([own[k] for k in np.flatnonzero(~covered)]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests)],
                                         ["doc_id", "n_removed", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)``: the digest covers the kept words, joined by spaces."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seen = stored(texts.mapInArrow(_summaries, "doc_id long, n_words long, digest string, anchors array<long>"),
                  "passage-anchors")
    known = seen.where("doc_id is not null")
    equal = known.groupBy("digest").agg(F.min("doc_id").alias("first"))

    anchors = known.select(F.explode("anchors").alias("anchor"), "doc_id").repartition("anchor") \
        .mapInArrow(_shared_anchors, "anchor long, doc_id long")
    # A slice's copies sent one set of anchors; they belong to the earliest copy anywhere.
    first_of = known.select("doc_id", "digest").join(equal, "digest").select("doc_id", "first").distinct()
    candidates = anchors.join(first_of, "doc_id").groupBy(F.col("first").alias("doc_id")) \
        .agg(F.collect_set("anchor").alias("anchors"))
    packed = texts.where("doc_id is not null").mapInArrow(packed_texts, "doc_id long, packed binary")
    read = stored(packed.join(candidates, "doc_id").dropDuplicates(["doc_id"]), "passage-candidates")
    passages = stored(read.mapInArrow(_candidate_passages, "passage long, doc_id long, place long, earlier long"),
                      "candidate-passages")
    far = passages.where("earlier is null").select("passage", "doc_id", "place").repartition("passage") \
        .mapInArrow(_settled, "doc_id long, place long, earlier long")
    near = passages.where("earlier is not null").select("doc_id", "place", "earlier")
    found = near.union(far).groupBy("doc_id").agg(F.collect_list(F.struct("place", "earlier")).alias("found"))
    located = read.select("doc_id", "packed").join(found, "doc_id") \
        .mapInArrow(_locate, "doc_id long, n_removed long, kept_sha256 string")

    copied = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= WINDOW)
    return seen.select("doc_id", "n_words", "digest").join(equal, "digest", "left").join(located, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(_digest([]))).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document's passages, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
