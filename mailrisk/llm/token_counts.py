"""Word-piece lengths by greedy longest match, without building the pieces.

The vocabulary is a trie over bytes. Failure links tell where matching goes on
when no longer piece exists, and each link knows how many pieces it completes.
Both are folded into one table of next states and piece counts, so a text costs
one table look-up per byte, however its pieces overlap. Many words advance
through the table at once.

The pieces come from a public tokenizer file with word-end marks: a piece with
the mark may only end a word. Where only the mark is left, it costs nothing. Words are runs of
letters, single digits, or runs of other signs; ASCII letters count in lower
case. Every single byte is a piece, so each word has a length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import text_bytes, text_slices
from mailrisk.llm.token_ids import tokenizer_file
from mailrisk.sources.tables import read_table

_workers: dict[int, "LongestMatch"] = {}


def byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def pieces_of(tokenizer: str) -> tuple[list[bytes], list[bytes]]:
    """Pieces that end a word and pieces that do not, from a tokenizer's JSON."""
    model, letters = json.loads(tokenizer)["model"], byte_alphabet()
    mark = model["end_of_word_suffix"]
    final, inner = [], []
    for piece in model["vocab"]:
        ends = piece.endswith(mark)
        text = piece[:-len(mark)] if ends else piece
        if text and all(c in letters for c in text):
            (final if ends else inner).append(bytes(letters[c] for c in text))
    return final, inner


class LongestMatch:
    """Symbols are the bytes and, as 256, the end of a word."""

    def __init__(self, final: list[bytes], inner: list[bytes]):
        used = sorted({b for p in (*final, *inner) for b in p})
        self.symbol = np.zeros(256, np.int64)
        self.symbol[used] = np.arange(len(used))
        end = len(used)
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in ([*map(int, self.symbol[list(p)]), *last] for last, group in (([end], final), ([], inner)) for p in group):
            state = 0
            for s in piece:
                if s not in children[state]:
                    children[state][s] = len(children)
                    children.append({})
                    is_piece.append(False)
                state = children[state][s]
            is_piece[state] = True
        # step[s, x] and done[s, x]: the next state, and the pieces completed on the way there.
        self.step = np.zeros((len(children), end + 1), np.int32)
        self.done = np.zeros((len(children), end + 1), np.uint16)
        fail, popped = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            if state:  # without a child, go on from the failure link with its pieces counted
                self.step[state] = self.step[fail[state]]
                self.done[state] = self.done[fail[state]] + popped[state]
            for s, child in children[state].items():
                if is_piece[child]:
                    fail[child], popped[child] = 0, 1
                elif state:
                    fail[child] = self.step[fail[state], s]
                    popped[child] = popped[state] + self.done[fail[state], s]
                self.step[state, s], self.done[state, s] = child, 0
                queue.append(child)
        self.end, self.rest = end, popped

    def count(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Number of pieces of each word."""
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        state, pieces = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        symbols = self.symbol[data]
        active = np.searchsorted(-length, -np.arange(int(length[0]) if len(length) else 0), "left")
        for at, n in enumerate(active):  # words longer than ``at`` come first
            s = symbols[start[:n] + at]
            pieces[:n] += self.done[state[:n], s]
            state[:n] = self.step[state[:n], s]
        pieces += self.done[state, self.end]
        pieces += self.rest[self.step[state, self.end]]
        out = np.empty(len(order), np.int64)
        out[order] = pieces
        return out


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and row of runs of letters, single digits and runs of other signs."""
    kind = np.full(256, 3, np.uint8)
    kind[[32, *range(9, 14)]] = 0
    kind[48:58] = 2
    kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    k = kind[data]
    begins = np.ones(len(data), bool)
    begins[1:] = (k[1:] != k[:-1]) | (k[1:] == 2)
    begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(data)))
    word = k[start] > 0
    start, length = start[word], length[word]
    return start, length, np.searchsorted(offsets, start, "right") - 1


def _matcher(source: Broadcast) -> LongestMatch:
    key = hash(source.value)
    if key not in _workers:
        _workers[key] = LongestMatch(*pieces_of(source.value))
    return _workers[key]


def _count(batches: Iterator[pa.RecordBatch], source: Broadcast) -> Iterator[pa.RecordBatch]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        data = lower[data]
        start, length, row = split_words(data, offsets)
        pieces = _matcher(source).count(data, start, length)
        rows = batch.num_rows
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.bincount(row, minlength=rows)),
            pa.array(np.bincount(row, weights=pieces, minlength=rows).astype(np.int64)),
        ], ["doc_id", "n_words", "n_tokens"])


def count_tokens(docs: DataFrame, source: Broadcast) -> DataFrame:
    """``(doc_id, n_words, n_tokens)``; null and empty texts have no words. Extra columns are ignored."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(partial(_count, source=source), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy longest-match token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(spark))
