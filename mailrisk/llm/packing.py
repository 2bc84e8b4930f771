"""Packing documents into training sequences under several limits at once.

A sequence has room for ``tokens`` ids, ``segments`` pieces and ``loss`` ids that
bear loss. Placing pieces is vector bin packing: of the waiting pieces that fit,
the one whose needs have the largest dot product with the free room goes in.
If none fits whole, one is cut to fill the sequence. The end of a partition is
packed into sequences whose length is a power of two, which need no padding.

Each task packs its own partition and holds a bounded number of waiting pieces,
so memory does not grow with the input. Sequence ids are unique across tasks. A
null text is an empty document and still gets its end id. Rows with a null or
repeated doc_id are packed like any other. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import text_slices
from mailrisk.llm.token_ids import tokenizer_file, worker_encoder
from mailrisk.sources.tables import read_table

WAITING = 512  # pieces that a task chooses from, or more if they are too short to fill a sequence
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 2048
    loss: int = 2048


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    quiet: int  # ids of the document, counted from its start, that bear no loss

    def needs(self, length: int | None = None) -> tuple[int, int, int]:
        stop = self.start + (len(self.ids) if length is None else length)
        return stop - self.start, 1, max(0, stop - max(self.start, self.quiet))


class Packer:
    """Places pieces in sequences; ``rows`` collects what has been placed."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.room = np.array([limits.tokens, limits.segments, limits.loss], np.int64)
        self.sequence = first_sequence
        self.waiting: list[Piece] = []
        self.needs = np.zeros((0, 3), np.int64)
        self.rows: list[tuple] = []

    def add(self, pieces: list[Piece]) -> None:
        self.waiting += pieces
        self.needs = np.concatenate([self.needs, np.array([p.needs() for p in pieces], np.int64).reshape(-1, 3)])

    def _place(self, piece: Piece, offset: int) -> None:
        self.rows.append((piece.doc_id, piece.start, len(piece.ids), crc32(piece.ids.astype("<u4").tobytes()),
                          piece.doc_tokens, self.sequence, offset, piece.needs()[2]))

    def _cut(self, at: int, free: np.ndarray) -> Piece | None:
        """The longest beginning of a waiting piece that fits, taken off it."""
        whole = self.waiting[at]
        length = min(len(whole.ids), int(free[0]), max(0, whole.quiet - whole.start) + int(free[2]))
        if length <= 0 or free[1] <= 0:
            return None
        head = Piece(whole.doc_id, whole.start, whole.ids[:length], whole.doc_tokens, whole.quiet)
        whole.start, whole.ids = whole.start + length, whole.ids[length:]
        self.needs[at] = whole.needs()
        return head

    def fill_one(self) -> None:
        """Fills the next sequence from the waiting pieces."""
        total = int(self.needs[:, 0].sum())
        free = self.room.copy()
        if total < free[0]:
            free[0] = 1 << (total.bit_length() - 1)
        size, alive = int(free[0]), np.ones(len(self.waiting), bool)
        while free[0] > 0:
            fits = np.flatnonzero(alive & (self.needs <= free).all(1))
            if len(fits):
                best = fits[np.argmax(self.needs[fits] / self.room ** 2 @ free)]
                self._place(self.waiting[best], size - int(free[0]))
                free -= self.needs[best]
                alive[best] = False
                continue
            left = np.flatnonzero(alive)
            head = self._cut(left[np.argmax(self.needs[left, 0])], free) if len(left) else None
            if head is None:
                break
            self._place(head, size - int(free[0]))
            free -= head.needs()
        self.waiting = [p for p, keep in zip(self.waiting, alive) if keep]
        self.needs = self.needs[alive]
        self.sequence += 1


def _pack(batches: Iterator[pa.RecordBatch], source: Broadcast, limits: Limits) -> Iterator[pa.RecordBatch]:
    packer = Packer(limits, TaskContext.get().partitionId() << 40)

    def placed() -> pa.RecordBatch:
        rows, packer.rows = packer.rows, []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    for batch in text_slices(batches):
        ids, length = worker_encoder(source).encode(batch.column("text"))
        ends = np.cumsum(length)
        quiet = batch.column("quiet").to_pylist()
        packer.add([Piece(doc, 0, ids[e - n:e].copy(), int(n), q or 0)
                    for doc, n, e, q in zip(batch.column("doc_id").to_pylist(), length, ends, quiet)])
        while len(packer.waiting) > WAITING and packer.needs[:, 0].sum() >= limits.tokens:
            packer.fill_one()
        if packer.rows:
            yield placed()
    while packer.waiting:
        packer.fill_one()
    if packer.rows:
        yield placed()


def pack(docs: DataFrame, source: Broadcast, limits: Limits = Limits(), quiet: str | None = None) -> DataFrame:
    """One row per piece: where its ids lie in the document and in the sequence.

    ``quiet`` names a column with the number of leading ids that bear no loss,
    such as those of a prompt; without it every id bears loss.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                         (F.col(quiet) if quiet else F.lit(0)).cast("long").alias("quiet"))
    return chosen.mapInArrow(partial(_pack, source=source, limits=limits), PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file(spark))
