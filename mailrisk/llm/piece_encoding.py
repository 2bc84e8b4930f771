"""Encoding and decoding with merge-type piece vocabularies.

A text's symbols are merged pair by pair: all adjacent pairs that form a piece wait
in an agenda, the best score first and the leftmost among equals, and each merge
adds the pairs with its new neighbours. Characters without a piece become bytes.

No piece has a space after another character, so merges never cross the beginning
of a run of spaces. Texts are cut there into units, and each worker keeps the ids
of the units that it has met, by 64-bit hash. New units of an Arrow batch are also
encoded by the sentencepiece library, and a difference raises an error. The library
turns the ids back into text.

A null text is an empty one and has only its end id. Rows with a null or repeated
doc_id are encoded like any other. Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mailrisk.llm.tables import ragged, text_bytes, text_slices
from mailrisk.llm.words import word_hashes
from mailrisk.sources.tables import read_table

SPACE = "▁"       # stands for a space in pieces
KNOWN_UNITS = 500_000  # that one worker keeps
KNOWN_BYTES = 256      # a longer unit is not kept
_workers: dict[int, "PieceEncoder"] = {}


def piece_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The model file for the executors; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def worker_encoder(model: Broadcast) -> PieceEncoder:
    """This worker's encoder for a model; it stays between tasks."""
    key = hash(model.value)
    if key not in _workers:
        _workers[key] = PieceEncoder(model.value)
    return _workers[key]


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        plain = [i for i in numbers if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [i for i in numbers if library.is_byte(i)]
        if len(self.bytes) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids) \
                or any(library.is_unused(i) for i in plain) or library.normalize(" A ﬁ\t") != f"{SPACE}{SPACE}A{SPACE}ﬁ\t":
            raise ValueError("the model needs byte pieces, spaces only at the front of pieces, and texts taken as they are")
        self.known: dict[int, bytes] = {}

    def merge(self, unit: str) -> list[int]:
        """The ids of a text in which ``SPACE`` stands for spaces."""
        costs, size = self.costs, len(unit)
        symbols: list[str | None] = list(unit)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, unit, unit[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if symbols[left] is None or right == size or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = piece, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                pair = piece + symbols[following]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if (previous := before[left]) >= 0:
                pair = symbols[previous] + piece
                if pair in costs:
                    heappush(agenda, (costs[pair], previous, pair))
        ids = []
        for symbol in symbols:
            if symbol is not None:
                number = self.ids.get(symbol)
                ids += [number] if number is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def _encode_new(self, units: list[str]) -> list[bytes]:
        """Ids of units that begin with a space, as the library gives them too."""
        merged = [self.merge(unit.replace(" ", SPACE)) for unit in units]
        expected = self.library.encode([unit[1:] for unit in units], num_threads=1)  # the library adds the first space
        for unit, ids, other in zip(units, merged, expected):
            if ids != other and unit != " ":
                raise ValueError(f"{unit!r} has the ids {ids}, but the library gives {other}")
        return [np.array(ids, "<u4").tobytes() for ids in merged]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and the number of ids of each text."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_bytes(texts)
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[:len(start)]
        row = np.searchsorted(offsets, start, "right") - 1
        code, distinct = pd.factorize(word_hashes(data, start, end, lower=False))
        first = np.empty(len(distinct), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]

        found = [self.known.get(h) for h in distinct.tolist()]
        new = [k for k, ids in enumerate(found) if ids is None]
        raw = data.tobytes()
        encoded = self._encode_new([raw[start[first[k]]:end[first[k]]].decode() for k in new])
        if len(self.known) > KNOWN_UNITS:
            self.known = {}
        for k, ids in zip(new, encoded):
            found[k] = ids
            if end[first[k]] - start[first[k]] <= KNOWN_BYTES:
                self.known[int(distinct[k])] = ids
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids = np.frombuffer(b"".join(found), "<u4")
        begin, count = (np.cumsum(counts) - counts)[code], counts[code]
        flat = ids[np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)]
        length = np.bincount(row, weights=count, minlength=len(texts)).astype(np.int64)
        return np.insert(flat, np.cumsum(length), self.library.eos_id()), length + 1


def _round_trip(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(model)
    for batch in text_slices(batches):
        ids, length = encoder.encode(batch.column("text"))
        rows = [part.tolist() for part in np.split(ids, np.cumsum(length)[:-1])]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), ragged(ids.astype(np.int32), length, pa.int32()),
            pa.array(encoder.library.decode(rows, num_threads=1), pa.string())], ["doc_id", "ids", "decoded"])


def encode_pieces(docs: DataFrame, model: Broadcast) -> DataFrame:
    """``doc_id``, the piece ``ids`` of the text with an end id, and the text ``decoded`` from them."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(partial(_round_trip, model=model), "doc_id long, ids array<int>, decoded string")


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    return encode_pieces(read_table(spark, data_dir, "documents"), piece_model(spark)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
