"""Token files: seekable Zstandard frames with a checksum for each.

A file holds the ids of its documents one after the other, as unsigned 16- or
32-bit little-endian integers, in independent frames of at most ``FRAME_BYTES``.
One more frame has the document index: the ids' width, then each document's id
and number of ids. A seek table ends the file, in the public seekable format: a
skippable frame with both sizes and a checksum of every frame. A reader fetches
the table and the index, then decompresses only the frames it needs.

Files are written and read through ``pyarrow.fs``, which honours the folder's
URI. A task that runs again writes a new file, and only files of finished tasks
are listed, so a lost executor leaves no half-written data behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mailrisk.llm.tables import stored, text_slices
from mailrisk.llm.token_ids import tokenizer_file, worker_encoder
from mailrisk.session import new_output_dir
from mailrisk.sources.tables import read_table

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)  # stands for a null doc_id in the index


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://")
                                  else uri if "://" in uri else f"file://{uri}")


class TokenFileWriter:
    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.packer = zstandard.ZstdCompressor(level=1)
        self.table, self.held, self.size = [], [], 0
        self.docs, self.counts = [], []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.sink.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(data), xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, docs: list[int], counts: np.ndarray, ids: np.ndarray) -> None:
        """Appends documents; ``ids`` has the ids of all of them."""
        self.docs += docs
        self.counts.append(counts)
        self.held.append(ids.astype(f"<u{self.width}").tobytes())
        self.size += len(self.held[-1])
        if self.size >= FRAME_BYTES:
            data = b"".join(self.held)
            whole = len(data) - len(data) % FRAME_BYTES
            for at in range(0, whole, FRAME_BYTES):
                self._frame(data[at:at + FRAME_BYTES])
            self.held, self.size = [data[whole:]], len(data) - whole

    def close(self) -> None:
        if self.size:
            self._frame(b"".join(self.held))
        counts = np.concatenate([np.zeros(0, np.int64), *self.counts])
        self._frame(struct.pack("<q", self.width) + np.array(self.docs, "<i8").tobytes() + counts.astype("<i8").tobytes())
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), _CHECKSUMS, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(body)) + body)


class TokenFileReader:
    """Random access to the documents of one file by their position in it."""

    def __init__(self, source):
        self.source = source
        length = source.size()
        source.seek(length - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE or not flags & _CHECKSUMS:
            raise ValueError("not a token file")
        source.seek(length - 9 - 12 * frames)
        table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.packed, self.sums = table[:, 0], table[:, 2]
        self.at = np.concatenate([[0], np.cumsum(self.packed)])
        self.begins = np.concatenate([[0], np.cumsum(table[:, 1])])
        self.unpacker, self.last = zstandard.ZstdDecompressor(), (-1, b"")
        index = self._frame(frames - 1)
        self.width = struct.unpack("<q", index[:8])[0]
        self.docs, self.counts = np.frombuffer(index[8:], "<i8").reshape(2, -1)
        self.starts = np.cumsum(self.counts) - self.counts

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            self.source.seek(int(self.at[k]))
            data = self.unpacker.decompress(self.source.read(int(self.packed[k])))
            if xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[k]:
                raise ValueError(f"frame {k} is damaged")
            self.last = k, data
        return self.last[1]

    def ids(self, position: int) -> np.ndarray:
        begin = int(self.starts[position]) * self.width
        end = begin + int(self.counts[position]) * self.width
        parts, k = [], int(np.searchsorted(self.begins, begin, "right")) - 1
        while self.begins[k] < end:
            parts.append(self._frame(k)[max(0, begin - int(self.begins[k])):end - int(self.begins[k])])
            k += 1
        return np.frombuffer(b"".join(parts), f"<u{self.width}")


def _write(batches: Iterator[pa.RecordBatch], source: Broadcast, folder: str) -> Iterator[pa.RecordBatch]:
    encoder = worker_encoder(source)
    system, path = _filesystem(folder)
    system.create_dir(path, recursive=True)
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
    tokens = docs = 0
    with system.open_output_stream(f"{path}/{name}", compression=None) as sink:
        writer = TokenFileWriter(sink, 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4)
        for batch in text_slices(batches):
            ids, counts = encoder.encode(batch.column("text"))
            writer.add(batch.column("doc_id").fill_null(NO_ID).to_pylist(), counts, ids)
            tokens, docs = tokens + len(ids), docs + len(counts)
        writer.close()
    yield pa.RecordBatch.from_pylist([{"part": part, "file": f"{folder}/{name}", "docs": docs, "tokens": tokens}])


def write_token_files(docs: DataFrame, source: Broadcast, folder: str) -> DataFrame:
    """Writes the documents in ascending doc_id order; returns a row per file, by ``part``."""
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(partial(_write, source=source, folder=folder),
                                     "part long, file string, docs long, tokens long"), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, before in zip(*(batch.column(c).to_pylist() for c in ("file", "before"))):
            system, path = _filesystem(file)
            with system.open_input_file(path) as source:
                reader = TokenFileReader(source)
                sums = [crc32(reader.ids(i).astype("<u4").tobytes()) for i in range(len(reader.docs))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(reader.docs, mask=reader.docs == NO_ID), pa.array(reader.starts + before),
                    pa.array(reader.counts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: its place among all ids, the number of its ids and their checksum, as read."""
    earlier = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.select("part", "file", earlier.alias("before")).repartition(max(1, files.count()), "part") \
        .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into token files and reports what reading them gives."""
    folder = new_output_dir(spark, "tokens")
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(spark), folder))
