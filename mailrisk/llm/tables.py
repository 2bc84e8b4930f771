"""Intermediate tables and Arrow slices shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from mailrisk.session import new_output_dir

SLICE_BYTES = 2 << 20  # text that one vectorised step holds at a time
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts that the JVM and a Python worker each hold outside the heap to hand them over.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder, and read again.

    Later steps read the files, so losing an executor repeats single tasks and
    never the plan that made the table. The shuffle files of that plan are
    deleted as soon as the table is complete.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    before = {name: spark.conf.get(name) for name in _WHILE_WRITING}
    for name, value in _WHILE_WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            begun = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, begun + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the row offsets; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    o = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[o[0]:o[-1]], o - o[0]


def ragged(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the number of values in each row."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, packed)`` with compressed texts, for cheaper shuffles."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in text_slices(batches):
        packed = [packer.compress((t or "").encode()) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def unpacked(column: pa.Array) -> pa.Array:
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(x).decode() for x in column.to_pylist()], pa.string())
