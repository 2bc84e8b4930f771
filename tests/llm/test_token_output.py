import io
import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mailrisk.llm import packing, token_files, token_ids

TEXTS = ["Hello, world. It's HERE", None, "", "  ", "a\tb\nc\x0bd", "J̌ J̌, ǰ É é É. é, ”, x”. ...", "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>.",
         "1234.5, don't. we'll, 'S 'tis.", "word " * 5000, "supercalifragilistic" * 400, "日本語、テスト。 смс ΣΑΣ, ß."] + [f"number {i} of many." for i in range(300)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def expected(tokenizer):
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts(tokenizer, expected, monkeypatch):
    monkeypatch.setattr(token_ids, "KNOWN_WORDS", 50)
    encoder = token_ids.WordEncoder(tokenizer)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(TEXTS))
        assert counts.tolist() == [len(x) for x in expected]
        assert ids.tolist() == [y for x in expected for y in x]


def test_files_give_back_all_ids_in_order(spark, documents, expected, tmp_path):
    files = token_files.write_token_files(documents(TEXTS), token_ids.tokenizer_file(spark), str(tmp_path))
    got = sorted(map(tuple, token_files.read_token_files(files).collect()))
    starts = np.cumsum([0, *map(len, expected)])
    assert got == [(i, starts[i], len(x), checksum(x)) for i, x in enumerate(expected)]


def test_reader_fetches_one_document_and_sees_damage(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink, 4)
    docs = [np.arange(n, dtype=np.uint32) * 70000 for n in (5, 0, 100, 1)]
    for i, ids in enumerate(docs):
        writer.add([i], np.array([len(ids)]), ids)
    writer.close()
    raw = bytearray(sink.getvalue())
    reader = token_files.TokenFileReader(pa.BufferReader(bytes(raw)))
    assert [reader.ids(i).tolist() for i in (2, 0, 3, 1)] == [docs[i].tolist() for i in (2, 0, 3, 1)]
    raw[12] ^= 1
    with pytest.raises(Exception):
        token_files.TokenFileReader(pa.BufferReader(bytes(raw))).ids(0)


def test_packing_keeps_every_id_once_within_the_limits(spark, documents, expected):
    limits = packing.Limits(tokens=256, segments=8, loss=200)
    rows = packing.pack(documents(TEXTS), token_ids.tokenizer_file(spark), limits, quiet="n").collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.ids_crc32 == checksum(expected[r.doc_id][r.start:r.start + r.length]) and r.length > 0
        assert r.doc_tokens == len(expected[r.doc_id])
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.loss_tokens))
    assert len(pieces) == len(TEXTS)
    for doc, found in pieces.items():
        assert [s for s, _ in sorted(found)] == np.cumsum([0, *(n for _, n in sorted(found))])[:-1].tolist()
        assert sum(n for _, n in found) == len(expected[doc])
    for found in sequences.values():
        assert [o for o, *_ in sorted(found)] == np.cumsum([0, *(n for _, n, _ in sorted(found))])[:-1].tolist()
        assert sum(n for _, n, _ in found) <= 256 and len(found) <= 8 and sum(x for *_, x in found) <= 200


def test_documents_leave_almost_no_padding(spark, documents, expected):
    rows = packing.pack(documents(TEXTS), token_ids.tokenizer_file(spark)).groupBy("sequence_id").sum("length").collect()
    lengths = [r[1] for r in rows]
    assert sum(lengths) == sum(map(len, expected)) and all(n & (n - 1) == 0 for n in lengths)


def test_short_documents_fill_whole_sequences(spark, documents):
    rows = packing.pack(documents(["hello world"] * 6000), token_ids.tokenizer_file(spark)).groupBy("sequence_id").sum("length").collect()
    lengths = [r[1] for r in rows]
    assert sum(lengths) == 18_000 and all(n & (n - 1) == 0 for n in lengths)
    assert lengths.count(2048) >= 6  # three partitions end in shorter ones


def test_empty_tables(spark, documents, tmp_path):
    docs = documents([]).where("false")
    source = token_ids.tokenizer_file(spark)
    assert packing.pack(docs, source).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, source, str(tmp_path))).count() == 0
