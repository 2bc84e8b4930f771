import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailrisk.llm.piece_encoding import PieceEncoder, encode_pieces, piece_model

ODD_TEXTS = [None, "", " ", "  ", "a", " a  b ", "▁", "▁ ▁a ▁▁", "new\nline\t\r\n", "\x00 \x7f", "ﬁ Ａ é é 👩‍👩‍👧 漢字かな", "a" * 5000,
             " " * 777, "</s> <unk> <0x41>", "the cat sat on the mat " * 2000, "x y z​", "Ünïcödé"]


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceEncoder(f.read())


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("  ▁theandiousr\n"), st.characters(exclude_categories=["Cs"]))))
def test_agenda_gives_the_ids_of_the_library(encoder, text):
    plain = text.replace(" ", "▁")
    assert encoder.merge("▁" + plain if text else "") == encoder.library.encode(text)


def test_round_trip_equals_the_library(spark, documents, encoder):
    texts = ODD_TEXTS + ["the cat"] * 3
    rows = {r.doc_id: r for r in encode_pieces(documents(texts), piece_model(spark)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = encoder.library.encode(text or "", add_eos=True)
        assert rows[i].ids == ids
        assert rows[i].decoded == encoder.library.decode(ids)


def test_units_are_kept_within_bounds(encoder, monkeypatch):
    monkeypatch.setattr("mailrisk.llm.piece_encoding.KNOWN_UNITS", 3)
    for text in ("one two three four five", "five six seven", "one two six"):
        ids, length = encoder.encode(pa.array([text, text]))
        assert ids.tolist() == encoder.library.encode(text, add_eos=True) * 2 and len(length) == 2
    assert len(encoder.known) < 10


def test_empty_table(spark, documents):
    assert encode_pieces(documents([]), piece_model(spark)).count() == 0
