import hashlib
import re
import time
from itertools import accumulate

import pytest

from mailrisk.llm import personal_data

# All names, numbers and addresses below are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if holds(k, m[0])]
    spans = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
    return [sum(x[2] == k for x in found) for k in PATTERNS], hashlib.sha256(spans.encode()).hexdigest(), spans


TEXTS = [
    None, "", "nothing here", "a@b.example", "é ü a.b%c@mail.example.com, 10.0.0.1 and 300.1.1.1!", "a@b.co_c@d.ef", "x@y", "@a.b",
    "1.2.3.4.5.6.7.8.9", "0010.0.0.255 256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111",
    "+1 (389) 555-5010 and +12 34", "+1 555 0100 4111111111111111 9", "12345678901234567890", "0000000000000000", "🙂 a@b.example +49 30 5550100.",
    "a@b..c a@b.c. a@b.c- 1.2.3 1.2.3.4. +++1 555 555 0100", "a" * 60000, "1" * 60000, "1 " * 20000, "a@b" + ".c" * 20000, "9 a@b.example " * 300,
]


def test_pattern_spans_match_brute_force(spark, documents, tmp_path):
    documents(TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(map(tuple, personal_data.personal_data_in_documents(spark, str(tmp_path)).collect()))
    for row, text in zip(rows, TEXTS, strict=True):
        counts, digest, spans = brute_force(text)
        assert list(row[1:5]) == counts, text and text[:40]
        assert row[5] == digest and row[6] == spans


@pytest.fixture(scope="module")
def forms(documents):
    texts = [f"order {i} contact: user{i}@mail.example thanks" for i in range(40)]
    return documents(texts + ["contact: user7_at_mail_dot_example thanks", "year 20260 and order 99999", "no contact", None])


def test_reliable_contexts_reveal_unseen_identifiers(forms):
    rows = {r.doc_id: r for r in personal_data.find_personal_data(forms).collect()}
    assert [tuple(s) for s in rows[40].spans] == [(9, 34, "email")] and rows[40].base == []
    assert rows[41].spans == [] and len(rows[3].spans) == 1


def test_reliable_contexts_reveal_whole_identifiers(documents):
    labels = ("phone:", "phone1:", "phone2")
    known = [f"{label} +49 30 55501{i:02} thanks" for label in labels for i in range(20)]
    known += [f"contact: user{i}@mail.example thanks" for i in range(20)]
    cases = {
        "phone: (030) 5550100 thanks": "phone: <PHONE> thanks",
        "phone: 030 555 0100, thanks": "phone: <PHONE>, thanks",
        "phone: 030 / 555 - 0100\n2030 was": "phone: <PHONE>\n2030 was",
        "phone1: 030 555 0100": "phone1: <PHONE>",
        "phone2 030 555 0100": "phone2 <PHONE>",
        "phone: +49 30 5550100 / 0171 5550100 thanks": "phone: <PHONE> / <PHONE> thanks",
        "phone: 0171 5550100 / a@b.example": "phone: <PHONE> / <EMAIL>",
        "contact: jane_at_mail_dot_example thanks": "contact: <EMAIL> thanks",
        "contact: jane (at) mail (dot) example thanks": "contact: <EMAIL> thanks",
        "contact: nobody for 030 555 0100": "contact: nobody for 030 555 0100",
    }
    rows = {r.doc_id: r.text for r in personal_data.redact(documents(known + list(cases))).collect()}
    assert [rows[len(known) + i] for i in range(len(cases))] == list(cases.values())


def test_redaction_keeps_all_columns_and_the_other_text(forms):
    out = personal_data.redact(forms)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == forms.columns and texts[43] is None and texts[42] == "no contact"
    assert texts[5] == "order 5 contact: <EMAIL> thanks" and texts[40] == "contact: <EMAIL> thanks"


def test_rows_without_an_id_of_their_own_are_redacted_by_their_text(forms):
    texts = {"a@b.example": "<EMAIL>", "write to a@b.example": "write to <EMAIL>", "nothing": "nothing",
             "so contact: user7_at_mail_dot_example": "so contact: <EMAIL>"}
    rows = [(i, t, "en", "made-up", -1) for i in (None, 3) for t in texts]
    docs = forms.union(forms.sparkSession.createDataFrame(rows, forms.schema))
    out = [(r.doc_id, r.text) for r in personal_data.redact(docs).where("n = -1").collect()]
    assert sorted(out, key=str) == sorted([(i, t) for i in (None, 3) for t in texts.values()], key=str)


def test_time_does_not_grow_with_the_square_of_the_matches(documents):
    addresses = [f"10.{i // 62500}.{i // 250 % 250}.{i % 250}" for i in range(100_000)]
    docs = documents([" é ".join(addresses), "a@b.example " * 20_000])
    begun = time.monotonic()
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert rows[0].n_ip == 100_000 and rows[1].n_email == 20_000
    ends = list(accumulate(len(a) + 3 for a in addresses))
    assert [(s.start, s.end) for s in rows[0].base] == [(end - 3 - len(a), end - 3) for a, end in zip(addresses, ends)]
    texts = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert texts[0] == " é ".join(["<IP>"] * 100_000) and texts[1] == "<EMAIL> " * 20_000
    assert time.monotonic() - begun < 120  # about 20 seconds; hours if each match moved all earlier ones


def test_empty_table(documents):
    assert personal_data.find_personal_data(documents([]).where("false")).count() == 0
