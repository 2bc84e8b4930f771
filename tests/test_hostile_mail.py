"""Messages built to break a decoder. All of them are made up for the test."""

import email

from mailrisk.functions import mime
from mailrisk.operators.ingest import ingest, rejects
from mailrisk.plans.analysis import analyses

SURROGATE_NAME = b"""From: a@b.example\r
Content-Type: multipart/mixed; boundary=x\r
\r
--x\r
Content-Type: text/plain\r
Content-Disposition: attachment; filename*=utf-7''%2B2AA-.txt\r
\r
hello\r
--x--\r
"""
NESTED = b"From: a@b.example\nSubject: urgent\n" + b"".join(
    b"Content-Type: multipart/mixed; boundary=b%d\n\n--b%d\n" % (i, i) for i in range(1000)) + b"\nhttp://10.0.0.1/x"
ORDINARY = b"From: a@b.example\nSubject: s\n\nbody"


def _raw(spark, contents):
    return spark.createDataFrame(list(enumerate(contents)), "message_id long, content binary")


def test_every_message_is_scored_or_rejected(spark):
    raw = _raw(spark, [SURROGATE_NAME, NESTED, ORDINARY, b"", b"\xff\x00junk", None])
    scored = {r.message_id: r for r in analyses(raw).collect()}
    assert set(scored) == {0, 1, 2, 3, 4}
    assert [r.message_id for r in rejects(raw).collect()] == [5]
    assert scored[0].attachments[0].size == 5
    assert scored[1].headers.Subject == "urgent" and scored[1].urls == ["http://10.0.0.1/x"]


def _nested(levels, boundary, eol=b"\n"):
    """An attachment and a link behind many levels of parts; every level ends properly."""
    opening = b"".join(b"Content-Type: multipart/mixed; boundary=" + boundary(i) + b"\n\n--" + boundary(i) + b"\n" for i in range(levels))
    inner = (b"Content-Type: text/html\n\n<a href='http://bad.example/x'>go</a>\n--" + boundary(levels - 1) + b"\n"
             b"Content-Type: application/octet-stream\nContent-Transfer-Encoding: base64\n"
             b"Content-Disposition: attachment;\n filename=a.exe\n\naGVsbG8=\n")
    closing = b"".join(b"--" + boundary(i) + b"--\n" for i in reversed(range(levels)))
    return (b"From: a@b.example\nSubject: deep\n" + opening + inner + closing).replace(b"\n", eol)


def test_attachments_are_found_at_any_depth(spark):
    own = lambda i: b"b%d" % i
    contents = [_nested(n, own, eol) for n in (3, 300, 1200, 20_000) for eol in (b"\n", b"\r\n")]
    for r in analyses(_raw(spark, contents)).collect():
        assert [(a.filename, a.size, a.is_dangerous) for a in r.attachments] == [("a.exe", 5, True)]
        assert r.urls == ["http://bad.example/x"] and r.headers.Subject == "deep"
        assert "EXECUTABLE_ATTACHMENT" in [v.name for v in r.triggered_rules]


def test_deep_parts_are_the_parser_s_parts():
    forwarded = (b"Content-Type: multipart/mixed; boundary=x\n\npreamble\n--x\nContent-Type: message/rfc822\n\nSubject: inner\n"
                 b"Content-Type: multipart/alternative; boundary=y\n\n--y\n\nplain\n\n--y \t\nContent-Type: text/html\n\n<p>hi\n--y--\nafter\n"
                 b"--x\nno header here\n--x--\nepilogue\n--x\nignored")
    for content in (forwarded, forwarded.replace(b"\n", b"\r\n"), _nested(3, lambda i: b"b%d" % i), _nested(3, lambda i: b"b")):
        parsed = [mime._leaf(p, True) for p in email.message_from_bytes(content.replace(b"\r\n", b"\n")).walk() if not p.is_multipart()]
        assert [p for p in map(lambda m: mime._leaf(m, True), mime._nested_parts(content)) if p] == [p for p in parsed if p]


def test_output_batches_end_by_size(spark, monkeypatch):
    monkeypatch.setattr(mime, "OUTPUT_BYTES", 100)
    raw = _raw(spark, [ORDINARY, b"\n" + b"x" * 500, ORDINARY, ORDINARY, None, ORDINARY])
    assert ingest(raw).count() == 5
    batch = raw.coalesce(1).toArrow().to_batches()[0]
    chunks = list(mime._chunks(batch, "content"))
    assert sum(c.num_rows for c in chunks) == 6 and len(chunks) > 2
