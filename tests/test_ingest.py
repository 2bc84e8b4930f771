"""Ingest against a brute-force Python reading of the same bytes, plus the parsing edge cases.

Every message here is made up for the tests.
"""

import email
import hashlib
import io
import re
from html.parser import HTMLParser
from pathlib import Path

import pytest

from mailrisk.operators import ingest
from tests.mail import message, multipart, raw_table

URL = re.compile(r'https?://[^\s\)>\]<"\']+')
ADDR = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
IP = re.compile(r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b")
DANGEROUS = {".exe", ".bat", ".scr", ".vbs", ".js", ".cmd", ".msi", ".ps1", ".wsf", ".hta"}


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            d = {k: ("" if v is None else v) for k, v in attrs}
            if d.get("href"):
                self.hrefs.append(d["href"])


def brute_force(content: bytes) -> dict:
    """Field values computed directly with the standard library, one message at a time."""
    msg = email.message_from_binary_file(io.BytesIO(content))

    def header(name):
        v = msg[name]
        return str(v) if v else "N/A"

    leaves = []
    walk = msg.walk() if msg.is_multipart() else [msg]
    for part in walk:
        payload = part.get_payload(decode=True)
        if payload:
            leaves.append((part, part.get_content_type(), payload, payload.decode("utf-8", errors="ignore")))
    text = html = ""
    if msg.is_multipart():
        for _, ctype, _, t in leaves:
            if ctype == "text/plain":
                text = t
            elif ctype == "text/html":
                html = t
    elif leaves:
        text = leaves[0][3]
    urls = []
    for _, ctype, _, t in leaves:
        found = URL.findall(t)
        if msg.is_multipart() and ctype == "text/html":
            p = _Anchors()
            p.feed(t)
            found += [h for h in p.hrefs if h.startswith("http")]
        for u in found:
            if u not in urls:
                urls.append(u)
    emails = []
    for name in ("From", "To", "Cc", "Reply-To"):
        if msg[name]:
            emails += ADDR.findall(str(msg[name]))
    for _, _, _, t in leaves:
        emails += ADDR.findall(t)
    ips = []
    for v in msg.get_all("Received", []):
        ips += IP.findall(str(v))
    attachments = []
    if msg.is_multipart():
        for part, _, payload, _ in leaves:
            name = part.get_filename()
            if name:
                ext = Path(name).suffix.lower()
                attachments.append((name, ext, len(payload), hashlib.md5(payload).hexdigest(),
                                    hashlib.sha256(payload).hexdigest(), ext in DANGEROUS))
    return {
        "From": header("From"), "To": header("To"), "Subject": header("Subject"), "Date": header("Date"),
        "auth": header("Authentication-Results"), "full_text": text, "full_html": html,
        "urls": urls, "emails": list(dict.fromkeys(emails)), "ips": list(dict.fromkeys(ips)),
        "attachments": attachments,
    }


SAMPLES = [
    message([("From", '"Desk" <desk@corp.example>'), ("To", "a@corp.example"), ("Subject", "Hello"),
             ("Date", "Sun, 1 Mar 2026 10:00:00 +0000"),
             ("Received", "from x ([192.0.2.7]) by mx ([192.0.2.7]); Sun, 1 Mar 2026"),
             ("Received", "from y ([999.1.1.1]) by mx"),
             ("Authentication-Results", "mx; spf=pass")],
            "Visit https://a.test/p?q=1, now.\nWrite to b@c.test or 10.0.0.1\n"),
    multipart([("From", "x@y.test"), ("Subject", "Two"), ("Subject", "second"), ("Date", "")],
              [("text/plain; charset=utf-8", "first text http://t1.test/a", []),
               ("text/html; charset=utf-8",
                '<a href="http://a.test/?x=1&amp;y=2">l</a><a HREF=\'https://h.test/\'>m</a>'
                '<a href="mailto:z@z.test">n</a>', []),
               ("application/octet-stream", b"MZ\x00binary http://bin.test/x", ['Content-Disposition: attachment; filename="a.pdf.EXE"']),
               ("application/octet-stream", b"zz", ['Content-Disposition: attachment; filename=".exe"']),
               ("text/plain", "last plain part wins", ['Content-Disposition: attachment; filename="notes.txt"'])],
              subtype="mixed"),
    message([("From", "u@a.test"), ("Subject", "=?utf-8?b?dXJnZW50?="), ("Content-Type", "text/html")],
            "<script>x()</script> see http://s.test/"),
    "From: l@l.test\nSubject: caf\xe9\n\ncaf\xe9 au lait\n".encode("latin-1"),
    b"",
    bytes(range(256)) * 3,
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = ingest.ingest(raw_table(spark, SAMPLES))
    return {r.message_id: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(SAMPLES)))
def test_fields_match_brute_force(parsed, i):
    got, want = parsed[i + 1], brute_force(SAMPLES[i])
    assert got.error is None
    for k in ("From", "To", "Subject", "Date"):
        assert got.headers[k] == want[k], k
    assert got.headers["Authentication-Results"] == want["auth"]
    assert got.authentication.raw == want["auth"]
    assert got.authentication.has_auth == (want["auth"] != "N/A")
    assert got.body.full_text == want["full_text"]
    assert got.body.full_html == want["full_html"]
    assert got.body.text == want["full_text"][:500]
    assert list(got.urls) == want["urls"]
    assert list(got.emails) == want["emails"]
    assert list(got.ips) == want["ips"]
    assert [tuple(a) for a in got.attachments] == want["attachments"]


def test_crlf_and_lf_give_identical_fields(spark):
    lf = message([("From", "a@b.test"), ("Subject", "s")], "line one\nline two http://x.test/\n")
    crlf = lf.replace(b"\n", b"\r\n")
    rows = {r.message_id: r for r in ingest.ingest(raw_table(spark, [lf, crlf])).collect()}
    a, b = rows[1], rows[2]
    assert (a.headers, a.body, a.urls) == (b.headers, b.body, b.urls)


def test_edge_values(parsed):
    two_subjects = parsed[2]
    assert two_subjects.headers.Subject == "Two"
    assert two_subjects.headers.Date == "N/A"
    # The last text/plain leaf wins even when it is an attachment.
    assert two_subjects.body.full_text == "last plain part wins"
    # An escaped href yields the escaped form (pattern) and the unescaped one (link).
    assert "http://a.test/?x=1&amp;y=2" in two_subjects.urls
    assert two_subjects.urls.index("http://a.test/?x=1&amp;y=2") < two_subjects.urls.index("http://a.test/?x=1&y=2")
    names = {a.filename: a for a in two_subjects.attachments}
    assert names["a.pdf.EXE"].extension == ".exe" and names["a.pdf.EXE"].is_dangerous
    assert names[".exe"].extension == "" and not names[".exe"].is_dangerous
    assert list(parsed[1].ips) == ["192.0.2.7", "999.1.1.1"]
    single_html = parsed[3]
    assert single_html.headers.Subject == "=?utf-8?b?dXJnZW50?="
    assert single_html.body.full_html == "" and "<script>" in single_html.body.full_text
    # Latin-1 bytes are not UTF-8: they are dropped from bodies.
    assert parsed[4].body.full_text.startswith("caf au lait")
    assert parsed[4].headers.Subject == "caf�"
    empty = parsed[5]
    assert empty.headers.From == "N/A" and list(empty.urls) == [] and not empty.authentication.has_auth


def test_null_content_is_rejected_not_scored(spark):
    raw = raw_table(spark, [None, b"", None], ids=[7, 8, 7])
    assert [r.message_id for r in ingest.ingest(raw).collect()] == [8]
    rejects = ingest.rejects(raw).collect()
    assert [r.message_id for r in rejects] == [7] and rejects[0].error
