"""MIME decoding on executors.

Spark has no MIME parser, so this is the one place where each message's bytes go
through Python: the standard-library ``email`` package (``compat32`` policy) walks
the message, and ``html.parser`` tokenises HTML parts. The step emits flat, typed
arrays (header list, leaf parts, HTML tokens); every indicator and rule is then a
native Spark expression over them.

The function runs inside ``DataFrame.mapInArrow``: one Arrow batch in, one out,
partitioned and scheduled by Spark.
"""

from __future__ import annotations

import email
import email.parser
import hashlib
import io
import re
from html.parser import HTMLParser

import pyarrow as pa

HEADER_TYPE = pa.struct([("name", pa.string()), ("value", pa.string())])

PART_TYPE = pa.struct([
    ("content_type", pa.string()),
    ("filename", pa.string()),
    ("size", pa.int64()),
    ("text", pa.string()),
    ("md5", pa.string()),
    ("sha256", pa.string()),
    ("hrefs", pa.list_(pa.string())),
    ("html_tags", pa.list_(pa.string())),
    ("html_attrs", pa.list_(pa.string())),
    ("html_links", pa.list_(pa.string())),
])

DECODED_FIELDS = [
    pa.field("decode_error", pa.string()),
    pa.field("header_list", pa.list_(HEADER_TYPE)),
    pa.field("is_multipart", pa.bool_()),
    pa.field("parts", pa.list_(PART_TYPE)),
]

# Spark DDL of the columns added by :func:`decode_batches`.
DECODED_DDL = (
    "decode_error string, "
    "header_list array<struct<name:string,value:string>>, "
    "is_multipart boolean, "
    "parts array<struct<content_type:string,filename:string,size:bigint,text:string,"
    "md5:string,sha256:string,hrefs:array<string>,html_tags:array<string>,"
    "html_attrs:array<string>,html_links:array<string>>>"
)

# An output batch ends after so many rows, or sooner once the raw messages in it reach so many bytes.
OUTPUT_ROWS = 256
OUTPUT_BYTES = 64 << 20

_SURROGATE = re.compile("[\ud800-\udfff]")
_EOL = re.compile(rb"\r\n|\r")
_HEADER = re.compile(rb"From |[\x21-\x39\x3b-\x7e]*:|[\t ]")


class _Tokens(HTMLParser):
    """Collects start-tag names, attribute names and <a href> values of a document.

    Attribute values arrive entity-unescaped; a repeated attribute keeps its last
    value and a valueless one counts as present with an empty value.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags: dict[str, None] = {}
        self.attrs: dict[str, None] = {}
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        self.tags.setdefault(tag, None)
        values = {}
        for name, value in attrs:
            self.attrs.setdefault(name, None)
            values[name] = "" if value is None else value
        if tag == "a" and "href" in values:
            self.links.append(values["href"])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


def html_tokens(html: str) -> tuple[list[str], list[str], list[str]]:
    """Distinct tag names, distinct attribute names and all <a href> values, in document order."""
    parser = _Tokens()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        pass
    return list(parser.tags), list(parser.attrs), parser.links


def _storable(text: str | None) -> str | None:
    """``text`` with lone surrogates, which UTF-8 cannot hold, replaced."""
    return text if text is None or text.isascii() else _SURROGATE.sub("\ufffd", text)


def _leaf(part, multipart: bool) -> dict | None:
    """One non-empty, transfer-decoded leaf part, or None."""
    try:
        payload = part.get_payload(decode=True)
    except Exception:
        return None
    if not payload:
        return None
    try:
        filename = part.get_filename()
    except Exception:
        filename = None
    content_type = part.get_content_type()
    text = payload.decode("utf-8", errors="ignore")
    hrefs = tags = attrs = links = []
    if multipart and content_type == "text/html":
        _, _, hrefs = html_tokens(text)
        hrefs = [h for h in hrefs if h]
        tags, attrs, links = html_tokens(text.lower())
    return {
        "content_type": _storable(content_type),
        "filename": _storable(filename),
        "size": len(payload),
        "text": text,
        "md5": hashlib.md5(payload).hexdigest() if filename else None,
        "sha256": hashlib.sha256(payload).hexdigest() if filename else None,
        "hrefs": hrefs,
        "html_tags": tags,
        "html_attrs": attrs,
        "html_links": links,
    }


def _nested_parts(content: bytes):
    """The leaf parts of a message whose parts nest too deep for the parser, in walk order.

    One pass over the lines, with the boundaries of all open parts. A line that is a
    boundary ends every part inside its own; of equal boundaries the outermost counts.
    """
    lines = _EOL.sub(b"\n", content).split(b"\n")
    open_parts: dict[bytes, int] = {}  # boundary -> depth, outermost first
    head: list[bytes] | None = []      # header lines of the part that has begun
    message, body = None, None         # the leaf that is being read

    def leaf():
        if message is not None:
            message.set_payload(b"\n".join(body).decode("ascii", "surrogateescape"))
            yield message

    for line in [*lines, None]:
        mark = line.rstrip(b" \t") if line is not None and line.startswith(b"--") else None
        ends = mark is not None and mark not in open_parts and mark.endswith(b"--") and mark[:-2] in open_parts
        if line is None or ends or mark in open_parts:
            yield from leaf()
            message = None
            if line is None:
                return
            while next(reversed(open_parts)) != (mark[:-2] if ends else mark):
                open_parts.popitem()
            if ends:
                open_parts.popitem()
            head = None if ends else []
        elif head is not None:
            if line and _HEADER.match(line):
                head.append(line)
                continue
            part = email.parser.BytesParser().parsebytes(b"\n".join([*head, b"", b""]), headersonly=True)
            head, boundary = None, part.get_boundary()
            if part.get_content_maintype() == "multipart" and boundary is not None:
                open_parts.setdefault(b"--" + boundary.encode("ascii", "surrogateescape"), len(open_parts))
            elif part.get_content_maintype() == "message":
                head = []  # the enclosed message's own headers follow
            else:
                message, body = part, [line] if line else []
        elif message is not None:
            body.append(line)


def decode_message(content: bytes) -> dict:
    """Decode one message; line endings are normalised to LF by the binary-file parser.

    Whatever can be recovered is returned, so no message escapes scoring. Parts are
    found however deep they nest.
    """
    try:
        try:
            msg = email.message_from_binary_file(io.BytesIO(content))
            multipart, leaves = msg.is_multipart(), list(msg.walk())
        except RecursionError:
            msg = email.parser.BytesParser().parse(io.BytesIO(content), headersonly=True)
            multipart, leaves = True, _nested_parts(content)
        headers = [{"name": _storable(k.lower()), "value": _storable(str(v))} for k, v in msg.items()]
        if multipart:
            parts = [p for p in (_leaf(x, True) for x in leaves) if p is not None]
        else:
            leaf = _leaf(msg, False)
            parts = [leaf] if leaf is not None else []
        return {"decode_error": None, "header_list": headers, "is_multipart": multipart,
                "parts": parts}
    except Exception as exc:
        return {"decode_error": _storable(f"{type(exc).__name__}: {exc}"),
                "header_list": [], "is_multipart": False, "parts": []}


def _chunks(batch: pa.RecordBatch, content_column: str):
    """Slices of ``batch`` within the limits of an output batch; a larger message stands alone."""
    start = held = 0
    for i, content in enumerate(batch.column(content_column)):
        size = content.as_buffer().size if content.is_valid else 0
        if i > start and (i - start == OUTPUT_ROWS or held + size > OUTPUT_BYTES):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def decode_batches(batches, content_column: str = "content", keep: tuple[str, ...] | None = None):
    """``mapInArrow`` body: replaces the content column with the decoded columns.

    ``keep`` names the input columns carried through unchanged (all others when None).
    """
    for batch in batches:
        names = [n for n in batch.schema.names if n != content_column] if keep is None else list(keep)
        for chunk in _chunks(batch, content_column):
            decoded = [decode_message(c) if c is not None else
                       {"decode_error": "content is null", "header_list": [],
                        "is_multipart": False, "parts": []}
                       for c in chunk.column(content_column).to_pylist()]
            columns = [chunk.column(n) for n in names]
            fields = [chunk.schema.field(n) for n in names]
            for f in DECODED_FIELDS:
                columns.append(pa.array([d[f.name] for d in decoded], type=f.type))
                fields.append(f)
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))
