"""Builders of small raw-mail tables for tests. All messages are made up for the tests."""

from __future__ import annotations

import base64
from datetime import datetime, timedelta, timezone

from mailrisk import schemas

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def message(headers: list[tuple[str, str]], body: str = "", eol: str = "\n") -> bytes:
    lines = [f"{k}: {v}" for k, v in headers] + ["", body]
    return eol.join(lines).encode("utf-8")


def multipart(headers, parts, boundary="b1", subtype="alternative", eol="\n") -> bytes:
    """parts: (content_type, body, extra_headers) triples; body is str or bytes (base64-encoded)."""
    out = [f"{k}: {v}" for k, v in headers]
    out += ["MIME-Version: 1.0", f'Content-Type: multipart/{subtype}; boundary="{boundary}"', ""]
    for ctype, body, extra in parts:
        out.append(f"--{boundary}")
        out.append(f"Content-Type: {ctype}")
        out += list(extra)
        if isinstance(body, bytes):
            out.append("Content-Transfer-Encoding: base64")
            out.append("")
            out.append(base64.b64encode(body).decode("ascii"))
        else:
            out.append("")
            out.append(body)
    out.append(f"--{boundary}--")
    out.append("")
    return eol.join(out).encode("utf-8")


def raw_table(spark, contents, ids=None):
    """A raw_mail table from message bytes (None for an unreadable file)."""
    rows = []
    for i, c in enumerate(contents):
        mid = ids[i] if ids else i + 1
        rows.append((mid, f"/mail/box/2026/03/01/m{mid}.eml", f"m{mid}.eml", "box@corp.example",
                     T0 + timedelta(minutes=i), T0 + timedelta(minutes=i, seconds=30),
                     None if c is None else len(c), c))
    return spark.createDataFrame(rows, schemas.RAW_MAIL)
