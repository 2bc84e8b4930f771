"""Corpus ingest: raw message bytes to the ``messages`` table.

``decode`` is the single Python pass (MIME walk and HTML tokens, see
:mod:`mailrisk.functions.mime`). Everything else is a projection of native Spark
expressions over the decoded arrays, so Catalyst prunes and fuses it:

* headers: first value per name, case-insensitive, 'N/A' when absent or empty
* bodies: last text/plain and text/html leaves of multipart mail, or the single part
* indicators: URLs, addresses, relay IPs, attachments with digests, authentication
* domains: the sender domain and the authority of each URL

Replayed deliveries (identical rows under one ``message_id``) are collapsed by
:func:`distinct_messages`, which callers apply to the compact rows they keep,
so raw bytes are never shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailrisk import config, schemas
from mailrisk.functions import columns as C
from mailrisk.functions import mime
from mailrisk.functions.mime import decode_batches

# Executors need not have the package installed: the decoder travels with the plan.
cloudpickle.register_pickle_by_value(mime)

URL_RE = C.py_regex(config.URL_PATTERN)
ADDRESS_RE = config.ADDRESS_PATTERN
IP_RE = C.py_regex(config.IP_PATTERN)

# Columns of a raw table carried through ingest when present.
PASSTHROUGH = ("message_id", "file_path", "file_name", "mailbox", "received_at", "ingested_at")


def distinct_messages(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message id. Copies are identical, so any one is kept.

    The aggregate combines copies on the map side before the shuffle, so a
    message replayed many times costs one row per task, not one hot reducer.
    """
    return df.dropDuplicates([key])


def readable(raw: DataFrame) -> DataFrame:
    """Rows that carry content. Empty and junk content are readable and get scored."""
    return raw.where(F.col("content").isNotNull())


def decode(raw: DataFrame, content_column: str = "content", keep=None) -> DataFrame:
    """Decode message bytes into header list, multipart flag and leaf parts.

    ``keep`` lists the columns carried through (default: the known raw columns
    that are present). Select and filter before calling: neither is pushed
    through ``mapInArrow``.
    """
    if keep is None:
        keep = [c for c in PASSTHROUGH if c in raw.columns]
    keep = tuple(keep)
    src = raw.select(*keep, content_column)
    out = T.StructType([src.schema[c] for c in keep] + schemas.DECODED_FIELDS)
    return src.mapInArrow(partial(decode_batches, content_column=content_column, keep=keep), out)


def _last_part(kind: str) -> Column:
    return F.try_element_at(F.filter("parts", lambda p: p["content_type"] == F.lit(kind)), F.lit(-1))


def bodies() -> Column:
    """Text and HTML bodies with their previews, as a struct."""
    multipart = F.col("is_multipart")
    full_text = F.coalesce(
        F.when(multipart, _last_part("text/plain")["text"]).otherwise(F.get("parts", 0)["text"]),
        F.lit(""))
    full_html = F.coalesce(F.when(multipart, _last_part("text/html")["text"]), F.lit(""))
    return F.struct(
        F.substring(full_text, 1, config.PREVIEW_CHARS).alias("text"),
        F.substring(full_html, 1, config.PREVIEW_CHARS).alias("html"),
        full_text.alias("full_text"),
        full_html.alias("full_html"),
    )


def html_links(parts: Column) -> Column:
    """<a href> values starting with 'http' of the HTML parts, in document order."""
    return F.flatten(F.transform(
        parts, lambda p: F.filter(p["hrefs"], lambda h: F.startswith(h, F.lit("http")))))


def urls(parts: Column) -> Column:
    """Distinct URLs: pattern hits of each part, then that part's HTML links."""
    return F.array_distinct(F.flatten(F.transform(parts, lambda p: F.concat(
        C.extract_all(p["text"], URL_RE, "http"),
        F.filter(p["hrefs"], lambda h: F.startswith(h, F.lit("http"))),
    ))))


def addresses(header_list: Column, parts: Column) -> Column:
    """Distinct addresses of From, To, Cc, Reply-To, then of every part."""
    from_headers = [C.extract_all(C.first_header(header_list, n), ADDRESS_RE, "@")
                    for n in ("from", "to", "cc", "reply-to")]
    from_parts = F.flatten(F.transform(parts, lambda p: C.extract_all(p["text"], ADDRESS_RE, "@")))
    return F.array_distinct(F.concat(*from_headers, from_parts))


def relay_ips(header_list: Column) -> Column:
    """Distinct dotted quads of all Received headers, in order; octets unchecked."""
    received = F.filter(header_list, lambda h: h["name"] == F.lit("received"))
    return F.array_distinct(F.flatten(F.transform(received, lambda h: C.extract_all(h["value"], IP_RE, "."))))


def attachment_list(parts: Column, multipart: Column) -> Column:
    """Named leaves of multipart mail with extension, size, digests and danger flag."""
    named = F.filter(parts, lambda p: p["filename"].isNotNull() & (p["filename"] != F.lit("")))
    dangerous = F.array(*[F.lit(e) for e in config.DANGEROUS_EXTENSIONS])

    def one(p):
        ext = C.extension_of(p["filename"])
        return F.struct(
            p["filename"].alias("filename"),
            ext.alias("extension"),
            p["size"].alias("size"),
            p["md5"].alias("md5"),
            p["sha256"].alias("sha256"),
            F.array_contains(dangerous, ext).alias("is_dangerous"),
        )

    return F.when(multipart, F.transform(named, one)).otherwise(
        F.array().cast(T.ArrayType(schemas.ATTACHMENT)))


def _message_columns() -> tuple[list[Column], dict[str, Column]]:
    """The parsed-message columns derived from the decoded ones, and the domain columns."""
    hl = F.col("header_list")
    auth = F.nullif(C.first_header(hl, "authentication-results"), F.lit(""))
    last_html = F.when(F.col("is_multipart"), _last_part("text/html"))
    derived = [
        F.col("decode_error").alias("error"),
        F.col("header_list"),
        F.col("is_multipart"),
        F.col("parts"),
        F.struct(
            C.or_na(C.first_header(hl, "from")).alias("From"),
            C.or_na(C.first_header(hl, "to")).alias("To"),
            C.or_na(C.first_header(hl, "subject")).alias("Subject"),
            C.or_na(C.first_header(hl, "date")).alias("Date"),
            C.or_na(auth).alias("Authentication-Results"),
        ).alias("headers"),
        bodies().alias("body"),
        urls(F.col("parts")).alias("urls"),
        addresses(hl, F.col("parts")).alias("emails"),
        relay_ips(hl).alias("ips"),
        attachment_list(F.col("parts"), F.col("is_multipart")).alias("attachments"),
        F.struct(F.coalesce(auth, F.lit("N/A")).alias("raw"), auth.isNotNull().alias("has_auth"))
        .alias("authentication"),
        F.coalesce(last_html["html_tags"], F.array().cast("array<string>")).alias("html_tags"),
        F.coalesce(last_html["html_attrs"], F.array().cast("array<string>")).alias("html_attrs"),
        F.coalesce(last_html["html_links"], F.array().cast("array<string>")).alias("html_links"),
    ]
    domains = {
        "sender_domain": C.sender_domain(F.col("headers.From")),
        "authorities": C.authorities(F.col("urls")),
    }
    return derived, domains


def messages(decoded: DataFrame) -> DataFrame:
    """The parsed-message table: headers, bodies, indicators and domains per row."""
    derived, domains = C.built_once("message columns", _message_columns)
    keep = [c for c in PASSTHROUGH if c in decoded.columns]
    return decoded.select(*keep, *derived).withColumns(domains)


def ingest(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Readable raw rows to parsed messages (before collapsing replays).

    ``partitions`` deals the rows out anew before decoding, for a table that lies
    in fewer row groups than there are cores. By default raw bytes are not moved.
    """
    rows = readable(raw)
    return messages(decode(rows if partitions is None else rows.repartition(partitions)))


def rejects(raw: DataFrame) -> DataFrame:
    """Unreadable messages (null content), one row per message id, with an error text."""
    cols = [c for c in ("message_id", "file_path", "mailbox", "ingested_at") if c in raw.columns]
    return distinct_messages(
        raw.where(F.col("content").isNull())
        .select(*cols, F.lit("content is null: message file could not be read").alias("error")))
