"""Column builders shared by ingest, rules and reports.

All of these are native Spark expressions. Regular expressions carry the ``(?Ud)``
flags so that Java's ``\\s``, ``\\b`` and ``.`` behave as Python's do on text:
Unicode classes, and only LF ends a line.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrisk import config

PY_FLAGS = "(?Ud)"

_BUILT: dict = {}


def built_once(key, build: Callable):
    """The value of ``build()``, made once per Spark application and ``key``.

    For column expressions that depend only on configuration (the rule set, the
    parsed-message projection): building them takes thousands of calls into the
    JVM, and every job of a session can share one copy.
    """
    sc = SparkContext._active_spark_context
    k = (sc.applicationId if sc is not None else None, key)
    if k not in _BUILT:
        _BUILT[k] = build()
    return _BUILT[k]


def py_regex(pattern: str) -> str:
    """A Java pattern that matches like the given Python pattern on str input."""
    return PY_FLAGS + pattern


def literal_prefix(pattern: str) -> str:
    """The literal text every match of a pattern starts with (after a leading word boundary)."""
    m = None if "|" in pattern else re.match(r"(?:\\b)?((?:[a-z0-9 ](?![?*{]))+)", pattern)
    return m.group(1) if m else ""


def guarded_rlike(text: Column, pattern: str) -> Column:
    """``text RLIKE pattern``, tried only where the pattern's literal prefix occurs."""
    needle = literal_prefix(pattern)
    match = text.rlike(py_regex(pattern))
    return (F.contains(text, F.lit(needle)) & match) if needle else match


def any_guarded_rlike(text: Column, patterns) -> Column:
    cond = None
    for p in patterns:
        c = guarded_rlike(text, p)
        cond = c if cond is None else cond | c
    return cond


def any_regex(patterns) -> str:
    """One alternation of several patterns."""
    return py_regex("(?:" + "|".join(patterns) + ")")


def extract_all(text: Column, pattern: str, needle: str | None = None) -> Column:
    """All non-overlapping matches, in order; empty for null text.

    ``needle`` is a substring every match contains; text without it skips the regex.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    if needle is not None:
        found = F.when(F.contains(text, F.lit(needle)), found)
    return F.coalesce(found, F.array().cast("array<string>"))


def first_header(header_list: Column, name: str) -> Column:
    """Value of the first header with the given lower-case name, or null."""
    return F.get(F.filter(header_list, lambda h: h["name"] == F.lit(name)), 0)["value"]


def or_na(value: Column) -> Column:
    """'N/A' for a missing or empty header value."""
    return F.coalesce(F.nullif(value, F.lit("")), F.lit("N/A"))


def sender_domain(from_value: Column) -> Column:
    """Lower-cased From after its last '@', trailing '>' removed; null without '@'."""
    f = F.lower(from_value)
    return F.when(
        F.contains(f, F.lit("@")),
        F.regexp_replace(F.substring_index(f, "@", -1), r">+\z", ""),
    )


def url_authority(url: Column) -> Column:
    """Text after the first '//' up to the next '/' (case, port and user info kept)."""
    return F.substring_index(F.get(F.split(url, "//", -1), 1), "/", 1)


def authorities(urls: Column) -> Column:
    """Authority of every URL that contains '//', in URL order with repeats."""
    return F.transform(F.filter(urls, lambda u: F.contains(u, F.lit("//"))), url_authority)


def extension_of(filename: Column) -> Column:
    """Lower-cased final suffix of a file name; empty for '.exe' or 'a.'."""
    return F.lower(F.regexp_extract(filename, r"[^/](\.[^./]+)/*\z", 1))


def risk_level(score: Column) -> Column:
    """Risk level of a 0-100 score."""
    expr = None
    for bound, name in config.RISK_LEVELS:
        if expr is None:
            expr = F.when(score >= bound, F.lit(name))
        elif bound == 0:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = expr.when(score >= bound, F.lit(name))
    return expr


def bounded_score(fired_weight: Column, total_weight: Column) -> Column:
    """floor(100 * fired / total), capped at 100; 0 when the total is not positive."""
    return (
        F.when(total_weight > 0,
               F.least(F.floor(fired_weight.cast("long") * 100 / total_weight), F.lit(100)))
        .otherwise(F.lit(0))
        .cast("int")
    )


def hits_of(text: Column, terms) -> Column:
    """Terms (in list order, repeats kept) that are substrings of text, unrolled for codegen."""
    if not terms:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in terms]))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
