"""Personal data: fixed patterns, extended by contexts learned from the corpus.

Email addresses, IP addresses, card and phone numbers are found by pattern. They
seed a bootstrap: the word before each of them is a context, and everything else
that looks like an identifier has a context too: a run of numbers, a word with a
digit or with signs that join its parts, an address spelled with "at" and "dot".
Plain words and numbers written as words are left alone. Contexts and identifiers
form a graph that is scored in turns. A context is as good as the share of all
its occurrences in the corpus that known identifiers follow; an identifier is as
good as the contexts it follows. Contexts that are almost always followed by
personal data, such as a form's label, thereby reveal identifiers that no
pattern describes. They take the kind that the context usually introduces.

Everything is built from DataFrame expressions and joins of small rows. Spans
count code points from 0, with an exclusive end. Null texts have no spans. Spans
belong to a doc_id and its text, so rows with a null id and rows that repeat an
id get those of their own text. Extra columns are ignored, or kept when redacting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import stored
from mailrisk.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the look-behinds keep matching linear in long runs; they do not change what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SPACE = r"\x20\x09-\x0D"
_KNOWN = r"\x1A"      # the substitute character stands for each character of a known identifier
_WORD = f"[^{_SPACE}{_KNOWN}]"
_BLANK = r"[\x20\t]++"
#: Digits, brackets and separators up to the end of a word, without the punctuation that follows.
_NUMBER = rf"""[(\[+]*+[0-9]++(?:[()\[\]./x+-]*+[0-9]++)*+[)\]]?+(?![.,;:!?)\]"']*+[^{_SPACE}])"""
_AT, _DOT = (rf"{_BLANK}[(\[{{]?+(?i:{word})[)\]}}]?+{_BLANK}" for word in ("at", "dot"))
#: What may be an identifier: a spelled address, a run of numbers on one line, or one word that is not a label.
CANDIDATE = (rf"(?<![^{_SPACE}])(?:{_WORD}++{_AT}{_WORD}++(?:{_DOT}{_WORD}++)++"
             rf"|{_NUMBER}(?:{_BLANK}(?:[/.–-]++{_BLANK})?+{_NUMBER})*+"
             rf"|(?={_WORD}*?(?:[0-9@_]|[(\[{{-]at[)\]}}-]|\p{{L}}\.\p{{L}})){_WORD}++(?<![:=])(?!{_KNOWN}))")
#: Every candidate has one of these signs, and most texts have none.
SIGN = r"[0-9@_]|[(\[{-]at[)\]}-]|\.\p{L}|[Dd][Oo][Tt][)\]}\x20\t]"
MIN_CHARS = 5        # of a candidate; no kind has shorter identifiers
CONTEXT_CHARS = 64   # before a span, in which its context is looked for
#: The word before the end, and known identifiers listed in between.
CONTEXT = rf"(?<![^{_SPACE}])({_WORD}++)[{_SPACE}]*+((?:{_KNOWN}++[{_SPACE}]*+(?:[/,;&|-]++[{_SPACE}]*+)?+)*+)$"
RUN = 256            # numbers that are summed up as one block
BLOCK = 2048         # characters that a text is cut from
ROUNDS = 3
MIN_SEEDS = 5        # known identifiers that a context needs
MIN_CONFIDENCE = 0.8
SPAN = "struct<start:bigint,end:bigint,kind:string,value:string,context:string,first:boolean>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each of the numbers, the sum or maximum of all before it, from 0.

    Arrays only grow by being copied, so this goes by blocks: long arrays take little more than linear time.
    """
    zero = F.array(F.lit(0).cast("long"))
    grown = lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x)))
    blocks = _let(values, lambda v: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(v) - 1, F.lit(0)), F.lit(RUN)), lambda at: F.slice(v, at + 1, RUN)))
    return _let(F.transform(blocks, lambda block: F.aggregate(block, zero, grown)), lambda runs: F.flatten(F.zip_with(
        runs, F.slice(F.aggregate(runs, zero, lambda done, run: grown(done, F.element_at(run, -1))), 1, F.size(runs)),
        lambda run, before: F.transform(F.slice(run, 1, F.size(run) - 1), lambda x: join(x, before)))))


def _pieces(text: Column, ranges: Column) -> Column:
    """The parts of ``text`` from ``start`` to ``end``, cut from blocks, as each cut counts characters from the front."""
    def cut(blocks: Column, r: Column) -> Column:
        first = F.floor(r["start"] / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(r["end"] / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, (r["start"] % BLOCK + 1).cast("int"), (r["end"] - r["start"]).cast("int"))
    return _let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)), lambda blocks: F.transform(ranges, lambda r: cut(blocks, r)))


def _replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``by(span, reached)`` for each of the ordered spans; ``reached`` is where the spans before it end."""
    reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    kept = F.zip_with(spans, reached, lambda s, r: F.struct(r.alias("start"), F.greatest(s["start"], r).alias("end"), by(s, r).alias("then")))
    rest = F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("start"), F.length(text).cast("long").alias("end"), F.lit("").alias("then"))
    return _let(F.concat(kept, F.array(rest)), lambda parts: F.array_join(
        F.zip_with(_pieces(text, parts), parts, lambda piece, part: F.concat(piece, part["then"])), ""))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their positions: what lies between matches gives the distance.

    The context is the word before a match, or before the list of masked identifiers that it
    continues; ``first`` tells that there are none.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    before = F.zip_with(F.concat(F.array(F.lit("")), found), gaps, lambda value, gap: F.struct(
        F.length(gap).cast("long").alias("gap"), F.right(F.concat(value, gap), F.lit(CONTEXT_CHARS)).alias("text")))
    pairs = F.zip_with(found, before, lambda value, b: F.struct(
        b["gap"].alias("gap"), F.length(value).cast("long").alias("length"), value.alias("value"),
        F.lower(F.regexp_extract(b["text"], CONTEXT, 1)).alias("context"),
        (F.regexp_extract(b["text"], CONTEXT, 2) == "").alias("first")))
    placed = lambda p, at: F.struct(
        (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"),
        F.lit(kind).alias("kind"), p["value"].alias("value"), p["context"].alias("context"), p["first"].alias("first"))
    return _let(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda ps: F.zip_with(
        ps, _running(F.transform(ps, lambda p: p["gap"] + p["length"]), lambda a, b: a + b), placed))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, r"[^0-9]", ""))
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    size = F.length(digits)
    return F.when(size.between(12, 19), F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


def _holds(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, r"[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _valid_spans(text: Column, kind: str) -> Column:
    return F.filter(_spans(text, PATTERNS[kind], kind), lambda s: _holds(kind, s["value"]))


def _without_known(text: Column, known: Column) -> Column:
    """``text`` with the characters of ``known`` spans masked, so that all others keep their positions."""
    return _replaced(text, F.array_sort(known), lambda s, reached: F.repeat(
        F.lit("\x1A"), F.greatest(s["end"] - F.greatest(reached, s["start"]), F.lit(0)).cast("int")))


def with_pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text, the spans of each kind, and in ``others`` what else looks like an identifier."""
    hints = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    out = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    digits = F.col("text").rlike("[0-9]")
    for kind in KINDS:
        possible = F.contains("text", F.lit(hints[kind])) & (F.lit(True) if kind == "email" else digits)
        out = out.withColumn(kind, F.when(possible, _valid_spans(F.col("text"), kind)).otherwise(none))
    out = out.withColumn("known", F.concat(*KINDS))
    out = out.withColumn("rest", F.when(F.size("known") > 0, _without_known(F.col("text"), F.col("known"))).otherwise(F.col("text")))
    others = F.filter(_spans(F.col("rest"), CANDIDATE, ""), lambda t: F.length(t["value"]) >= MIN_CHARS)
    return out.select("doc_id", F.xxhash64("text").alias("text_hash"), *KINDS,
                      F.when(F.col("text").rlike(SIGN), others).otherwise(none).alias("others"))


def _with_spans_of(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` with the other columns of ``spans`` for the same doc_id, null included, and text."""
    spans = spans.withColumnsRenamed({"doc_id": "spans_id", "text_hash": "spans_hash"})
    return rows.join(spans, F.col("doc_id").eqNullSafe(F.col("spans_id")) & (F.col("text_hash") == F.col("spans_hash")), "left") \
        .drop("spans_id", "spans_hash")


def _discovered(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, added)``: spans that reliable contexts reveal."""
    known = found.select(F.explode(F.concat(*KINDS)).alias("s")).select("s.context", "s.value", "s.kind", F.lit(1.0).alias("seed"))
    others = found.select(F.explode("others").alias("s")).where("s.first").select(
        "s.context", "s.value", "s.kind", F.lit(0.0).alias("seed"))
    links = known.union(others).where("context != ''").groupBy("context", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"), F.max("kind").alias("kind"))
    # Only contexts with enough seeds can ever count, so all others leave the graph here.
    usable = links.where("seed = 1").groupBy("context").agg(
        F.count(F.lit(1)).alias("seeds"), F.mode("kind", True).alias("introduces")).where(F.col("seeds") >= MIN_SEEDS)
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), r"[\x20\x09-\x0D]+")).alias("context"))
    totals = words.groupBy("context").agg(F.count(F.lit(1)).alias("total"))
    contexts = stored(usable.join(totals, "context"), "identifier-contexts")
    graph = stored(links.join(contexts.select("context", "total"), "context"), "identifier-graph")
    scores = graph.select("value", F.col("seed").alias("score")).distinct()
    for _ in range(ROUNDS):
        context = graph.join(scores, "value").groupBy("context").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("confidence"))
        scores = stored(graph.join(context, "context").groupBy("value").agg(F.greatest(
            F.max("seed"), F.sum(F.col("n") * F.col("confidence")) / F.sum("n")).alias("score")), "identifier-scores")
    sure = graph.join(scores, "value").groupBy("context").agg(
        (F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("confidence")) \
        .where(F.col("confidence") >= MIN_CONFIDENCE).join(contexts, "context").select("context", "introduces")
    return found.select("doc_id", "text_hash", F.explode("others").alias("s")) \
        .select("doc_id", "text_hash", "s.*").join(sure, "context").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(
            "start", "end", F.col("introduces").alias("kind"))).alias("added"))


def _personal_data(docs: DataFrame) -> DataFrame:
    found = stored(with_pattern_spans(docs), "pattern-spans")
    plain = F.transform(F.concat(*KINDS), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    return _with_spans_of(found, _discovered(found, docs)).select(
        "doc_id", "text_hash", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        ordered(plain).alias("base"), ordered(F.concat(plain, F.coalesce("added", none))).alias("spans"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans by pattern and all ``spans``, as (start, end, kind) in text order."""
    return _personal_data(docs).drop("text_hash")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with the same columns; each span of personal data becomes its kind in angle brackets."""
    spans = stored(_personal_data(docs).where("size(spans) > 0").groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans")), "personal-data")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    text = _replaced(F.col("text"), F.col("spans"), lambda s, reached: F.when(
        s["start"] >= reached, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(""))
    cut = _with_spans_of(whole, spans).select(
        "document", F.when(F.col("spans").isNull(), F.col("text")).otherwise(text).alias("text"))
    return cut.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns])


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by pattern, a digest of those spans, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
