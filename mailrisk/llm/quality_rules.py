"""Quality rules: fixed minimums, then robust outliers within each language and source.

Every document gets text statistics. The fixed rules reject documents that are
too short or repeat themselves. The rest are compared with their own group, the
documents of the same language and source: a minimum-covariance-determinant
estimate describes the group's core, and documents far from it by Mahalanobis
distance are rejected. The estimate starts from medians and quartiles, then
repeatedly re-estimates mean and covariance from the three quarters of the group
that lie closest. Outliers therefore do not widen the limits they are held to.

All steps are DataFrame expressions and aggregations that combine before the
shuffle, so one source with a third of all rows is no burden. Groups are few:
one small row for each language and source is joined to the statistics.

Null texts have no words and are rejected by the fixed rules. Null languages and
sources form a group of their own. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tables import stored
from mailrisk.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
CORE = 0.75          # of a group, for the estimate
STEPS = 4
#: Squared distance that 1 in 100,000 documents of a normal group exceeds: chi-square, 4 degrees of freedom.
MAX_DISTANCE = 28.47
#: Makes the covariance of the closest three quarters consistent with that of a normal group (4 statistics).
CONSISTENCY = 1.486
#: Spread that every group may have in each statistic, so that uniform groups do not reject small differences.
#: The last lets repeated words alone reject a document from 41 % on in a group that has none.
LEAST_SPREAD = (0.15, 0.05, 0.1, 0.12)

_SPACE = r"\x20\x09-\x0D"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the text statistics as long columns; reads only ``text``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    out = docs.withColumns({
        "words": F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), F.lit(0)),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "lines": lines,
    })
    size = F.size("words")
    # Three-word windows as (hash, position), sorted, so that equal windows are neighbours.
    windows = F.when(size >= 3, F.array_sort(F.transform(F.sequence(F.lit(0), size - 3), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))))
    out = out.select(*docs.columns, "n_symbols", size.cast("long").alias("n_words"),
                     F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                     (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                     windows.alias("windows"))
    repeated = F.filter("windows", lambda w, k: F.coalesce(
        (w["h"] == F.get("windows", k - 1)["h"]) | (w["h"] == F.get("windows", k + 1)["h"]),
        w["h"] == F.get("windows", k - 1)["h"], w["h"] == F.get("windows", k + 1)["h"], F.lit(False)))
    out = out.withColumn("starts", F.array_sort(F.transform(repeated, lambda w: w["i"]))).drop("windows")
    # A window adds the words up to the next repeated window, three at most.
    added = F.transform("starts", lambda at, k: F.least(F.lit(3), F.get("starts", k + 1) - at).cast("long"))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return out.select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _vector() -> list[Column]:
    """Statistics on scales where ordinary documents spread evenly."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / chars),
            F.sqrt(F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


_DIM = len(LEAST_SPREAD)
_LOWER = [(i, j) for i in range(_DIM) for j in range(i + 1)]


def _with_factor(groups: DataFrame, factor: float) -> DataFrame:
    """Adds the Cholesky factor ``l_ij`` of the covariance ``c_ij``, column by column."""
    out = groups
    for i, j in _LOWER:
        spread = LEAST_SPREAD[i] ** 2 if i == j else 0.0
        value = F.col(f"c_{i}{j}") * factor + spread
        for k in range(j):
            value = value - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}")
        out = out.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"l_{j}{j}"))
    return out.select("lang", "source", *[f"m_{i}" for i in range(_DIM)], *[f"l_{i}{j}" for i, j in _LOWER])


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``d2`` of each row from its group's core."""
    out = rows.join(groups, ["lang", "source"], "left")
    for i in range(_DIM):
        value = F.col(f"x_{i}") - F.col(f"m_{i}")
        for k in range(i):
            value = value - F.col(f"l_{i}{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", value / F.col(f"l_{i}{i}"))
    return out.withColumn("d2", sum(F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(_DIM))).select(*rows.columns, "d2")


def _core_estimates(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of each group's core."""
    zero = F.lit(0.0)
    quartiles = rows.groupBy("lang", "source").agg(
        *[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i in range(_DIM)])
    wide = lambda i: (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
    groups = stored(_with_factor(quartiles.select(
        "lang", "source", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(_DIM)],
        *[(wide(i) * wide(i) if i == j else zero).alias(f"c_{i}{j}") for i, j in _LOWER]), 1.0), "quality-cores")
    for _ in range(STEPS):
        placed = _with_distance(rows, groups)
        limit = placed.groupBy("lang", "source").agg(F.percentile_approx("d2", CORE, 1000).alias("limit"))
        moments = placed.join(limit, ["lang", "source"]).where("d2 <= limit").groupBy("lang", "source").agg(
            *[F.avg(f"x_{i}").alias(f"m_{i}") for i in range(_DIM)],
            *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}{j}") for i, j in _LOWER])
        groups = stored(_with_factor(moments, CONSISTENCY), "quality-cores")
    return groups


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed`` and ``kept`` for every document."""
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    measured = with_statistics(docs.select(F.col("doc_id").cast("long"), "text", name("lang"), name("source")))
    rows = stored(measured.select("doc_id", "lang", "source", *STATISTICS, base_failed().alias("base_failed"),
                                  *[x.alias(f"x_{i}") for i, x in enumerate(_vector())]), "quality-statistics")
    cores = _core_estimates(rows.where("not base_failed"))
    return _with_distance(rows, cores).select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & (F.col("d2") <= MAX_DISTANCE)).alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of all documents."""
    return judge(read_table(spark, data_dir, "documents"))
