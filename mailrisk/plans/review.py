"""The queue of mail that analysts should look at next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.analytics import normalised_subject
from mailrisk.session import checkpointed, work_dir
from mailrisk.sources.tables import read_table

LEAST_SCORE = 20  # of a case's most suspicious message


def numbered(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """``rows`` with their position in ``order``, from 1, as column ``name``.

    The rows are sorted by range. Each then has its place in its range, and only
    the sizes of the ranges are added up in one place.
    """
    placed = checkpointed(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())
    before = [(p, sum(n for _, n in sizes[:i])) for i, (p, _) in enumerate(sizes)]
    starts = rows.sparkSession.createDataFrame(before, "part long, before long")
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        (F.col("before") + within + 1).alias(name), *rows.columns)


def review_queue(analyses: DataFrame, labels: DataFrame, least_score: int = LEAST_SCORE) -> DataFrame:
    """One row per open case, most urgent first.

    A case is all messages with the same normalised subject and sender domain. It is open
    while none of them has a label, if its highest score reaches ``least_score``. The
    message with that score is the one to open.
    """
    seen = labels.select("message_id").distinct().withColumn("labelled", F.lit(True))
    cases = analyses.join(seen, "message_id", "left").groupBy(
        normalised_subject(F.col("headers.Subject")).alias("subject"), "sender_domain").agg(
        F.min(F.struct(-F.col("score"), "message_id")).alias("first"), F.max("score").alias("score"),
        F.count(F.lit(1)).alias("messages"), F.count_distinct("mailbox").alias("mailboxes"),
        F.min("received_at").alias("waiting_since"), F.count("labelled").alias("labelled"))
    waiting = cases.where((F.col("labelled") == 0) & (F.col("score") >= least_score)).select(
        F.col("first.message_id").alias("open_message"), "score", "messages", "mailboxes", "waiting_since")
    return numbered(waiting, "position", F.desc("score"), F.desc("mailboxes"), F.asc("waiting_since"), F.asc("open_message"))


def analyst_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious mail that no analyst has labelled, one message to open per group of alike messages."""
    work_dir(spark)
    scored = corpus_analyses(spark, data_dir).select("message_id", "headers", "sender_domain", "mailbox", "received_at", "score")
    return review_queue(scored, read_table(spark, data_dir, "analyst_labels"))
