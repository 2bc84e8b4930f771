"""Reputations of senders, link hosts and attachments, spread from labels and scores.

Messages and indicators form a graph. A labelled message is good (0) or bad (1). Any
other takes half of its reputation from its own score and half from its indicators,
whose reputation is the mean of their messages. The halving makes the equations
contract, so repeated evaluation approaches their only solution, and the change of a
round bounds what is left. Messages with the same indicators are one node of the
graph, so that a mass mailing costs no more than one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.labels import current_analyst_labels
from mailrisk.session import checkpointed, work_dir

EXACT_WITHIN = 5e-7


def message_indicators():
    """Distinct sender domain, URL authorities and attachment digests of a message, in order."""
    named = lambda kind, values: F.transform(F.filter(values, lambda v: v.isNotNull() & (v != "")), lambda v: F.concat(F.lit(f"{kind} "), v))
    return F.array_sort(F.array_distinct(F.concat(
        named("sender", F.array("sender_domain")), named("authority", F.col("authorities")),
        named("attachment", F.transform("attachments", lambda a: a["sha256"])))))


def evaluated(links: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` with each ``reputation`` computed anew from the others; the last one becomes ``before``.

    The joins merge sorted rows: a broadcast would pass the tables through the driver in every round.
    """
    passed = links.hint("merge").join(current.select("id", "reputation"), "id").groupBy("node").agg((F.avg("reputation") / 2).alias("half"))
    received = links.hint("merge").join(passed, "node").groupBy("id").agg(F.sum(F.col("n") * F.col("half")).alias("more"))
    return current.hint("merge").join(received, "id", "left").select(
        "id", "own", "messages", ((F.col("own") + F.coalesce("more", F.lit(0.0))) / F.col("messages")).alias("reputation"),
        F.col("reputation").alias("before"))


def reputations(analyses: DataFrame, labels: DataFrame, within: float = EXACT_WITHIN) -> DataFrame:
    """``indicator``, its ``reputation`` from 0 to 1, its ``messages`` and how many of them are ``labelled``."""
    known = labels.where(F.col("label").isin("phish", "legit")).select("message_id", (F.col("label") == "phish").cast("double").alias("bad"))
    nodes = checkpointed(analyses.hint("merge").join(known, "message_id", "left").groupBy(
        message_indicators().alias("indicators"), F.col("bad").isNotNull().alias("known")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("bad", F.col("score") / 200)).alias("own"))
        .withColumn("node", F.monotonically_increasing_id()))
    found = nodes.select("node", "known", "n", "own", F.explode("indicators").alias("indicator"))
    totals = checkpointed(found.groupBy("indicator").agg(
        F.sum("n").alias("messages"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("labelled"), F.sum("own").alias("own"))
        .withColumn("id", F.monotonically_increasing_id()))
    links = checkpointed(found.where("not known").hint("merge").join(totals.select("indicator", "id"), "indicator").select("node", "n", "id"))
    current = totals.select("id", "own", "messages", (F.col("own") / F.col("messages")).alias("reputation"))
    change = 1.0
    while change > within:
        current = checkpointed(evaluated(links, current))
        change = current.agg(F.max(F.abs(F.col("reputation") - F.col("before")))).first()[0] or 0.0
    return totals.hint("merge").join(current.select("id", "reputation"), "id").select("indicator", "reputation", "messages", "labelled")


def indicator_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reputation of every sender domain, URL authority and attachment of the corpus."""
    work_dir(spark)
    scored = corpus_analyses(spark, data_dir).select("message_id", "sender_domain", "authorities", "attachments", "score")
    return reputations(scored, current_analyst_labels(spark, data_dir))
