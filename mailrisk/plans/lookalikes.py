"""Domains that imitate one which has sent mail before.

Any two domains may be alike, so there is no short list to compare with. Strings
within two edits of each other become equal by deleting at most two characters from
each. Every domain is therefore indexed under all its forms with up to two characters
deleted, and only domains that share a form are compared. A common ending such as a
company's parent domain puts no two domains together, as their forms still differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.response import mail_domains
from mailrisk.session import checkpointed, work_dir


def _one_deleted(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletion_forms(text: Column) -> Column:
    """Distinct hashes of a non-empty text and of all its forms with one or two characters deleted."""
    once = F.array_distinct(_one_deleted(text))
    twice = F.flatten(F.transform(F.filter(once, lambda t: t != ""), _one_deleted))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda t: F.xxhash64(t)))


def similar_domains(originals: DataFrame, others: DataFrame) -> DataFrame:
    """(original, lookalike, distance) for all pairs of different domains within two edits.

    Neither table repeats a domain; their further columns follow the distance. A domain has
    hundreds of forms, so they are sorted and merged, never held whole by one process.
    """
    left = originals.withColumn("original_key", F.xxhash64("original"))
    right = others.withColumn("lookalike_key", F.xxhash64("lookalike"))
    forms = lambda table, key, domain: table.select(key, F.explode(deletion_forms(F.col(domain))).alias("form"))
    pairs = forms(left, "original_key", "original").hint("merge").join(forms(right, "lookalike_key", "lookalike"), "form") \
        .select("original_key", "lookalike_key").distinct()
    further = [c for c in originals.columns + others.columns if c not in ("original", "lookalike")]
    return pairs.hint("merge").join(left, "original_key").hint("merge").join(right, "lookalike_key") \
        .withColumn("distance", F.levenshtein("original", "lookalike", 2)).where("distance >= 1") \
        .select("original", "lookalike", "distance", *further)


def imitated_senders(analyses: DataFrame) -> DataFrame:
    """Senders' domains with later ones, of senders or links, that differ in one or two characters."""
    found = analyses.withColumn("domain", F.explode(mail_domains()))
    domains = checkpointed(found.groupBy("domain").agg(
        F.min(F.when(F.col("domain") == F.col("sender_domain"), F.col("received_at"))).alias("wrote_since"),
        F.min("received_at").alias("seen_since"), F.count(F.lit(1)).alias("messages"), F.max("score").alias("max_score")))
    originals = domains.where("wrote_since is not null").select(F.col("domain").alias("original"), F.col("wrote_since").alias("original_since"))
    others = domains.select(F.col("domain").alias("lookalike"), F.col("seen_since").alias("lookalike_since"), "messages", "max_score")
    return similar_domains(originals, others).where("lookalike_since > original_since") \
        .select("original", "lookalike", "distance", "original_since", "lookalike_since", "messages", "max_score")


def sender_lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains in senders or links that imitate a domain which had sent mail before."""
    work_dir(spark)
    return imitated_senders(corpus_analyses(spark, data_dir).select("message_id", "sender_domain", "authorities", "received_at", "score"))
