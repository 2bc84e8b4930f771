"""Combinations of fired rules, senders, link hosts and attachments that keep occurring together.

A combination counts if enough messages have all of its traits, and is reported once, in
its largest form: with every trait that all those messages share. FP-growth finds the
common sets. Traits that always occur together are one item there, because a newsletter
with thirty links would otherwise have a billion common sets.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.labels import current_analyst_labels
from mailrisk.plans.reputation import message_indicators
from mailrisk.session import checkpointed, work_dir

LEAST_MESSAGES = 5
LEAST_PERCENT = 1


def message_traits():
    """Distinct fired rules and indicators of an analysis."""
    rules = F.transform("triggered_rules", lambda r: F.concat(F.lit("rule "), r["name"]))
    return F.array_distinct(F.concat(rules, message_indicators()))


def _largest(sets: DataFrame) -> DataFrame:
    """The sets that no single further item leaves as frequent."""
    smaller = sets.select(F.explode("items").alias("item"), "items", "freq") \
        .select(F.array_remove("items", F.col("item")).alias("items"), "freq").distinct()
    return sets.join(smaller, ["items", "freq"], "left_anti")


def _judged(sets: DataFrame, baskets: DataFrame, support: DataFrame) -> DataFrame:
    """Adds how many labelled messages match each set, met by way of the set's rarest item."""
    labelled = baskets.where("label is not null").groupBy(F.col("items").alias("basket")).agg(
        *[F.count_if(F.col("label") == name).alias(name) for name in ("phish", "legit")])
    rarest = sets.select("items", F.explode("items").alias("item")).join(support, "item") \
        .groupBy("items").agg(F.min_by("item", F.struct("messages", "item")).alias("item"))
    counts = rarest.join(labelled.withColumn("item", F.explode("basket")), "item") \
        .where(F.size(F.array_except("items", "basket")) == 0).groupBy("items") \
        .agg(F.sum("phish").alias("phish"), F.sum("legit").alias("legit"))
    return sets.join(counts, "items", "left").fillna(0, ["phish", "legit"])


def common_traits(messages: DataFrame, labels: DataFrame, least: int = LEAST_MESSAGES, percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of two or more traits that ``least`` messages and ``percent`` of all have in common.

    ``messages`` has ``message_id`` and ``traits``; ``labels`` has one ``label`` per message.
    """
    known = labels.where(F.col("label").isin("phish", "legit")).select("message_id", "label")
    rows = checkpointed(messages.join(known, "message_id", "left").select("message_id", "traits", "label"))
    least = max(least, -(-rows.count() * percent // 100))
    # Traits with the same count and the same two checksums of message ids occur in the same messages.
    of = [F.bit_xor(F.xxhash64("message_id", F.lit(seed))) for seed in (1, 2)]
    frequent = rows.select("message_id", F.explode("traits").alias("trait")).groupBy("trait").agg(
        F.count(F.lit(1)).alias("messages"), of[0].alias("one"), of[1].alias("two")).where(F.col("messages") >= least)
    # Each trait here has its share of all messages, so their number does not grow with the data.
    together = checkpointed(frequent.groupBy("messages", "one", "two").agg(F.collect_list("trait").alias("members"))
                            .withColumn("item", F.array_min("members")))
    baskets = checkpointed(rows.select("message_id", "label", F.explode("traits").alias("item"))
                           .join(together.select("item"), "item").groupBy("message_id", "label")
                           .agg(F.array_sort(F.collect_list("item")).alias("items")))
    # Half a message less, so that rounding never asks for one more.
    share = min(1.0, (least - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    sets = checkpointed(found.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") >= least))
    judged = _judged(_largest(sets), baskets, together.select("item", "messages"))
    whole = judged.withColumn("item", F.explode("items")).join(together.select("item", "members"), "item") \
        .groupBy("items", "freq", "phish", "legit").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("traits"))
    return whole.where(F.size("traits") > 1).select(
        "traits", F.col("freq").alias("messages"), "phish", "legit",
        F.try_divide(F.col("phish"), F.col("phish") + F.col("legit")).alias("precision"))


def phish_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait combinations of the corpus, with the analysts' verdicts on their messages."""
    work_dir(spark)
    traits = corpus_analyses(spark, data_dir).select("message_id", message_traits().alias("traits"))
    return common_traits(traits, current_analyst_labels(spark, data_dir))
