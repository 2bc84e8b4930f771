"""Campaign discovery: near-duplicate bodies and messages linked by shared indicators.

Both jobs decode the raw table once, collapse replayed deliveries, and hand the
work to a generic distributed operator: the exact set-similarity join for
near-duplicate bodies, connected components for indicator-linked campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import columns as C
from mailrisk.operators import ingest
from mailrisk.operators.components import connected_components
from mailrisk.operators.setsim import similar_pairs
from mailrisk.session import checkpointed, work_dir
from mailrisk.sources.tables import read_table

SHINGLE_WORDS = 5
# Pairs at or above this Jaccard similarity are reported.
NEAR_DUPLICATE_THRESHOLD = 0.8
# An authority linked from more messages than this is a hub (a mail provider,
# a tracking host) and does not link messages into one campaign.
HUB_AUTHORITY_MESSAGES = 1000


def words(text: Column) -> Column:
    """Lower-cased words split on any run of Unicode white space."""
    return F.array_remove(F.split(F.lower(text), r"(?U)[\s\x1c-\x1f]+"), "")


def shingles(text: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of the k-word shingles of a text; empty when it has fewer than k words.

    The k shifted word arrays are zipped, so the lambda only reads one zipped
    element and the text is split a fixed number of times, not once per shingle.
    """
    w = words(text)
    count = F.greatest(F.size(w) - (k - 1), F.lit(1))
    zipped = F.arrays_zip(*[F.slice(w, j, count).alias(f"w{j}") for j in range(1, k + 1)])
    grams = F.transform(zipped, lambda s: F.xxhash64(*[s[f"w{j}"] for j in range(1, k + 1)]))
    return F.when(F.size(w) >= k, F.array_distinct(grams)).otherwise(F.array().cast("array<bigint>"))


def body_shingle_sets(messages: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, tokens)``: the shingle set of each message's text body, messages with k words or more."""
    s = messages.select(F.col("message_id").alias("id"), shingles(F.col("body.full_text"), k).alias("tokens"))
    return s.where(F.size("tokens") > 0)


def near_duplicates(messages: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of distinct messages whose text bodies have Jaccard similarity >= threshold."""
    pairs = similar_pairs(body_shingle_sets(messages), threshold)
    return pairs.select(F.col("id_a").alias("message_a"), F.col("id_b").alias("message_b"), "similarity")


def near_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-identical text bodies by 5-word shingle Jaccard similarity, one row per pair."""
    work_dir(spark)
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "body"))
    return near_duplicates(m)


def indicator_edges(messages: DataFrame, hub_messages: int = HUB_AUTHORITY_MESSAGES) -> DataFrame:
    """``(node, key)``: each message with the attachment digests and URL authorities it carries.

    Authorities found in more than ``hub_messages`` messages are left out; keys
    of a single message link nothing and are left out too. ``messages`` has one row
    per message.
    """
    keys = F.array(
        F.transform("attachments", lambda a: F.struct(F.lit("sha256").alias("kind"), a["sha256"].alias("value"))),
        F.transform("authorities", lambda h: F.struct(F.lit("authority").alias("kind"), h.alias("value"))))
    found = F.array_distinct(F.flatten(F.filter(keys, lambda k: k.isNotNull())))
    edges = checkpointed(messages.select(F.col("message_id").alias("node"), F.explode(found).alias("key"))
                         .where(F.col("key.value").isNotNull()))
    per_key = edges.groupBy("key").agg(F.count(F.lit(1)).alias("nodes"))
    keep = per_key.where((F.col("nodes") >= 2) & ~(
        (F.col("key.kind") == "authority") & (F.col("nodes") > hub_messages))).select("key")
    return edges.join(keep, "key")


def campaigns(messages: DataFrame, hub_messages: int = HUB_AUTHORITY_MESSAGES) -> DataFrame:
    """``(message_id, campaign_id, size)`` for every message linked to another one."""
    cc = connected_components(indicator_edges(messages, hub_messages))
    sizes = cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return cc.join(sizes, "component").select(
        F.col("node").alias("message_id"), F.col("component").alias("campaign_id"), "size")


def campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages linked by shared attachment digests or URL authorities, as connected components."""
    work_dir(spark)
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "attachments", "authorities"))
    return campaigns(m)


def campaign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and UTC hour with arrivals: messages, and the campaign's span, size and mailboxes."""
    m = checkpointed(ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "mailbox", "received_at", "attachments", "authorities")))
    arrivals = checkpointed(campaigns(m).join(m.select("message_id", "mailbox", "received_at"), "message_id"))
    whole = arrivals.groupBy("campaign_id", "size").agg(
        F.min("received_at").alias("first_arrival"), F.max("received_at").alias("last_arrival"),
        F.count_distinct("mailbox").alias("mailboxes"))
    hourly = arrivals.groupBy("campaign_id", C.utc_hour(F.col("received_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"))
    return hourly.join(whole, "campaign_id").select(
        "campaign_id", "hour", "messages", "first_arrival", "last_arrival", "size", "mailboxes")
