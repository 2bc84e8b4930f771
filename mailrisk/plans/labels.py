"""Analyst labels and how well rules and scores agree with them.

An analyst label is 'phish' or 'legit' (case and outer spaces vary in the raw
table). A message may be relabelled; the latest label is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.functions import columns as C
from mailrisk.operators import ingest
from mailrisk.plans.analysis import corpus_analyses
from mailrisk.session import checkpointed
from mailrisk.sources.tables import read_table


def normalised_label(col: str = "label"):
    """Lower-cased, without outer white space of any kind."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))


def label_order() -> Column:
    """A struct whose minimum is the latest label; on a tie 'phish' wins, then the smallest analyst."""
    norm = normalised_label()
    return F.struct(
        (-F.unix_micros("labeled_at")).alias("newest"),
        (norm != F.lit("phish")).alias("not_phish"),
        F.col("analyst").alias("analyst"),
        norm.alias("label"),
        F.col("labeled_at").alias("labeled_at"),
    )


def current_labels(labels: DataFrame, *also: str) -> DataFrame:
    """The latest label of each message, or of each message and value of the columns ``also``.

    A min over an ordering struct, so copies of a busy message combine on the map side.
    """
    agg = labels.groupBy("message_id", *also).agg(F.min(label_order()).alias("o"), F.count(F.lit(1)).alias("labels"))
    return agg.select("message_id", F.col("o.label").alias("label"), F.col("o.analyst").alias("analyst"),
                      F.col("o.labeled_at").alias("labeled_at"), "labels")


def current_analyst_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current, normalised analyst label of each labelled message."""
    return current_labels(read_table(spark, data_dir, "analyst_labels"))


def labelled_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses of messages whose current label is 'phish' or 'legit', with ``is_phish``."""
    labels = current_analyst_labels(spark, data_dir).where(F.col("label").isin("phish", "legit"))
    return corpus_analyses(spark, data_dir).join(
        labels.select("message_id", (F.col("label") == "phish").alias("is_phish")), "message_id")


def _ratio(num, den):
    return F.when(den > 0, num / den)


def rule_precision_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each rule against current labels."""
    v = labelled_analyses(spark, data_dir).select("is_phish", F.inline("detection_results"))
    fired, phish = F.col("triggered"), F.col("is_phish")
    agg = v.groupBy("rule_no", "name").agg(
        F.sum((fired & phish).cast("long")).alias("tp"),
        F.sum((fired & ~phish).cast("long")).alias("fp"),
        F.sum((~fired & phish).cast("long")).alias("fn"),
        F.sum((~fired & ~phish).cast("long")).alias("tn"),
    )
    catalog = spark.createDataFrame([(i, name) for i, name in enumerate(config.RULE_NAMES, 1)], "rule_no int, name string")
    agg = catalog.join(agg, ["rule_no", "name"], "left").fillna(0, ["tp", "fp", "fn", "tn"])
    return agg.select("rule_no", "name", "tp", "fp", "fn", "tn",
                      _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def recall_by_reason(spark: SparkSession, verdicts: DataFrame, labels: DataFrame, reasons: DataFrame) -> DataFrame:
    """How often each rule fires on phish that analysts recognised by its indicator.

    ``verdicts`` has a message_id and its ``detection_results``, ``reasons`` what convinced the
    analyst of a label row. Only reasons of a message's current label count, and only phish
    with a reason. ``recall`` is the share of cited phish on which the rule fired, ``decisive``
    the share of the rule's firings on phish that an analyst cited too.
    """
    current = current_labels(labels).where(F.col("label") == "phish")
    cited = reasons.join(current.select("message_id", "analyst", "labeled_at"), ["message_id", "analyst", "labeled_at"]) \
        .groupBy("message_id").agg(F.collect_set(F.upper(normalised_label("reason"))).alias("reasons"))
    v = verdicts.join(cited, "message_id").select("reasons", F.inline("detection_results"))
    named = F.array_contains("reasons", F.upper("name"))
    counts = v.groupBy("rule_no").agg(
        F.count_if(named).alias("cited"), F.count_if("triggered").alias("fired"),
        F.count_if(named & F.col("triggered")).alias("caught"))
    catalog = spark.createDataFrame([(i, name) for i, name in enumerate(config.RULE_NAMES, 1)], "rule_no int, name string")
    return catalog.join(counts, "rule_no", "left").fillna(0, ["cited", "fired", "caught"]).select(
        "rule_no", "name", "cited", "fired", "caught", _ratio(F.col("caught"), F.col("cited")).alias("recall"),
        _ratio(F.col("caught"), F.col("fired")).alias("decisive"))


def rule_recall_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each rule on the phish that analysts recognised by that rule's indicator."""
    return recall_by_reason(spark, corpus_analyses(spark, data_dir).select("message_id", "detection_results"),
                            read_table(spark, data_dir, "analyst_labels"), read_table(spark, data_dir, "label_reasons"))


THRESHOLD_STEP = 5


def threshold_sweep(spark: SparkSession, scored: DataFrame, step: int = THRESHOLD_STEP) -> DataFrame:
    """Confusion counts at thresholds 0, step, ..., 100 for (score, is_phish) rows.

    Scores are first counted per threshold band (at most 101 / step rows), then
    accumulated from the top band down, so no row meets more than one threshold.
    """
    band = (F.floor(F.col("score") / step) * step).cast("int")
    counts = scored.groupBy(band.alias("threshold")).agg(
        F.sum(F.col("is_phish").cast("long")).alias("phish"),
        F.sum((~F.col("is_phish")).cast("long")).alias("legit"))
    thresholds = spark.range(0, 101, step).select(F.col("id").cast("int").alias("threshold"))
    above = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    t = (thresholds.join(counts, "threshold", "left").fillna(0, ["phish", "legit"])
         .select("threshold",
                 F.sum("phish").over(above).alias("tp"), F.sum("legit").over(above).alias("fp"),
                 F.sum("phish").over(everything).alias("p"), F.sum("legit").over(everything).alias("n")))
    return t.select(
        "threshold", F.col("tp").cast("long"), F.col("fp").cast("long"),
        (F.col("p") - F.col("tp")).cast("long").alias("fn"), (F.col("n") - F.col("fp")).cast("long").alias("tn"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("p")).alias("recall"),
    ).orderBy("threshold")


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the risk score at thresholds 0 to 100."""
    return threshold_sweep(spark, labelled_analyses(spark, data_dir).select("score", "is_phish"))


def label_changes(labels: DataFrame) -> DataFrame:
    """(message_id, at, phish, legit): by how much each labelling moves its message into or out of a count."""
    at_once = current_labels(labels.where(F.col("labeled_at").isNotNull()), "labeled_at")
    history = Window.partitionBy("message_id").orderBy("labeled_at")

    def change(label: str) -> Column:
        now = F.coalesce(F.col("label") == label, F.lit(False)).cast("long")
        return (now - F.lag(now, 1, 0).over(history)).alias(label)
    return at_once.select("message_id", F.col("labeled_at").alias("at"), change("phish"), change("legit")) \
        .where("phish <> 0 OR legit <> 0")


def label_history(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels known of each sender domain's other messages when a message arrives.

    ``messages`` has one row per message with ``sender_domain`` and ``received_at``.
    Changes are first summed per domain and hour. Running totals over these sums
    start each hour, so a busy domain is split into its hours.
    """
    changes = checkpointed(label_changes(labels).join(messages, "message_id"))
    own = changes.where(F.col("at") <= F.col("received_at")).groupBy("message_id").agg(
        F.sum("phish").alias("own_phish"), F.sum("legit").alias("own_legit"))
    hour = C.utc_hour(F.col("at")).alias("hour")
    # At the same moment, a label is known to a message that arrives.
    events = changes.select("sender_domain", hour, "at", F.lit(False).alias("arrives"), "phish", "legit",
                            F.lit(None).cast("long").alias("message_id")).unionByName(
        messages.withColumn("at", F.col("received_at")).select(
            "sender_domain", hour, "at", F.lit(True).alias("arrives"), F.lit(0).cast("long").alias("phish"),
            F.lit(0).cast("long").alias("legit"), "message_id"))
    earlier = Window.partitionBy("sender_domain").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("sender_domain", "hour").agg(F.sum("phish").alias("p"), F.sum("legit").alias("l")).select(
        "sender_domain", "hour", F.sum("p").over(earlier).alias("phish_before"), F.sum("l").over(earlier).alias("legit_before"))
    so_far = Window.partitionBy("sender_domain", "hour").orderBy("at", "arrives").rowsBetween(Window.unboundedPreceding, 0)
    within = events.select("sender_domain", "hour", "message_id", "arrives", F.col("at").alias("received_at"),
                           F.sum("phish").over(so_far).alias("phish"), F.sum("legit").over(so_far).alias("legit"))
    known = within.where("arrives").join(before, ["sender_domain", "hour"], "left").join(own, "message_id", "left")

    def total(label: str) -> Column:
        return (F.col(label) + F.coalesce(f"{label}_before", F.lit(0)) - F.coalesce(f"own_{label}", F.lit(0))).alias(f"{label}_count")
    return known.select("message_id", "sender_domain", "received_at", total("phish"), total("legit"))


def sender_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, how many others of its sender domain were known as phish and as legitimate when it arrived."""
    m = checkpointed(ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "sender_domain", "received_at")).where(F.col("sender_domain").isNotNull()))
    return label_history(m, read_table(spark, data_dir, "analyst_labels"))


# DuckDB SQL stating the current label of each message.
CURRENT_LABELS_SQL = r"""
SELECT message_id, label, analyst, labeled_at, labels FROM (
  SELECT message_id, lower(trim(label, E' \t\n\r\x0b\f')) AS label, analyst, labeled_at,
         count(*) OVER (PARTITION BY message_id) AS labels,
         row_number() OVER (PARTITION BY message_id
                            ORDER BY labeled_at DESC, (lower(trim(label, E' \t\n\r\x0b\f')) = 'phish') DESC, analyst) AS rn
  FROM analyst_labels)
WHERE rn = 1
"""
