"""Jobs that act on phish which analysts have confirmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.operators import ingest
from mailrisk.plans.analysis import corpus_analyses
from mailrisk.plans.labels import current_analyst_labels
from mailrisk.session import checkpointed, new_output_dir
from mailrisk.sources.rule_lists import clean_lines
from mailrisk.sources.tables import read_table


def indicators(analyses: DataFrame, raw: DataFrame) -> DataFrame:
    """(message_id, indicator): attachment digests, URL authorities and the digest of the whole content."""
    named = F.array_union(
        F.transform("attachments", lambda a: F.concat(F.lit("attachment "), a["sha256"])),
        F.transform(F.filter("authorities", lambda h: h != ""), lambda h: F.concat(F.lit("authority "), h)))
    content = ingest.distinct_messages(raw.where(F.octet_length("content") > 0).select(
        "message_id", F.concat(F.lit("content "), F.sha2("content", 256)).alias("indicator")))
    return analyses.select("message_id", F.explode(named).alias("indicator")).unionByName(content)


def messages_like_phish(found: DataFrame, labels: DataFrame) -> DataFrame:
    """Unlabelled messages with an indicator of confirmed phish that no legitimate message has.

    ``found`` has distinct (message_id, indicator) rows, ``labels`` one row per message.
    Returns message_id, its ``indicators`` in order, and ``phish_messages``, the number
    of phish that share one or more. Messages with the same indicators are matched as
    one, so a mass mailing does not pair each copy with each confirmed one.
    """
    known = labels.where(F.col("label").isin("phish", "legit")).select("message_id", "label")
    marked = checkpointed(found.join(known, "message_id", "left"))
    bad = marked.groupBy("indicator").agg(
        F.count_if(F.col("label") == "phish").alias("phish"), F.count_if(F.col("label") == "legit").alias("legit"),
        F.count_if(F.col("label").isNull()).alias("open")).where("phish > 0 AND legit = 0 AND open > 0")
    sets = checkpointed(marked.join(bad.select("indicator"), "indicator").groupBy("message_id", "label").agg(
        F.sort_array(F.collect_set("indicator")).alias("indicators")))
    suspects = sets.where(F.col("label").isNull())
    phish = sets.where(F.col("label") == "phish").groupBy(F.col("indicators").alias("phish_indicators")).agg(
        F.count(F.lit(1)).alias("copies"))
    shared = suspects.select("indicators").distinct().withColumn("indicator", F.explode("indicators")).join(
        phish.withColumn("indicator", F.explode("phish_indicators")), "indicator")
    counts = shared.select("indicators", "phish_indicators", "copies").distinct().groupBy("indicators").agg(
        F.sum("copies").alias("phish_messages"))
    return suspects.join(counts, "indicators").select("message_id", "indicators", "phish_messages")


def confirmed_phish_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages to remove: they share an attachment, link target or whole content with confirmed phish."""
    scored = checkpointed(corpus_analyses(spark, data_dir).select(
        "message_id", "mailbox", "received_at", "score", "attachments", "authorities"))
    found = indicators(scored, read_table(spark, data_dir, "raw_mail"))
    matches = messages_like_phish(found, current_analyst_labels(spark, data_dir))
    return scored.join(matches, "message_id").select(
        "message_id", "mailbox", "received_at", "score", "indicators", "phish_messages")


def mail_domains() -> Column:
    """Distinct well-formed domains of a message: its sender's and those of its links."""
    link = lambda a: F.substring_index(F.substring_index(F.regexp_extract(F.lower(a), r"^[^?#]*", 0), "@", -1), ":", 1)
    found = F.concat(F.array("sender_domain"), F.transform("authorities", link))
    return F.array_distinct(F.filter(found, lambda d: F.regexp_like(d, F.lit(r"\A[a-z0-9.-]+\.[a-z]{2,}\z"))))


def without_listed(domains: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows whose ``domain`` neither equals a ``value`` of ``listed`` nor lies below one."""
    labels = F.size(F.split("value", r"\.", -1))
    longest = listed.agg(F.max(labels)).first()[0] or 1
    ends = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.call_function(
        "substring_index", F.col("domain"), F.lit("."), -n))
    covered = domains.select("domain", F.explode(F.array_distinct(ends)).alias("value")).join(listed, "value", "left_semi")
    return domains.join(covered, "domain", "left_anti")


def proposed_domains(messages: DataFrame, labels: DataFrame, listed: DataFrame) -> DataFrame:
    """Domains of confirmed phish that no legitimate message has and no list covers."""
    found = messages.join(labels.select("message_id", "label"), "message_id", "left").select(
        "label", "received_at", F.explode(mail_domains()).alias("domain"))
    counts = found.groupBy("domain").agg(
        F.count_if(F.col("label") == "phish").alias("phish_messages"), F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_seen"), F.count_if(F.col("label") == "legit").alias("legit"))
    return without_listed(checkpointed(counts.where("phish_messages > 0 AND legit = 0").drop("legit")), listed)


def write_extended_list(lines: DataFrame, name: str, new: DataFrame, path: str) -> None:
    """Writes the stored lines of list ``name``, then the domains of ``new``, as text; part files follow in order."""
    stored = lines.where(F.col("list_name") == name).dropDuplicates(["line_no"]).select("line_no", "line")
    added = new.select(F.lit(None).cast("int").alias("line_no"), F.col("domain").alias("line"))
    stored.unionByName(added).orderBy(F.col("line_no").asc_nulls_last(), "line").select("line").write.text(path)


def suspicious_domain_updates(spark: SparkSession, data_dir: str, list_path: str | None = None) -> DataFrame:
    """New entries for the suspicious-domain list; the extended list is written to ``list_path``.

    By default that is a new folder below the session's work folder.
    """
    lines = read_table(spark, data_dir, "rule_lists")
    listed = clean_lines(lines.where(F.col("list_name").isin("suspicious_domains", "legitimate_domains")))
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "sender_domain", "authorities", "received_at"))
    new = checkpointed(proposed_domains(m, current_analyst_labels(spark, data_dir), listed.select("value").distinct()))
    write_extended_list(lines, "suspicious_domains", new, list_path or new_output_dir(spark, "suspicious-domains"))
    return new
