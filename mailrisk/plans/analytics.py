"""Corpus analytics over scored messages: rule statistics, rollups, prevalence and trends.

Every job starts from the analyses of a data folder (one row per readable
message, replays collapsed) and aggregates with Spark: explode an indicator list,
group by it, and let partial aggregation combine hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.functions import columns as C
from mailrisk.operators import ingest
from mailrisk.plans.analysis import corpus_analyses, corpus_inputs, scored_messages
from mailrisk.session import checkpointed
from mailrisk.sources.rule_lists import list_table
from mailrisk.sources.tables import read_table

HIGH = config.HIGH_RISK_SCORE


def _high(score="score"):
    return F.sum((F.col(score) >= HIGH).cast("long"))


def rule_catalog(spark: SparkSession) -> DataFrame:
    """(rule_no, name): the fifteen rules."""
    return spark.createDataFrame([(i, n) for i, n in enumerate(config.RULE_NAMES, start=1)],
                                 "rule_no int, name string")


def _fired_mask():
    """Bit (rule_no - 1) set for every fired rule of the message."""
    return F.aggregate(F.col("detection_results"), F.lit(0),
                       lambda acc, v: acc + F.when(v["triggered"], F.pow(F.lit(2), v["rule_no"] - 1).cast("int"))
                       .otherwise(F.lit(0)))


def rule_fire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages each rule fired on, out of all evaluated messages."""
    v = corpus_analyses(spark, data_dir).select(F.inline("detection_results"))
    agg = v.groupBy("rule_no").agg(F.sum(F.col("triggered").cast("long")).alias("fired"),
                                   F.count(F.lit(1)).alias("messages"))
    out = F.broadcast(rule_catalog(spark)).join(agg, "rule_no", "left").fillna(0, ["fired", "messages"])
    return out.select("rule_no", "name", "fired", "messages",
                      F.when(F.col("messages") > 0, F.col("fired") / F.col("messages"))
                      .otherwise(F.lit(0.0)).alias("rate"))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on which each pair of rules fired together, with lift.

    Messages are first counted per fired-rule bit mask (at most 2^15 distinct
    masks, combined on the map side); pairs are expanded only on that small
    table, never per message.
    """
    n_rules = len(config.RULE_NAMES)
    # At most 2^15 rows, so the corpus size N is attached by a window over the whole table.
    masks = corpus_analyses(spark, data_dir).groupBy(_fired_mask().alias("m")).agg(
        F.count(F.lit(1)).alias("cnt")).withColumn("n", F.sum("cnt").over(Window.partitionBy()))
    bits = F.filter(F.sequence(F.lit(1), F.lit(n_rules)),
                    lambda r: F.col("m").bitwiseAND(F.pow(F.lit(2), r - 1).cast("int")) != 0)
    fired = masks.select("m", "cnt", "n", F.explode(bits).alias("rule_a"))
    singles = fired.groupBy("rule_a").agg(F.sum("cnt").alias("fa"))
    pairs = fired.select("cnt", "n", "rule_a",
                         F.explode(F.filter(bits, lambda r: r > F.col("rule_a"))).alias("rule_b")) \
        .groupBy("rule_a", "rule_b").agg(F.sum("cnt").alias("messages"), F.max("n").alias("n"))
    fb = singles.select(F.col("rule_a").alias("rule_b"), F.col("fa").alias("fb"))
    # Both sides have at most fifteen rows.
    out = pairs.join(F.broadcast(singles), "rule_a").join(F.broadcast(fb), "rule_b")
    return out.select("rule_a", "rule_b", F.col("messages").cast("long"),
                      (F.col("messages") * F.col("n") / (F.col("fa") * F.col("fb"))).alias("lift"))


def rule_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fire rate of each rule and its change against the four calendar weeks before.

    Weeks start on Monday, UTC. A week with messages has a row for every rule. The
    earlier rate and the change are null when those four weeks hold no message.
    """
    day = C.utc_day(F.col("received_at"))
    masks = corpus_analyses(spark, data_dir).groupBy(
        F.date_sub(day, F.weekday(day)).alias("week"), _fired_mask().alias("m")).agg(F.count(F.lit(1)).alias("cnt"))
    rules = masks.select("week", "m", "cnt", F.explode(F.sequence(F.lit(1), F.lit(len(config.RULE_NAMES)))).alias("rule_no"))
    fired = F.col("m").bitwiseAND(F.pow(F.lit(2), F.col("rule_no") - 1).cast("int")) != 0
    weekly = rules.groupBy("week", "rule_no").agg(
        F.sum("cnt").alias("messages"), F.sum(F.when(fired, F.col("cnt")).otherwise(0)).alias("fired"))
    before = Window.partitionBy("rule_no").orderBy(F.unix_date("week")).rangeBetween(-28, -1)
    rate = F.col("fired") / F.col("messages")
    rates = weekly.select("week", "rule_no", "messages", "fired", rate.alias("rate"),
                          (F.sum("fired").over(before) / F.sum("messages").over(before)).alias("previous_rate"))
    return rates.join(F.broadcast(rule_catalog(spark)), "rule_no").select(
        "week", "rule_no", "name", "messages", "fired", "rate", "previous_rate",
        (F.col("rate") - F.col("previous_rate")).alias("change"))


def risk_by_sender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender domain (null for none): volume, score statistics, high-risk count, mailboxes."""
    return corpus_analyses(spark, data_dir).groupBy("sender_domain").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"), _high().alias("high_risk"),
        F.count_distinct("mailbox").alias("distinct_mailboxes"))


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: volume, mean score, high-risk count and its trailing 7-day total.

    The trailing window runs over the daily rows (one per day), never over messages.
    """
    daily = corpus_analyses(spark, data_dir).groupBy(C.utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score"), _high().alias("high_risk"))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("high_risk_7d", F.sum("high_risk").over(week).cast("long"))


def mailbox_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and mean score per (mailbox, level), per mailbox, and overall."""
    return corpus_analyses(spark, data_dir).rollup("mailbox", "risk_level").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score"))


def top_risky_messages_per_mailbox(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-scoring messages of each mailbox (ties by smaller message id).

    A rank filter over a window lets Spark keep only the top k per mailbox on the
    map side before the shuffle, so a busy mailbox sends k rows per task.
    """
    w = Window.partitionBy("mailbox").orderBy(F.col("score").desc(), F.col("message_id").asc())
    ranked = corpus_analyses(spark, data_dir).select(
        "mailbox", "message_id", "score", "risk_level", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "mailbox", F.col("rank").cast("int"), "message_id", "score", "risk_level")


def url_authority_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL authority: messages, occurrences, scores and first and last arrival."""
    a = corpus_analyses(spark, data_dir).select(
        "message_id", "score", "received_at", F.explode("authorities").alias("authority"))
    # Analyses are already partitioned by message id, so this first step does not shuffle.
    per_message = a.groupBy("message_id", "authority").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("score").alias("score"),
        F.first("received_at").alias("received_at"))
    return per_message.groupBy("authority").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("occurrences").alias("occurrences"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def attachment_hash_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attachment SHA-256: messages, occurrences, names, sender domains, danger and dates."""
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "sender_domain", "received_at", "attachments"))
    a = m.select("message_id", "sender_domain", "received_at", F.explode("attachments").alias("a"))
    return a.groupBy(F.col("a.sha256").alias("sha256")).agg(
        F.count_distinct("message_id").alias("messages"), F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("a.filename")).alias("filenames"),
        F.count_distinct("sender_domain").alias("sender_domains"),
        F.max(F.col("a.is_dangerous")).alias("any_dangerous"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def relay_ip_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per relay IP of Received headers: messages, scores, mailboxes and dates."""
    a = corpus_analyses(spark, data_dir).select(
        "message_id", "score", "mailbox", "received_at", F.explode("ips").alias("ip"))
    return a.groupBy("ip").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"), F.count_distinct("mailbox").alias("mailboxes"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def exact_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more distinct messages with identical bytes.

    Content is hashed where it is read; only the digest and length are shuffled.
    """
    raw = read_table(spark, data_dir, "raw_mail").where(F.col("content").isNotNull())
    keyed = ingest.distinct_messages(raw.select(
        "message_id", "mailbox", F.sha2("content", 256).alias("content_sha256"),
        F.octet_length("content").alias("length")))
    groups = keyed.groupBy("content_sha256", "length").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("message_id")).alias("message_ids"),
        F.count_distinct("mailbox").alias("mailboxes"))
    return groups.where(F.col("copies") >= 2).select("content_sha256", "copies", "message_ids", "mailboxes")


def lookalike_join(authorities: DataFrame, brands: DataFrame) -> DataFrame:
    """(authority, messages) rows matched to brands (``value``) at edit distance 1 or 2.

    Strings within two edits differ in length by at most two, so the join is an
    equi-join on length against the brands expanded over lengths -2..+2.
    """
    near = F.explode(F.sequence(F.length("value") - 2, F.length("value") + 2))
    lengths = brands.select(F.col("value").alias("brand"), near.alias("length"))
    joined = authorities.withColumn("length", F.length("authority")).join(lengths, "length")
    dist = F.levenshtein("authority", "brand", 2)
    return joined.where(dist.between(1, 2)).select("authority", "brand", dist.alias("distance"), "messages")


def lookalike_authority_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct URL authority against the configured brand list, at one or two edits."""
    brands = list_table(read_table(spark, data_dir, "rule_lists"), "brands")
    a = corpus_analyses(spark, data_dir).select("message_id", F.explode("authorities").alias("authority"))
    per_authority = a.groupBy("authority").agg(F.count_distinct("message_id").alias("messages"))
    return lookalike_join(per_authority, brands)


def normalised_subject(subject):
    """Lower-cased, white-space runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(subject), r"(?U)[\s\x1c-\x1f]+", " "))


def campaign_subject_groups(spark: SparkSession, data_dir: str, min_messages: int = 5) -> DataFrame:
    """Groups of at least five messages sharing a normalised subject and a sender domain."""
    a = corpus_analyses(spark, data_dir).withColumn("subject_norm", normalised_subject(F.col("headers.Subject")))
    g = a.groupBy("subject_norm", "sender_domain").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("mailbox").alias("mailboxes"),
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        F.avg("score").alias("mean_score"))
    return g.where(F.col("messages") >= min_messages)


def new_sender_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival, first message and first-day volume of each sender domain."""
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "sender_domain", "received_at")).where(F.col("sender_domain").isNotNull())
    arrivals = checkpointed(m.groupBy("sender_domain", "received_at").agg(
        F.min("message_id").alias("message_id"), F.count(F.lit(1)).alias("messages")))
    firsts = arrivals.groupBy("sender_domain").agg(
        F.min(F.struct("received_at", "message_id")).alias("f")).select(
        "sender_domain", F.col("f.received_at").alias("first_seen"), F.col("f.message_id").alias("first_message_id"))
    # The first 24 hours lie in two dates, so a busy domain joins those two dates only.
    date = C.utc_day(F.col("first_seen"))
    end = F.col("first_seen") + F.expr("INTERVAL 24 HOURS")
    counted = arrivals.withColumn("date", C.utc_day(F.col("received_at"))).join(
        firsts.withColumn("date", F.explode(F.array(date, F.date_add(date, 1)))), ["sender_domain", "date"]) \
        .where(F.col("received_at") < end)
    return counted.groupBy("sender_domain", "first_seen", "first_message_id").agg(
        F.sum("messages").alias("first_day_messages"))


def late_arrival_report(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Messages that reached the table more than ``hours`` after they arrived."""
    raw = read_table(spark, data_dir, "raw_mail")
    delay = (F.unix_micros("ingested_at") - F.unix_micros("received_at")) / 3.6e9
    late = raw.select("message_id", "mailbox", "received_at", "ingested_at", delay.alias("delay_hours")) \
        .where(F.col("delay_hours") > hours)
    return ingest.distinct_messages(late)


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured keyword: messages containing it in the subject and in the body window."""
    from mailrisk.operators import rules
    from mailrisk.sources.rule_lists import detection_config

    lines = read_table(spark, data_dir, "rule_lists")
    cfg = detection_config(spark, lines)
    keywords = list(dict.fromkeys(cfg.keywords))
    f = rules.features(ingest.ingest(read_table(spark, data_dir, "raw_mail")))
    hits = ingest.distinct_messages(f.select(
        "message_id",
        F.array_distinct(C.hits_of(F.col("lc_subject"), keywords)).alias("subject_hits"),
        F.array_distinct(C.hits_of(F.col("body_window"), keywords)).alias("body_hits")))
    in_any = F.explode(F.array_union("subject_hits", "body_hits")).alias("keyword")
    counts = hits.select("subject_hits", "body_hits", in_any).groupBy("keyword").agg(
        F.count_if(F.array_contains("subject_hits", F.col("keyword"))).alias("subject_messages"),
        F.count_if(F.array_contains("body_hits", F.col("keyword"))).alias("body_messages"))
    kw = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return kw.join(counts, "keyword", "left").fillna(0, ["subject_messages", "body_messages"])


def attachment_extension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachments, messages and bytes per file extension."""
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "attachments"))
    a = m.select("message_id", F.explode("attachments").alias("a"))
    return a.groupBy(F.col("a.extension").alias("extension")).agg(
        F.count(F.lit(1)).alias("attachments"), F.count_distinct("message_id").alias("messages"),
        F.sum("a.size").cast("long").alias("total_bytes"), F.max("a.is_dangerous").alias("is_dangerous"))


def spf_result_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per sender domain and SPF outcome as the SPF rule sees it."""
    from mailrisk.operators import rules

    f = rules.features(ingest.ingest(read_table(spark, data_dir, "raw_mail")))
    spf = F.when(~F.col("authentication.has_auth"), F.lit("missing")).otherwise(
        F.coalesce(rules.spf_outcome(), F.lit("other")))
    m = ingest.distinct_messages(f.select("message_id", "sender_domain", spf.alias("spf")))
    return m.groupBy("sender_domain", "spf").agg(F.count(F.lit(1)).alias("messages"))


def suspicious_domain_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages whose sender domain is on the configured suspicious-domain list."""
    listed = list_table(read_table(spark, data_dir, "rule_lists"), "suspicious_domains")
    a = corpus_analyses(spark, data_dir)
    return a.join(listed, F.lower("sender_domain") == F.col("value"), "left_semi").select(
        "message_id", "sender_domain", "score", "risk_level")


def _bare_domain(domain):
    """Lower-cased, up to the first space, bracket, comma or other end of an address."""
    return F.lower(F.regexp_extract(domain, r"^[^ \t\r\n>(,;]*", 0))


def reply_to_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that ask for replies at another domain than the sender's.

    ``group_messages`` counts such messages of the same mailbox and sender domain.
    """
    raw, cfg = corpus_inputs(spark, data_dir)
    reply_to = C.sender_domain(C.or_na(C.first_header(F.col("header_list"), "reply-to")))
    m = scored_messages(ingest.ingest(raw), cfg).withColumn("reply_to_domain", _bare_domain(reply_to))
    m = m.where((F.col("reply_to_domain") != "") & (_bare_domain(F.col("sender_domain")) != "")
                & (F.col("reply_to_domain") != _bare_domain(F.col("sender_domain"))))
    m = ingest.distinct_messages(m.select("message_id", "mailbox", "sender_domain", "reply_to_domain", "score", "risk_level"))
    groups = m.groupBy(F.col("mailbox").alias("box"), F.col("sender_domain").alias("sender")).agg(
        F.count(F.lit(1)).alias("group_messages"))
    same = F.col("mailbox").eqNullSafe(F.col("box")) & (F.col("sender_domain") == F.col("sender"))
    return m.join(groups, same).drop("box", "sender")


def url_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per URL of each scored message, with position, authority and score."""
    a = corpus_analyses(spark, data_dir).select(
        "message_id", "score", "risk_level", F.posexplode("urls").alias("i", "url"))
    return a.select(
        "message_id", (F.col("i") + 1).cast("int").alias("pos"), "url",
        F.when(F.contains("url", F.lit("//")), C.url_authority(F.col("url"))).alias("authority"),
        "score", "risk_level")


def approx_distinct_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sender domains per UTC day (HyperLogLog++, 1% error), exact volume."""
    m = ingest.distinct_messages(ingest.ingest(read_table(spark, data_dir, "raw_mail")).select(
        "message_id", "sender_domain", "received_at")).where(F.col("sender_domain").isNotNull())
    return m.groupBy(C.utc_day(F.col("received_at")).alias("day")).agg(
        F.approx_count_distinct("sender_domain", rsd=0.01).alias("senders"),
        F.count(F.lit(1)).alias("messages"))


def approx_score_quantiles_per_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per mailbox (mergeable sketches)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10000)
    g = corpus_analyses(spark, data_dir).groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return g.select("mailbox", "messages", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def heavy_hitter_url_authorities(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """URL authorities found in at least ``share`` of scored messages, with their message counts.

    Counts are exact (a grouped count); the per-message authority sets are
    checkpointed once so the corpus size and the counts come from one scoring pass.
    """
    sets = checkpointed(corpus_analyses(spark, data_dir).select(
        "message_id", F.array_distinct("authorities").alias("authorities")))
    n = sets.count()
    counts = sets.select(F.explode("authorities").alias("authority")).groupBy("authority") \
        .agg(F.count(F.lit(1)).alias("messages"))
    return counts.where(F.col("messages") >= F.lit(share * n))


# DuckDB SQL stating the late-arrival report.
LATE_ARRIVALS_SQL = """
SELECT DISTINCT message_id, mailbox, received_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(received_at)) / 3600000000.0 AS delay_hours
FROM raw_mail
WHERE (epoch_us(ingested_at) - epoch_us(received_at)) / 3600000000.0 > 6
"""


# DuckDB SQL stating the groups of messages with identical bytes.
EXACT_DUPLICATES_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS copies,
       list_sort(list(message_id)) AS message_ids, count(DISTINCT mailbox) AS mailboxes
FROM (SELECT DISTINCT message_id, mailbox, content FROM raw_mail WHERE content IS NOT NULL)
GROUP BY content
HAVING count(*) >= 2
"""
