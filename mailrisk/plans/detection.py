"""Rule, verdict and score jobs over a data folder's raw mail.

Each single-rule job reports one rule's verdict per message; ``evaluate_rules``
reports all fifteen as a verdicts table; ``risk_score`` and ``triggered_rules``
report the scoring of those verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.operators import ingest, rules
from mailrisk.plans.analysis import corpus_analyses, corpus_inputs
from mailrisk.sources.tables import read_table


def _rule_report(spark: SparkSession, data_dir: str, builder, keywords: bool = False, **extra) -> DataFrame:
    if keywords:
        raw, cfg = corpus_inputs(spark, data_dir)
    else:
        raw, cfg = read_table(spark, data_dir, "raw_mail"), config.DEFAULT_CONFIG
    feats = rules.features(ingest.ingest(raw))
    v = builder(cfg)
    cols = [F.col("message_id"), v["triggered"].alias("triggered"), v["reason"].alias("reason")]
    cols += [c(cfg).alias(name) for name, c in extra.items()]
    return ingest.distinct_messages(feats.select(*cols))


def rule_keywords_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUSPICIOUS_KEYWORDS_SUBJECT per message."""
    return _rule_report(spark, data_dir, rules.rule_keywords_subject, keywords=True)


def rule_keywords_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUSPICIOUS_KEYWORDS_BODY per message, with the number of keyword hits."""
    report = _rule_report(spark, data_dir, rules.rule_keywords_body, keywords=True,
                          hit_count=lambda cfg: F.size(rules.body_keyword_hits(cfg)))
    return report.select("message_id", "triggered", "reason", F.col("hit_count").cast("int"))


def rule_password_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASSWORD_REQUEST per message."""
    return _rule_report(spark, data_dir, rules.rule_password_request)


def rule_sensitive_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """SENSITIVE_DATA_REQUEST per message."""
    return _rule_report(spark, data_dir, rules.rule_sensitive_data)


def rule_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARTIFICIAL_URGENCY per message, with the number of urgency patterns matched."""
    report = _rule_report(spark, data_dir, rules.rule_urgency, n=lambda cfg: rules.urgency_count())
    return report.select("message_id", F.col("n").cast("int"), "triggered", "reason")


def rule_domain_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOMAIN_MISMATCH per message."""
    return _rule_report(spark, data_dir, rules.rule_domain_mismatch)


def rule_domain_lookalike(spark: SparkSession, data_dir: str) -> DataFrame:
    """DOMAIN_LOOKALIKE per message, against the built-in brand domains."""
    return _rule_report(spark, data_dir, rules.rule_domain_lookalike)


def rule_no_authentication(spark: SparkSession, data_dir: str) -> DataFrame:
    """NO_AUTHENTICATION per message."""
    return _rule_report(spark, data_dir, rules.rule_no_authentication)


def rule_spf_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPF_FAIL per message."""
    return _rule_report(spark, data_dir, rules.rule_spf_fail)


def rule_suspicious_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUSPICIOUS_HTML per message."""
    return _rule_report(spark, data_dir, rules.rule_suspicious_html)


def rule_short_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHORT_URL per message."""
    return _rule_report(spark, data_dir, rules.rule_short_url)


def rule_executable_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """EXECUTABLE_ATTACHMENT per message."""
    return _rule_report(spark, data_dir, rules.rule_executable_attachment)


def rule_suspicious_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUSPICIOUS_SENDER per message."""
    return _rule_report(spark, data_dir, rules.rule_suspicious_sender)


def rule_ip_in_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP_IN_URL per message."""
    return _rule_report(spark, data_dir, rules.rule_ip_in_url)


def rule_encoding_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ENCODING_OBFUSCATION per message."""
    return _rule_report(spark, data_dir, rules.rule_encoding_obfuscation)


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdicts table: fifteen rows per readable message, in catalog order."""
    return rules.verdict_rows(corpus_analyses(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fired weight, total weight and 0-100 score per message."""
    return corpus_analyses(spark, data_dir).select("message_id", "fired_weight", "total_weight", "score")


def triggered_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fired rules per message as parallel name, weight and reason arrays, with counts."""
    a = corpus_analyses(spark, data_dir)
    return a.select(
        "message_id",
        F.transform("triggered_rules", lambda r: r["name"]).alias("names"),
        F.transform("triggered_rules", lambda r: r["weight"]).alias("weights"),
        F.transform("triggered_rules", lambda r: r["reason"]).alias("reasons"),
        "triggered_rules_count", "total_rules")
