"""The scoring pipeline: raw messages to the ``analyses`` table.

``raw -> readable -> decode (one Python pass) -> fields and indicators -> 15 verdicts
-> score and level -> collapse replays``. Every step after the decode is a narrow
projection, so the whole pipeline is one stage until replays are collapsed on
the compact scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.config import DetectionConfig
from mailrisk.operators import ingest, rules, scoring
from mailrisk.sources.rule_lists import detection_config
from mailrisk.sources.tables import read_table

# Columns of the analyses table.
ANALYSIS_COLUMNS = (
    "message_id", "file_path", "file_name", "mailbox", "received_at", "ingested_at",
    "headers", "urls", "emails", "ips", "attachments", "authentication", "detection_results",
    "fired_weight", "total_weight", "score", "triggered_rules_count", "total_rules",
    "triggered_rules", "risk_level", "sender_domain", "authorities",
)


def scored_messages(messages: DataFrame, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """Messages with their verdicts, score and level (replays not yet collapsed)."""
    return scoring.score_columns(rules.evaluate(messages, cfg))


def analyses(raw: DataFrame, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """One analysis row per readable message id."""
    scored = scored_messages(ingest.ingest(raw), cfg)
    keep = [c for c in ANALYSIS_COLUMNS if c in scored.columns]
    return ingest.distinct_messages(scored.select(*keep))


def corpus_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DetectionConfig]:
    """The raw mail table and the scoring configuration read from a data folder."""
    raw = read_table(spark, data_dir, "raw_mail")
    cfg = detection_config(spark, read_table(spark, data_dir, "rule_lists"))
    return raw, cfg


def corpus_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyses of a data folder's raw mail, keywords taken from its rule lists."""
    raw, cfg = corpus_inputs(spark, data_dir)
    return analyses(raw, cfg)


def summary_view(analyses_df: DataFrame) -> DataFrame:
    """The per-message result columns: sender, subject, score, level, fired names and reasons."""
    return analyses_df.select(
        "message_id", "file_path", "file_name",
        F.col("headers.From").alias("sender"),
        F.col("headers.Subject").alias("subject"),
        "score", "risk_level", "triggered_rules_count", "total_rules",
        F.transform("triggered_rules", lambda r: r["name"]).alias("fired"),
        F.transform("triggered_rules", lambda r: r["reason"]).alias("reasons"),
    )
