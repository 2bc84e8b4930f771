"""Batch jobs: score a corpus, write its tables, summarise and export the results.

Jobs that produce tables write them below a folder given by the caller (or a
fresh folder under the session's ``spark.checkpoint.dir``) and return the
written table, so the result survives the loss of executors that computed it.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.config import DetectionConfig
from mailrisk.operators import ingest
from mailrisk.operators.upsert import merge_batch, read_keyed_table
from mailrisk.plans.analysis import analyses, corpus_analyses, corpus_inputs, summary_view
from mailrisk.session import new_output_dir
from mailrisk.sources.tables import read_table

log = logging.getLogger(__name__)


def write_analysis_tables(raw: DataFrame, cfg: DetectionConfig, out_dir: str) -> tuple[str, str]:
    """Scores readable messages into ``<out>/analyses`` and quarantines the rest in ``<out>/rejects``."""
    analyses_path, rejects_path = f"{out_dir}/analyses", f"{out_dir}/rejects"
    analyses(raw, cfg).write.parquet(analyses_path)
    ingest.rejects(raw).write.parquet(rejects_path)
    return analyses_path, rejects_path


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every readable message once; writes the analyses and rejects tables."""
    raw, cfg = corpus_inputs(spark, data_dir)
    analyses_path, _ = write_analysis_tables(raw, cfg, new_output_dir(spark, "analyze_corpus"))
    return summary_view(spark.read.parquet(analyses_path))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable messages, kept out of scoring; written as the rejects table."""
    path = f"{new_output_dir(spark, 'split_rejects')}/rejects"
    ingest.rejects(read_table(spark, data_dir, "raw_mail")).write.parquet(path)
    return spark.read.parquet(path).select("message_id", "file_path", "error")


def dedupe_raw_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw mail with replayed deliveries collapsed; written as a new raw table."""
    path = f"{new_output_dir(spark, 'dedupe_raw_mail')}/raw_mail"
    ingest.distinct_messages(read_table(spark, data_dir, "raw_mail")).write.parquet(path)
    return spark.read.parquet(path)


def verdict_strings(verdicts: str = "detection_results"):
    """Each verdict as 'NAME|true|reason' or 'NAME|false|reason'."""
    return F.transform(verdicts, lambda v: F.concat_ws(
        "|", v["name"], F.when(v["triggered"], F.lit("true")).otherwise(F.lit("false")), v["reason"]))


def analyze_message(spark: SparkSession, data_dir: str, message_id: int) -> DataFrame:
    """Full analysis of one message; no row (and an error logged) when it is missing or unreadable."""
    raw = read_table(spark, data_dir, "raw_mail").where(F.col("message_id") == F.lit(message_id))
    _, cfg = corpus_inputs(spark, data_dir)
    result = analyses(raw, cfg).select(
        "message_id", "file_name",
        F.col("headers.From").alias("sender"), F.col("headers.To").alias("to"),
        F.col("headers.Subject").alias("subject"), F.col("headers.Date").alias("date"),
        "urls", "emails", "ips",
        F.transform("attachments", lambda a: a["filename"]).alias("attachment_names"),
        verdict_strings().alias("verdicts"), "score", "risk_level")
    if result.isEmpty():
        log.error("message %s is missing or unreadable", message_id)
    return result


def analyze_single_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full analysis of the readable message with the smallest id."""
    raw = read_table(spark, data_dir, "raw_mail")
    first = raw.where(F.col("content").isNotNull()).agg(F.min("message_id")).first()[0]
    if first is None:
        log.error("no readable message to analyse")
        first = -1
    return analyze_message(spark, data_dir, first)


def summary_rows(analyses_df: DataFrame) -> DataFrame:
    """One flat summary row per analysis."""
    return analyses_df.select(
        "message_id", F.col("file_name").alias("filename"),
        F.col("headers.From").alias("from"), F.col("headers.Subject").alias("subject"),
        "score", "risk_level",
        F.col("triggered_rules_count").alias("triggered_rules"),
        F.size("urls").alias("urls_count"), F.size("attachments").alias("attachments_count"))


def batch_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name, sender, subject, score, level and counts per scored message."""
    return summary_rows(corpus_analyses(spark, data_dir))


def statistics(analyses_df: DataFrame) -> DataFrame:
    """Number of scored messages and mean score rounded half up to one decimal; no row when empty."""
    agg = analyses_df.agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    mean = F.floor((F.col("s") * 20 + F.col("n")) / (F.col("n") * 2)) / 10
    return agg.where(F.col("n") > 0).select(F.col("n").alias("scored"), mean.cast("double").alias("mean_score"))


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean score of the scored messages."""
    return statistics(corpus_analyses(spark, data_dir))


def level_counts(spark: SparkSession, analyses_df: DataFrame) -> DataFrame:
    """Messages and share per risk level; all five levels, zero when absent."""
    levels = spark.createDataFrame([(n, i) for i, n in enumerate(config.LEVEL_NAMES)], "risk_level string, ord int")
    counts = analyses_df.groupBy("risk_level").agg(F.count(F.lit(1)).alias("messages"))
    joined = F.broadcast(levels).join(counts, "risk_level", "left").fillna(0, ["messages"])
    total = F.sum("messages").over(Window.partitionBy())
    return joined.select(
        "risk_level", F.col("messages").cast("long").alias("messages"),
        F.when(total > 0, F.col("messages") / total).otherwise(F.lit(0.0)).alias("share"), "ord",
    ).orderBy("ord").drop("ord")


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored messages per risk level."""
    return level_counts(spark, corpus_analyses(spark, data_dir))


def analysis_json(analyses_df: DataFrame) -> DataFrame:
    """(message_id, json): the full analysis, rule results keyed by rule name."""
    detection = F.map_from_entries(F.transform("detection_results", lambda v: F.struct(
        v["name"], F.struct(v["triggered"].alias("triggered"), v["reason"].alias("reason"),
                            v["weight"].alias("weight")))))
    doc = F.struct(
        "file_path", "file_name", "headers", "urls", "emails", "ips", "attachments",
        detection.alias("detection_results"), "score", "triggered_rules_count", "total_rules",
        "triggered_rules", "risk_level")
    return analyses_df.select("message_id", F.to_json(doc).alias("json"))


def export_json_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one JSON document per scored message (JSON Lines files) and returns them."""
    out = new_output_dir(spark, "export_json_reports")
    analysis_json(corpus_analyses(spark, data_dir)).write.parquet(f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    docs.select("json").write.text(f"{out}/json")
    return docs


def text_reports(analyses_df: DataFrame, generated_at=None) -> DataFrame:
    """(message_id, report): a readable report per message. ``generated_at`` defaults to now."""
    stamp = F.date_format(generated_at if generated_at is not None else F.current_timestamp(),
                          "yyyy-MM-dd'T'HH:mm:ss")
    fired = F.array_join(F.transform("triggered_rules", lambda r: F.format_string(
        "  - %s (weight %d): %s", r["name"], r["weight"], r["reason"])), "\n")
    rules_block = F.when(F.size("triggered_rules") > 0, fired).otherwise(F.lit("  Aucune regle declenchee"))
    report = F.concat_ws(
        "\n",
        F.lit("PHISHING RISK REPORT"),
        F.concat(F.lit("File:     "), F.col("file_name")),
        F.concat(F.lit("From:     "), F.col("headers.From")),
        F.concat(F.lit("To:       "), F.col("headers.To")),
        F.concat(F.lit("Subject:  "), F.col("headers.Subject")),
        F.concat(F.lit("Date:     "), F.col("headers.Date")),
        F.format_string("Score:    %d/100 (%s)", F.col("score"), F.col("risk_level")),
        F.format_string("Rules:    %d of %d fired", F.col("triggered_rules_count"), F.col("total_rules")),
        rules_block,
        F.format_string("Indicators: %d URLs, %d addresses, %d relay IPs, %d attachments",
                        F.size("urls"), F.size("emails"), F.size("ips"), F.size("attachments")),
        F.concat(F.lit("Generated: "), stamp),
    )
    return analyses_df.select("message_id", "score", "risk_level", report.alias("report"))


def render_text_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text report per scored message."""
    return text_reports(corpus_analyses(spark, data_dir))


UPSERT_COLUMNS = ("message_id", "score", "risk_level", "triggered_rules_count", "fired")


def upsert_analyses(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-01") -> DataFrame:
    """Loads the analyses of rows ingested before ``cutoff`` (a UTC date), then merges the later rows twice."""
    raw, cfg = corpus_inputs(spark, data_dir)
    table = f"{new_output_dir(spark, 'upsert_analyses')}/analyses"
    epoch = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp()
    boundary = F.timestamp_seconds(F.lit(int(epoch)))

    def batch(rows):
        return analyses(rows, cfg).select(
            "message_id", "score", "risk_level", "triggered_rules_count",
            F.transform("triggered_rules", lambda r: r["name"]).alias("fired"))

    merge_batch(batch(raw.where(F.col("ingested_at") < boundary)), table, 0)
    merge_batch(batch(raw.where(F.col("ingested_at") >= boundary)), table, 1)
    merge_batch(spark.read.parquet(f"{table}/batch=1"), table, 2)
    return read_keyed_table(spark, table).select(*UPSERT_COLUMNS)


def batch_summary_files(spark: SparkSession, root: str, lines: DataFrame, out_dir: str) -> DataFrame | None:
    """Scores every '.eml' file below ``root`` and writes the eight-column summary as CSV.

    Output is a CSV dataset (part files, each with a header line) below
    ``<out_dir>/summary_csv``; values with commas, quotes or line breaks are
    quoted. Nothing is written when there is no file to score. Returns the
    summary read back from the CSV, or None.
    """
    from mailrisk.sources import eml_files
    from mailrisk.sources.rule_lists import detection_config

    cfg = detection_config(spark, lines)
    raw = eml_files.as_raw_mail(eml_files.scan_eml(spark, root))
    if raw.select("file_path").isEmpty():
        return None
    summary = summary_rows(analyses(raw, cfg)).drop("message_id")
    path = f"{out_dir}/summary_csv"
    options = dict(header=True, escape='"', emptyValue="", encoding="UTF-8",
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    summary.write.options(**options).csv(path)
    return spark.read.schema(summary.schema).options(multiLine=True, **options).csv(path)


# DuckDB SQL stating the de-duplicated raw table.
DEDUPED_RAW_MAIL_SQL = """
SELECT DISTINCT message_id, file_path, file_name, mailbox, received_at, ingested_at, size_bytes, content
FROM raw_mail
"""


# DuckDB SQL stating the rejects: messages without content.
REJECTS_SQL = """
SELECT DISTINCT message_id, file_path, 'content is null: message file could not be read' AS error
FROM raw_mail
WHERE content IS NULL
"""
