"""Rule list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.operators import ingest
from mailrisk.plans.analysis import scored_messages
from mailrisk.sources.rule_lists import detection_config, load_rule_lists, read_list_files
from mailrisk.sources.tables import read_table


def load_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, ordered entries of every stored rule list."""
    return load_rule_lists(spark, read_table(spark, data_dir, "rule_lists"))


def keyword_file_impact(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Each message's score and level with the keywords of a list file, and with the default ones.

    The default keywords also stand in for a file that is missing, unreadable or without
    entries. Messages are decoded once for both scores.
    """
    messages = ingest.ingest(raw)
    first = scored_messages(messages, detection_config(spark, read_list_files(spark, {"keywords": path}))).select(
        *messages.columns, F.col("score").alias("file_score"), F.col("risk_level").alias("file_level"))
    return ingest.distinct_messages(scored_messages(first).select(
        "message_id", "file_score", "file_level", F.col("score").alias("default_score"), F.col("risk_level").alias("default_level")))


# DuckDB SQL stating the cleaned rule lists, with the default keywords for an empty keyword list.
_DEFAULTS = ", ".join(f"({i}, '{k}')" for i, k in enumerate(config.DEFAULT_KEYWORDS, start=1))

RULE_LIST_ENTRIES_SQL = f"""
WITH kept AS (
  SELECT list_name, line_no, lower(regexp_replace(line, '^[\\s]+|[\\s]+$', '', 'g')) AS value
  FROM (SELECT DISTINCT list_name, line_no, line FROM rule_lists)),
k AS (SELECT * FROM kept WHERE value <> '' AND NOT starts_with(value, '#'))
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY line_no) AS INTEGER) AS pos, value FROM k
UNION ALL
SELECT 'keywords', pos, value FROM (VALUES {_DEFAULTS}) d(pos, value)
WHERE NOT EXISTS (SELECT 1 FROM k WHERE list_name = 'keywords')
"""
