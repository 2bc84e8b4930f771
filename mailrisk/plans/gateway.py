"""Jobs over verdicts reported by edge mail gateways.

Gateways send one row per (message, rule) they evaluated. Rows repeated in full
count once. Weights are looked up by exact rule name (unknown names weigh 5) and
the score is recomputed from them, ignoring the weight the gateway reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.operators import scoring
from mailrisk.sources.tables import read_table


def distinct_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway verdict rows with exact repeats removed."""
    return read_table(spark, data_dir, "gateway_verdicts").distinct()


def resolve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct gateway verdict with the weight used for scoring."""
    return scoring.resolve_weights(distinct_verdicts(spark, data_dir)).select(
        "message_id", "rule_no", "name", "triggered", F.col("weight_used").cast("int"))


def rescore_gateway_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, counts and level per message from its gateway verdicts."""
    s = scoring.score_verdict_rows(distinct_verdicts(spark, data_dir))
    return s.select("message_id", "total_rules", "triggered_rules_count", "fired_weight",
                    "total_weight", "score", "risk_level", "fired")


def gateway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gateway: scans, verdicts per scan, partial scans, unknown rule rows and mean score."""
    d = scoring.resolve_weights(distinct_verdicts(spark, data_dir))
    standard = F.col("name").isin(*config.RULE_NAMES)
    scans = d.groupBy("gateway", "message_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(standard, F.col("name"))).alias("standard_names"),
        F.sum((~standard).cast("int")).alias("unknown"),
    )
    scores = scoring.score_verdict_rows(d.drop("weight_used")).select("message_id", "score")
    return scans.join(scores, "message_id").groupBy("gateway").agg(
        F.count(F.lit(1)).alias("scans"),
        F.avg("rows").alias("mean_rules"),
        F.sum((F.col("standard_names") < len(config.RULE_NAMES)).cast("long")).alias("partial_scans"),
        F.sum("unknown").cast("long").alias("unknown_rows"),
        F.avg("score").alias("mean_score"),
    )


# DuckDB SQL stating the gateway rescoring (tables registered as views by name).
_CATALOG_VALUES = ", ".join(f"('{n}', {w})" for n, w in config.RULE_CATALOG)

RESOLVED_WEIGHTS_SQL = f"""
WITH catalog(name, w) AS (VALUES {_CATALOG_VALUES}),
d AS (SELECT DISTINCT * FROM gateway_verdicts)
SELECT d.message_id, d.rule_no, d.name, d.triggered, CAST(coalesce(c.w, 5) AS INTEGER) AS weight_used
FROM d LEFT JOIN catalog c ON c.name = d.name
"""

RESCORED_GATEWAY_SQL = f"""
WITH w AS ({RESOLVED_WEIGHTS_SQL}),
m AS (
  SELECT message_id, count(*) AS total_rules, sum(CASE WHEN triggered THEN 1 ELSE 0 END) AS fired_n,
         sum(CASE WHEN triggered THEN weight_used ELSE 0 END) AS fired_weight, sum(weight_used) AS total_weight,
         list(name ORDER BY rule_no, name) FILTER (WHERE triggered) AS fired
  FROM w GROUP BY message_id)
SELECT message_id, CAST(total_rules AS INTEGER) AS total_rules, CAST(fired_n AS INTEGER) AS triggered_rules_count,
       CAST(fired_weight AS INTEGER) AS fired_weight, CAST(total_weight AS INTEGER) AS total_weight,
       CAST(score AS INTEGER) AS score,
       CASE WHEN score >= 80 THEN 'CRITICAL' WHEN score >= 60 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM'
            WHEN score >= 20 THEN 'LOW' ELSE 'SAFE' END AS risk_level,
       coalesce(fired, []) AS fired
FROM (SELECT *, CASE WHEN total_weight > 0 THEN least((100 * fired_weight) // total_weight, 100) ELSE 0 END AS score FROM m)
"""

GATEWAY_COVERAGE_SQL = f"""
WITH catalog(name, w) AS (VALUES {_CATALOG_VALUES}),
d AS (SELECT DISTINCT * FROM gateway_verdicts),
scans AS (
  SELECT gateway, message_id, count(*) AS n_rows,
         count(DISTINCT CASE WHEN name IN (SELECT name FROM catalog) THEN name END) AS std,
         sum(CASE WHEN name IN (SELECT name FROM catalog) THEN 0 ELSE 1 END) AS unknown
  FROM d GROUP BY gateway, message_id),
scores AS (SELECT message_id, score FROM ({RESCORED_GATEWAY_SQL}))
SELECT gateway, count(*) AS scans, avg(n_rows) AS mean_rules,
       sum(CASE WHEN std < 15 THEN 1 ELSE 0 END) AS partial_scans, sum(unknown) AS unknown_rows,
       avg(score) AS mean_score
FROM scans JOIN scores USING (message_id) GROUP BY gateway
"""
