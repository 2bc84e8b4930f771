"""Scores and risk levels, in array form (one row per message) and table form (verdict rows).

The score is ``floor(100 * fired weight / total weight)``, capped at 100 and 0 when
the total is not positive; the total covers only the verdicts supplied. Weights are
looked up by rule name, unknown names weighing 5, and a verdict's own reported
weight is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.config import DetectionConfig
from mailrisk.functions import columns as C


def score_columns(df: DataFrame, verdicts: str = "detection_results") -> DataFrame:
    """Adds fired_weight, total_weight, score, triggered_rules, counts and risk_level."""
    v = F.col(verdicts)
    fired = F.filter(v, lambda x: x["triggered"])
    return df.withColumns({
        "fired_weight": F.aggregate(fired, F.lit(0), lambda acc, x: acc + x["weight"]),
        "total_weight": F.aggregate(v, F.lit(0), lambda acc, x: acc + x["weight"]),
        "triggered_rules": F.transform(fired, lambda x: F.struct(
            x["name"].alias("name"), x["weight"].alias("weight"), x["reason"].alias("reason"))),
        "triggered_rules_count": F.size(fired),
        "total_rules": F.size(v),
    }).withColumn("score", C.bounded_score(F.col("fired_weight"), F.col("total_weight"))) \
      .withColumn("risk_level", C.risk_level(F.col("score")))


def weights_table(spark: SparkSession, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """The rule catalog as a (rule name, weight) dimension table."""
    return spark.createDataFrame(list(cfg.weights), "name string, catalog_weight int")


def resolve_weights(verdicts: DataFrame, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """Adds ``weight_used``: the catalog weight of the exact rule name, else the default.

    The catalog is a fixed handful of rows, folded into a lookup expression, so the
    verdict rows are neither shuffled nor joined.
    """
    lookup = F.create_map(*[x for name, w in cfg.weights for x in (F.lit(name), F.lit(w))])
    return verdicts.withColumn(
        "weight_used", F.coalesce(F.try_element_at(lookup, F.col("name")), F.lit(cfg.unknown_weight)))


def score_verdict_rows(verdicts: DataFrame, cfg: DetectionConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """Table form: per message, weights summed over its verdict rows, fired names in rule order.

    One aggregation per message id, with partial aggregation before the shuffle.
    """
    w = resolve_weights(verdicts, cfg)
    agg = w.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_rules"),
        F.sum(F.col("triggered").cast("int")).cast("int").alias("triggered_rules_count"),
        F.sum(F.when(F.col("triggered"), F.col("weight_used")).otherwise(0)).cast("int").alias("fired_weight"),
        F.sum("weight_used").cast("int").alias("total_weight"),
        F.array_sort(F.collect_list(F.when(F.col("triggered"), F.struct("rule_no", "name"))))
        .alias("_fired"),
    )
    return agg.select(
        "message_id", "total_rules", "triggered_rules_count", "fired_weight", "total_weight",
        C.bounded_score(F.col("fired_weight"), F.col("total_weight")).alias("score"),
        F.transform("_fired", lambda x: x["name"]).alias("fired"),
    ).withColumn("risk_level", C.risk_level(F.col("score")))
