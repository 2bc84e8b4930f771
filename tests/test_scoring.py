"""Scoring in table form (verdict rows) and array form, levels and edge cases."""

import pytest
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.functions import columns as C
from mailrisk.operators import scoring
from mailrisk.plans.analysis import analyses
from mailrisk.plans.batch import statistics
from tests.mail import message, raw_table

SCHEMA = "message_id long, rule_no int, name string, triggered boolean, reason string, weight int"


def score_rows(spark, rows, cfg=config.DEFAULT_CONFIG):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.message_id: r for r in scoring.score_verdict_rows(df, cfg).collect()}


def test_unknown_rules_weigh_five_and_reported_weights_are_ignored(spark):
    s = score_rows(spark, [
        (1, 1, "A", False, "", 99), (1, 2, "B", False, "", None),
        (2, 1, "A", True, "", 1), (2, 2, "B", True, "", 1),
        (3, 1, "A", True, "", 10), (3, 2, "B", False, "", 10),
        (4, 1, "PASSWORD_REQUEST", True, "", 1), (4, 2, "password_request", False, "", 10),
    ])
    assert (s[1].score, s[1].risk_level) == (0, "SAFE")
    assert (s[2].score, s[2].risk_level) == (100, "CRITICAL")
    assert (s[3].score, s[3].risk_level) == (50, "MEDIUM")
    assert (s[4].fired_weight, s[4].total_weight, s[4].score) == (10, 15, 66)
    assert list(s[4].fired) == ["PASSWORD_REQUEST"] and s[4].total_rules == 2


def test_score_is_an_exact_floor(spark):
    cfg = config.DetectionConfig(weights=(("A", 29), ("B", 21)))
    s = score_rows(spark, [(1, 1, "A", True, "", 0), (1, 2, "B", False, "", 0)], cfg)
    assert s[1].score == 58


@pytest.mark.parametrize("score,level", [(0, "SAFE"), (19, "SAFE"), (20, "LOW"), (40, "MEDIUM"),
                                         (60, "HIGH"), (79, "HIGH"), (80, "CRITICAL"), (100, "CRITICAL")])
def test_levels(spark, score, level):
    assert spark.range(1).select(C.risk_level(F.lit(score))).first()[0] == level


def test_no_verdicts_scores_zero(spark):
    df = spark.createDataFrame([(1, [])], "message_id long, detection_results array<struct<rule_no:int,"
                                          "name:string,triggered:boolean,reason:string,weight:int>>")
    assert scoring.score_columns(df).first().score == 0


def test_array_and_table_forms_agree(spark):
    # Made-up messages that fire different rule sets.
    mails = [message([("From", "no-reply@x.test"), ("Subject", "urgent prize")], "act now, urgent http://1.2.3.4/"),
             message([("From", "a@corp.example"), ("Authentication-Results", "spf=fail")], "hello"),
             b""]
    a = analyses(raw_table(spark, mails))
    from_array = {r.message_id: (r.score, r.risk_level, r.fired_weight) for r in a.collect()}
    rows = a.select("message_id", F.inline("detection_results"))
    from_table = {r.message_id: (r.score, r.risk_level, r.fired_weight)
                  for r in scoring.score_verdict_rows(rows).collect()}
    assert from_array == from_table
    assert all(0 <= s <= 95 for s, _, _ in from_array.values())


def test_mean_rounds_half_up_and_empty_has_no_row(spark):
    df = spark.createDataFrame([(1, 12), (2, 13), (3, 12), (4, 12)], "message_id long, score int")
    r = statistics(df).first()
    # 49 / 4 = 12.25 -> 12.3 (half up).
    assert (r.scored, r.mean_score) == (4, 12.3)
    assert statistics(df.limit(0)).count() == 0
