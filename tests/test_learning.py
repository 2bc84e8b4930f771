"""Models fitted on analyst labels, judged on held-out labelled messages."""

import pytest
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.plans.labels import current_analyst_labels
from mailrisk.plans.learning import (N_RULES, RULE_COLUMNS, fit_rule_weights, learned_weights,
                                     phish_probabilities, scored_corpus)


def auc(pairs):
    """Area under the ROC curve of (score, label) pairs, ties counted as one half."""
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    rows = scored_corpus(spark, sf001)
    labels = current_analyst_labels(spark, sf001)
    held = rows.join(labels.where(F.col("label").isin("phish", "legit")), "message_id") \
        .where(F.col("message_id") % 5 == 0).select("message_id", (F.col("label") == "phish").alias("y"))
    return rows, labels, held


def test_classifier_scores_every_message_and_beats_the_fixed_score(spark, corpus):
    rows, labels, held = corpus
    p = phish_probabilities(rows, labels)
    assert p.count() == rows.count() and p.select("message_id").distinct().count() == rows.count()
    assert p.where((F.col("p_phish") < 0) | (F.col("p_phish") > 1) | F.col("p_phish").isNull()).count() == 0
    h = held.join(p, "message_id").join(rows.select("message_id", "score"), "message_id").collect()
    assert auc([(r.p_phish, r.y) for r in h]) >= auc([(r.score, r.y) for r in h])


def test_learned_weights_rank_held_out_messages_as_well_as_the_fixed_ones(spark, corpus):
    rows, labels, held = corpus
    w = learned_weights(spark, rows, labels).orderBy("rule_no").collect()
    assert [r.rule_no for r in w] == list(range(1, N_RULES + 1))
    assert [r.name for r in w] == list(config.RULE_NAMES)
    assert all(r.weight >= 0 for r in w)
    rescored = sum(F.col(c) * F.lit(r.weight) for c, r in zip(RULE_COLUMNS, w))
    h = held.join(rows.select("message_id", rescored.alias("new"), "fired_weight"), "message_id").collect()
    assert auc([(r.new, r.y) for r in h]) >= auc([(r.fired_weight, r.y) for r in h]) - 0.01


def test_fixed_score_and_weights_stand_in_without_labels_of_both_kinds(spark):
    # Made-up messages.
    rows = spark.createDataFrame([(i, *[0.0] * N_RULES, 0.0, float(i)) for i in (1, 2, 50)],
                                 ", ".join(["message_id long"] + [f"{c} double" for c in RULE_COLUMNS] + ["fired_weight double", "score double"]))
    for given in ([], [(1, "legit"), (2, "legit")], [(1, "unsure")]):
        labels = spark.createDataFrame(given, "message_id long, label string")
        assert {tuple(r) for r in phish_probabilities(rows, labels).collect()} == {(1, 0.01), (2, 0.02), (50, 0.5)}
        assert [r.weight for r in learned_weights(spark, rows, labels).orderBy("rule_no").collect()] == [w for _, w in config.RULE_CATALOG]


def test_weights_follow_the_rules_that_separate_labels(spark):
    # Made-up training rows: rule 1 fires on every phish, rule 2 on a few of each, others never.
    rows = []
    for i in range(40):
        phish = i % 2 == 0
        flags = [0.0] * N_RULES
        flags[0] = 1.0 if phish else 0.0
        flags[1] = 1.0 if i % 5 == 0 else 0.0
        fired = sum(f * w for f, (_, w) in zip(flags, config.RULE_CATALOG))
        rows.append((i, *flags, fired, 1.0 if phish else 0.0))
    schema = ", ".join(["message_id long"] + [f"{c} double" for c in RULE_COLUMNS] + ["fired_weight double", "label double"])
    w = fit_rule_weights(spark.createDataFrame(rows, schema))
    assert len(w) == N_RULES and all(x >= 0 for x in w)
    assert abs(sum(w) - 120) < 1e-6
    assert w[0] == max(w)
