"""Review queue, look-alike domains, reputations and rule recall. All mail data here is made up for the tests."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from mailrisk import config
from mailrisk.plans import labels, lists, lookalikes, reputation, review
from tests.mail import message, raw_table

DAY = datetime(2026, 3, 1)
LABELS = "message_id long, label string, analyst string, labeled_at timestamp"


def test_review_queue_orders_open_cases(spark):
    rows = [  # id, subject, sender domain, mailbox, hours, score
        (1, "Win  a Prize", "x.example", "a", 5, 40), (2, "win a prize", "x.example", "b", 3, 70), (3, "WIN a prize ", "x.example", "B", 4, 70),
        (4, "Hello", "x.example", "a", 1, 70), (5, "Hello", "y.example", "a", 1, 70), (6, "Seen", "x.example", "a", 0, 100),
        (7, "seen", "x.example", "b", 0, 10), (8, "low", "x.example", "a", 0, 19), (9, "no sender", None, "a", 0, 20), (10, "no sender", None, "a", 2, 20)]
    analyses = spark.createDataFrame(
        [(i, (s,), d, m, DAY + timedelta(hours=h), score) for i, s, d, m, h, score in rows],
        "message_id long, headers struct<Subject:string>, sender_domain string, mailbox string, received_at timestamp, score int").repartition(4)
    found = review.review_queue(analyses, spark.createDataFrame([(7, "unsure", "x", DAY)] * 2, LABELS)).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 2, 70, 3, 3, DAY + timedelta(hours=3)), (2, 4, 70, 1, 1, DAY + timedelta(hours=1)),
        (3, 5, 70, 1, 1, DAY + timedelta(hours=1)), (4, 9, 20, 2, 1, DAY)]


def test_positions_have_no_gaps(spark):
    rows = spark.range(5000).selectExpr("(id * 7919) % 5000 as x").repartition(7)
    found = review.numbered(rows, "position", rows.x.desc()).collect()
    assert sorted((r.position, r.x) for r in found) == [(i + 1, 4999 - i) for i in range(5000)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_domains_are_all_pairs_within_two_edits(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("ab.") for _ in range(rng.randint(1, 6))) for _ in range(60)}
    names |= {"bank.example", "bamk.example", "bnak.example", "banks-example", "ban.exampl", "other.example"}
    left = spark.createDataFrame([(n,) for n in names], "original string")
    found = lookalikes.similar_domains(left, left.withColumnRenamed("original", "lookalike")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b, distance(a, b)) for a, b in product(names, names) if 1 <= distance(a, b) <= 2)


def test_forms_of_domains_are_not_collected(spark):
    domains = spark.createDataFrame([("bank.example",)], "original string")
    plan = lookalikes.similar_domains(domains, domains.withColumnRenamed("original", "lookalike"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_later_domains_imitate(spark):
    rows = [(1, "bank.example", ["https"], 1, 10), (2, "bank.example", ["user@Bamk.Example:80", "bamk.example"], 2, 60),
            (3, "bamk.example", [], 3, 20), (4, "bank.example", ["bonk.example"], 1, 0), (5, None, None, 0, 99)]
    analyses = spark.createDataFrame([(i, d, a, DAY + timedelta(days=n), s) for i, d, a, n, s in rows],
                                     "message_id long, sender_domain string, authorities array<string>, received_at timestamp, score int")
    found = [tuple(r) for r in lookalikes.imitated_senders(analyses).collect()]
    assert found == [("bank.example", "bamk.example", 1, DAY + timedelta(days=1), DAY + timedelta(days=2), 2, 60)]


def test_reputations_solve_their_equations(spark):
    rng = random.Random(6)
    mail = [(i, rng.choice(["a.example", "b.example", "c.example", None, ""]), rng.choices(["x", "y", "z", "X", ""], k=rng.randint(0, 3)),
             [(rng.choice("de") * 64,)] if rng.random() < .3 else [], rng.randint(0, 100)) for i in range(60)]
    mail += [(100 + i, "a.example", ["x"], [], 50) for i in range(40)]
    known = {i: rng.choice(["phish", "legit", "unsure"]) for i in range(0, 60, 4)}
    names = {i: {f"sender {d}"} - {"sender None", "sender "} | {f"authority {h}" for h in hosts if h} | {f"attachment {a}" for a, in files}
             for i, d, hosts, files, _ in mail}
    scores, fixed = {m[0]: m[4] for m in mail}, {i: float(x == "phish") for i, x in known.items() if x != "unsure"}
    value = dict.fromkeys(set().union(*names.values()), 0.5)
    for _ in range(60):
        of = {i: fixed.get(i, scores[i] / 200 + sum(value[n] for n in names[i]) / len(names[i]) / 2) for i in names if names[i]}
        value = {n: sum(of[i] for i in of if n in names[i]) / sum(n in names[i] for i in of) for n in value}

    analyses = spark.createDataFrame(mail, "message_id long, sender_domain string, authorities array<string>, attachments array<struct<sha256:string>>, score int")
    current = spark.createDataFrame(list(known.items()), "message_id long, label string")
    found = {r.indicator: r for r in reputation.reputations(analyses.repartition(3), current).collect()}
    assert set(found) == set(value)
    for n, r in found.items():
        assert r.reputation == pytest.approx(value[n], abs=1e-6)
        assert r.messages == sum(n in x for x in names.values()) and r.labelled == sum(n in names[i] for i in fixed)


def test_rounds_of_reputations_are_not_collected(spark):
    links = spark.createDataFrame([(1, 2, 7), (1, 2, 8)], "node long, n long, id long")
    current = spark.createDataFrame([(7, 0.5, 2, 0.25), (8, 1.5, 3, 0.75)], "id long, own double, messages long, reputation double")
    after = reputation.evaluated(links, current)
    assert sorted(map(tuple, after.collect())) == [(7, 0.5, 2, 0.5, 0.25), (8, 1.5, 3, pytest.approx(2 / 3), 0.75)]
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_recall_counts_reasons_of_current_labels_only(spark):
    verdicts = {1: (True, True), 2: (False, True), 3: (True, False), 4: (True, True), 5: (True, True)}
    analyses = spark.createDataFrame(
        [(i, [(k + 1, config.RULE_NAMES[k], fired) for k, fired in enumerate(v)]) for i, v in verdicts.items()],
        "message_id long, detection_results array<struct<rule_no:int,name:string,triggered:boolean>>")
    later = DAY + timedelta(days=1)
    given = spark.createDataFrame([(1, " PHISH", "x", DAY), (2, "phish", "x", DAY), (3, "phish", "x", DAY), (3, "phish", "y", later),
                                   (4, "phish", "x", DAY), (4, "legit", "x", later), (5, "phish", "x", DAY)], LABELS)
    first, second = config.RULE_NAMES[:2]
    reasons = spark.createDataFrame([
        (1, "x", DAY, first.lower() + "\t"), (1, "x", DAY, first), (2, "x", DAY, f" {first.title()} "), (2, "x", DAY, second),
        (3, "x", DAY, first), (3, "y", later, "OTHER"), (4, "x", DAY, first), (9, "x", DAY, first)],
        "message_id long, analyst string, labeled_at timestamp, reason string")
    rows = {r.rule_no: tuple(r)[1:] for r in labels.recall_by_reason(spark, analyses, given, reasons).collect()}
    assert rows[1] == (first, 2, 2, 1, 0.5, 0.5) and rows[2] == (second, 1, 2, 1, 1.0, 0.5)
    assert sorted(rows) == list(range(1, 16)) and rows[15][1:] == (0, 0, 0, None, None)


def test_keyword_file_changes_only_its_own_score(spark, tmp_path):
    raw = raw_table(spark, [message([("From", "a@b.example"), ("Subject", s)], "hi") for s in ("An URGENT matter", "a blue whale", "plain")] + [None])
    (tmp_path / "new.txt").write_text("# colours\n\n BLUE whale \r\nred\n", encoding="utf-8")
    (tmp_path / "empty.txt").write_text("# nothing\n\n", encoding="utf-8")
    scores = lambda name: {r.message_id: (r.file_score, r.default_score, r.file_level == r.default_level)
                           for r in lists.keyword_file_impact(spark, raw, str(tmp_path / name)).collect()}
    # No authentication header weighs 6 of 120, a keyword in the subject 8 more.
    assert scores("new.txt") == {1: (5, 11, True), 2: (11, 5, True), 3: (5, 5, True)}
    assert scores("empty.txt") == scores("missing.txt") == {1: (11, 11, True), 2: (5, 5, True), 3: (5, 5, True)}
