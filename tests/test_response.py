"""The sweep for messages like confirmed phish, and weekly rule rates, on made-up mail."""

from datetime import date, datetime, timezone
from hashlib import sha256

import pytest

from mailrisk.plans import analytics, response


def at(month, day):
    return datetime(2026, month, day, 12, tzinfo=timezone.utc)


LINKED = b"From: a@x.example\n\nhttp://bad.test/%d"
# 2 March 2026 is a Monday.
MAIL = [
    (1, "m1", at(3, 2), LINKED % 1), (2, "m1", at(3, 3), LINKED % 2), (3, "m2", at(3, 9), LINKED % 3),
    (4, "m2", at(3, 9), b"From: b@x.example\n\nhttp://shared.test/ same"),
    (5, "m2", at(3, 9), b"From: b@x.example\n\nhttp://shared.test/ same"),
    (6, "m3", at(3, 10), b"From: c@x.example\n\nhttp://shared.test/ other"),
    (7, "m3", at(4, 20), b"From: d@x.example\n\nhello"), (3, "m2", at(3, 9), LINKED % 3),
    (8, "m3", at(4, 21), b""), (9, "m3", at(4, 21), b""), (10, "m3", at(4, 21), None),
]


@pytest.fixture(scope="module")
def mail_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("response")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    write(MAIL, "message_id long, mailbox string, received_at timestamp, content binary", "raw_mail")
    write([], "list_name string, line_no int, line string", "rule_lists")
    write([(i, label, "ann", at(5, 1)) for i, label in
           [(1, "phish"), (2, "phish"), (4, "phish"), (6, "legit"), (7, "unsure"), (8, "phish")]],
          "message_id long, label string, analyst string, labeled_at timestamp", "analyst_labels")
    return str(root)


def test_sweep_finds_messages_like_confirmed_phish(spark, mail_dir):
    rows = response.confirmed_phish_sweep(spark, mail_dir).orderBy("message_id").collect()
    assert [(r.message_id, r.mailbox, r.indicators, r.phish_messages) for r in rows] == [
        (3, "m2", ["authority bad.test"], 2),
        (5, "m2", ["content " + sha256(MAIL[3][3]).hexdigest()], 1)]


def test_weekly_rates_compare_with_four_calendar_weeks(spark, mail_dir):
    rows = analytics.rule_drift_weekly(spark, mail_dir).where("rule_no = 8").orderBy("week").collect()
    # Rule 8 fires on every message without authentication results.
    assert [(r.week, r.messages, r.fired, r.rate, r.previous_rate, r.change) for r in rows] == [
        (date(2026, 3, 2), 2, 2, 1.0, None, None), (date(2026, 3, 9), 4, 4, 1.0, 1.0, 0.0),
        (date(2026, 4, 20), 3, 3, 1.0, None, None)]


def test_first_day_of_sender_domains(spark, mail_dir):
    rows = analytics.new_sender_domains(spark, mail_dir).collect()
    assert [(r.sender_domain, r.first_message_id, r.first_day_messages) for r in rows] == [("x.example", 1, 1)]


def test_new_domains_extend_the_list(spark, tmp_path):
    mail = [(1, at(3, 2), ["http.test", "U@Bad.test:80?q", "bad.test#x", "10.0.0.1"]), (2, at(3, 1), ["bad.test", "sub.known.test"]),
            (3, at(3, 3), ["fine.test"]), (4, at(3, 4), ["fine.test", "notknown.test", "known.test"])]
    messages = spark.createDataFrame([(i, "mail.test (x)", t, a) for i, t, a in mail],
                                     "message_id long, sender_domain string, received_at timestamp, authorities array<string>")
    labels = spark.createDataFrame([(1, "phish"), (3, "legit"), (4, "phish")], "message_id long, label string")
    listed = spark.createDataFrame([("known.test",), ("http.test",)], "value string")
    new = response.proposed_domains(messages, labels, listed)
    assert sorted(tuple(r)[:3] for r in new.collect()) == [("bad.test", 1, 2), ("notknown.test", 1, 1)]
    assert new.where("domain = 'bad.test' AND first_seen = TIMESTAMP '2026-03-01 12:00:00'").count() == 1
    assert response.without_listed(new, listed.limit(0)).count() == 2

    lines = spark.createDataFrame([("s", 2, "known.test"), ("s", 1, "# ours"), ("other", 1, "x"), ("s", 1, "# ours")],
                                  "list_name string, line_no int, line string")
    response.write_extended_list(lines, "s", new, f"{tmp_path}/list")
    text = "".join(p.read_text() for p in sorted((tmp_path / "list").glob("part-*")))
    assert text.splitlines() == ["# ours", "known.test", "bad.test", "notknown.test"]
