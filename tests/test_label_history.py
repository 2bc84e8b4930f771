"""Labels known at arrival, compared with a plain count over made-up messages and labels."""

import random
from datetime import datetime, timedelta, timezone

from mailrisk.plans.labels import label_history

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(minutes):
    return None if minutes is None else T0 + timedelta(minutes=minutes)


def label_at(labels, message, time):
    seen = [(-t, label.strip().lower() != "phish", analyst, label.strip().lower())
            for m, label, analyst, t in labels if m == message and t is not None and t <= time]
    return min(seen)[3] if seen else None


def test_history_equals_a_plain_count(spark):
    rng = random.Random(5)
    mail = [(i, rng.choice(["a.test", "a.test", "b.test"]), rng.randrange(0, 300, 20)) for i in range(40)]
    mail.append((40, "a.test", None))
    labels = [(rng.randrange(45), rng.choice(["phish", " Phish", "legit", "unsure"]), rng.choice("xyz"),
               rng.randrange(0, 300, 20)) for _ in range(80)] + [(1, "phish", "x", None)]
    expected = []
    for i, domain, time in mail:
        known = [] if time is None else [label_at(labels, j, time) for j, d, _ in mail if d == domain and j != i]
        expected.append((i, domain, known.count("phish"), known.count("legit")))
    m = spark.createDataFrame([(i, d, at(t)) for i, d, t in mail], "message_id long, sender_domain string, received_at timestamp")
    given = spark.createDataFrame([(i, label, who, at(t)) for i, label, who, t in labels],
                                  "message_id long, label string, analyst string, labeled_at timestamp")
    got = label_history(m, given).select("message_id", "sender_domain", "phish_count", "legit_count").collect()
    assert sorted(map(tuple, got)) == expected
    assert label_history(m.limit(0), given).count() == 0
