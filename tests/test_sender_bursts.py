"""Bursts of sender domains, on mail made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

from mailrisk import schemas
from mailrisk.operators import pace
from mailrisk.streaming import jobs

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def expected_bursts(mail):
    """Counts every pair of messages; ``mail`` holds (domain, time) pairs."""
    found = []
    for domain in sorted({d for d, _ in mail if d}):
        times = sorted(t for d, t in mail if d == domain)
        current = None
        for t in times:
            recent = sum(t - DAY < x <= t for x in times)
            usual = sum(t - 8 * DAY < x <= t - DAY for x in times) / 7
            if recent >= 4 and recent > 3 * usual:
                if current and t - current[2] <= DAY:
                    current[2], current[3] = t, max(current[3], recent)
                else:
                    found.append(current := [domain, t, t, recent])
    return sorted(map(tuple, found))


def result(df):
    utc = lambda t: t.astimezone(timezone.utc)
    return sorted((r.sender_domain, utc(r.started_at), utc(r.ended_at), r.peak) for r in df.collect())


def test_bursts_equal_pairwise_counts(spark):
    rng = random.Random(3)
    mail = [(rng.choice(["a.example", "b.example"]), START + timedelta(hours=rng.randint(0, 900))) for _ in range(150)]
    mail += [("a.example", START + timedelta(days=50, hours=24 * (i // 4))) for i in range(12)]  # pauses of exactly a day
    mail += [("c.example", START)] * 5 + [("", START)] * 5 + [(None, START)] * 5
    rows = spark.createDataFrame(mail, "sender_domain string, received_at timestamp").repartition(3)
    found = result(pace.bursts(pace.sending_pace(rows)))
    assert found == expected_bursts(mail)
    assert ("c.example", START, START, 5) in found


def test_late_mail_corrects_earlier_alerts(spark, scratch):
    def run(*mail):
        rows = [(i, f"/in/{i}.eml", f"{i}.eml", "box", t, t, 1, f"From: x@{d}\n\nhello".encode()) for i, d, t in mail]
        spark.createDataFrame(rows, schemas.RAW_MAIL).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        jobs.run_available(jobs.start_sender_bursts(spark, *[f"{scratch}/{n}" for n in ("landing", "table", "checkpoint")]))
        return result(jobs.read_sender_bursts(spark, f"{scratch}/table"))

    now = START + 9 * DAY
    surge = [(i, "a.example", now) for i in range(4)]
    assert run(*surge[:3], surge[0]) == []
    assert run(surge[3], surge[0]) == [("a.example", now, now, 4)]
    # The domain turns out to have written as much all week.
    assert run(*[(10 + i, "a.example", now - (1 + i % 7) * DAY) for i in range(14)]) == []
