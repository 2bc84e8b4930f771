"""Streaming jobs on made-up messages that arrive late, twice, and across restarts."""

from datetime import datetime, timedelta, timezone

from mailrisk import config, schemas
from mailrisk.operators.arrival_log import append_new, read_log
from mailrisk.operators.upsert import compact, merge_batch, read_keyed_table
from mailrisk.plans import gateway
from mailrisk.streaming import jobs

NOON = datetime(2026, 3, 20, 12, tzinfo=timezone.utc)
LINK = b"From: a@shop.example\nSubject: hi\n\nhello"


def land(spark, folder, *rows):
    """Rows are (message id, days before the newest message, content)."""
    table = [(i, f"/in/{i}.eml", f"{i}.eml", "box", NOON - timedelta(days=d), NOON - timedelta(days=d),
              None if c is None else len(c), c) for i, d, c in rows]
    spark.createDataFrame(table, schemas.RAW_MAIL).coalesce(1).write.mode("append").parquet(folder)


def run_with_restart(spark, scratch, start):
    """The second run holds a first delivery and replays from weeks ago."""
    places = [f"{scratch}/{name}" for name in ("landing", "table", "checkpoint")]
    land(spark, places[0], (1, 0, LINK), (2, 18, LINK), (3, 0, None))
    jobs.run_available(start(spark, *places))
    land(spark, places[0], (2, 18, LINK), (4, 18, LINK), (3, 0, None), (5, 18, None), (1, 0, LINK))
    jobs.run_available(start(spark, *places))
    return places[1]


def test_late_and_repeated_messages_are_scored_once(spark, scratch):
    table = run_with_restart(spark, scratch, jobs.start_score_arrivals)
    assert sorted(r.message_id for r in read_log(spark, table, jobs.SCORES).collect()) == [1, 2, 4]
    assert sorted(r.message_id for r in read_log(spark, f"{table}_rejects", jobs.REJECTS).collect()) == [3, 5]


def test_late_messages_raise_one_alert(spark, scratch):
    table = run_with_restart(spark, scratch, lambda *a: jobs.start_high_risk_alerts(*a, threshold=0))
    assert sorted(r.message_id for r in read_log(spark, table, jobs.SCORES).collect()) == [1, 2, 4]


def test_alerts_evaluate_each_rule_once(spark):
    scored = jobs._scored(spark.createDataFrame([], schemas.RAW_MAIL), config.DEFAULT_CONFIG)
    plan = jobs.high_risk_messages(scored)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EXECUTABLE_ATTACHMENT") == 1


def test_unreadable_messages_are_quarantined_once(spark, scratch):
    table = run_with_restart(spark, scratch, jobs.start_rejects_quarantine)
    assert sorted(r.message_id for r in read_log(spark, table, jobs.REJECTS).collect()) == [3, 5]


def test_late_messages_count_in_their_own_hour(spark, scratch):
    table = run_with_restart(spark, scratch, jobs.start_hourly_sender_counts)
    rows = spark.read.parquet(table).selectExpr("cast(hour as string) h", "sender_domain", "messages", "high_risk")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("2026-03-02 12:00:00", "shop.example", 2, 0), ("2026-03-20 12:00:00", "shop.example", 1, 0)]


def test_daily_summary_takes_late_messages(spark, scratch):
    table = run_with_restart(spark, scratch, jobs.start_mailbox_daily_upsert)
    rows = spark.read.parquet(table).selectExpr("mailbox", "cast(day as string) d", "messages")
    assert sorted(tuple(r) for r in rows.collect()) == [("box", "2026-03-02", 2), ("box", "2026-03-20", 1)]


def test_gateway_scores_equal_the_batch_result(spark, scratch):
    row = lambda i, rule, name, fired, days: (i, rule, name, fired, None, None, "gw", NOON - timedelta(days=days))
    first = [row(1, 1, "SPF_FAIL", True, 0), row(2, 1, "SPF_FAIL", False, 0)]
    second = [row(1, 2, "SHORT_URL", False, 0), row(1, 1, "SPF_FAIL", True, 0), row(3, 1, "UNKNOWN", True, 30)]
    table = lambda rows: spark.createDataFrame(rows, schemas.GATEWAY_VERDICTS)
    for rows in (first, second):
        table(rows).write.mode("append").parquet(f"{scratch}/landing")
        jobs.run_available(jobs.start_gateway_rescore(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c"))
    table(first + second).write.parquet(f"{scratch}/gateway_verdicts.parquet")
    streamed = read_keyed_table(spark, f"{scratch}/t")
    expected = gateway.rescore_gateway_verdicts(spark, scratch).select(*streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))
    assert streamed.count() == 3


def test_missed_phish_follows_labels_in_any_order(spark, scratch):
    def run(mail, labels):
        if mail:
            land(spark, f"{scratch}/mail", *mail)
        spark.createDataFrame([(i, label, "ann", NOON + timedelta(days=d), None) for i, label, d in labels],
                              schemas.ANALYST_LABELS).write.mode("append").parquet(f"{scratch}/labels")
        jobs.run_available(jobs.start_score_arrivals(spark, *[f"{scratch}/{n}" for n in ("mail", "scores", "scores-c")]))
        jobs.run_available(jobs.start_missed_phish(spark, *[f"{scratch}/{n}" for n in ("scores", "labels", "t", "c")]))
        return sorted(r.message_id for r in jobs.read_missed_phish(spark, f"{scratch}/t").collect())

    # Message 2 is labelled before it arrives, message 1 is overturned, an older label of 3 comes last.
    assert run([(1, 0, LINK), (3, 0, LINK)], [(1, "phish", 1), (2, " Phish", 1), (3, "phish", 5)]) == [1, 3]
    assert run([(2, 18, LINK), (1, 0, LINK)], [(1, "legit", 2), (3, "legit", 1)]) == [2, 3]
    assert run([], [(1, "phish", 1), (2, "legit", 3)]) == [3]


def test_a_repeated_batch_replaces_its_own_rows_only(spark, scratch):
    schema = "message_id long, received_at timestamp"
    rows = lambda *ids: spark.createDataFrame([(i, NOON) for i in ids], schema)
    append_new(spark, rows(1, 2), f"{scratch}/log", schema, 0)
    for _ in range(2):
        append_new(spark, rows(2, 3, None, None), f"{scratch}/log", schema, 1)
    append_new(spark, rows(None), f"{scratch}/log", schema, 2)
    stored = [r.message_id for r in read_log(spark, f"{scratch}/log", schema).collect()]
    assert sorted(stored, key=str) == [1, 2, 3, None]


def test_upsert_keeps_the_latest_row_and_compacts(spark, scratch):
    rows = lambda *pairs: spark.createDataFrame(pairs, "message_id long, score int")
    current = lambda table: sorted(map(tuple, read_keyed_table(spark, table).collect()), key=str)
    merge_batch(rows((1, 10), (2, 20), (None, 1)), f"{scratch}/t", 0)
    for _ in range(2):
        merge_batch(rows((2, 25), (3, 30), (None, None)), f"{scratch}/t", 1)
    assert current(f"{scratch}/t") == [(1, 10), (2, 25), (3, 30), (None, None)]
    compact(spark, f"{scratch}/t", f"{scratch}/new")
    merge_batch(rows((1, 11)), f"{scratch}/new", 2)
    assert current(f"{scratch}/new") == [(1, 11), (2, 25), (3, 30), (None, None)]
