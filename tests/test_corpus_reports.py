"""Reports over scored mail, recomputed in plain Python from the analysis of each message."""

import os
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mailrisk import config
from mailrisk.plans import analytics
from mailrisk.plans.analysis import corpus_analyses

FIELDS = ("message_id", "mailbox", "score", "risk_level", "sender_domain", "authorities", "ips", "attachments", "urls", "received_at")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def mail(spark, folder):
    fired = F.transform(F.filter("detection_results", lambda r: r["triggered"]), lambda r: r["rule_no"])
    rows = corpus_analyses(spark, folder).select(*FIELDS, fired.alias("fired")).collect()
    assert len(rows) > 10
    return rows


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def mean(values):
    return pytest.approx(sum(values) / len(values))


def high(rows):
    return sum(m.score >= config.HIGH_RISK_SCORE for m in rows)


def by_key(df, keys=1):
    """Rows by their first columns; each key occurs once."""
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys] if keys > 1 else r[0]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_rule_fire_rates(spark, folder, mail):
    fired = {r: sum(r in m.fired for m in mail) for r in range(1, 16)}
    assert by_key(analytics.rule_fire_rates(spark, folder)) == {
        r: (config.RULE_NAMES[r - 1], n, len(mail), pytest.approx(n / len(mail))) for r, n in fired.items()}


def test_rule_cooccurrence(spark, folder, mail):
    alone = lambda r: sum(r in m.fired for m in mail)
    pairs = grouped((pair, m) for m in mail for pair in combinations(sorted(m.fired), 2))
    assert by_key(analytics.rule_cooccurrence(spark, folder), 2) == {
        (a, b): (len(ms), pytest.approx(len(ms) * len(mail) / (alone(a) * alone(b)))) for (a, b), ms in pairs.items()}


def test_risk_by_sender_domain(spark, folder, mail):
    assert by_key(analytics.risk_by_sender_domain(spark, folder)) == {
        d: (len(ms), mean([m.score for m in ms]), max(m.score for m in ms), high(ms), len({m.mailbox for m in ms}))
        for d, ms in grouped((m.sender_domain, m) for m in mail).items()}


def test_daily_risk_trend(spark, folder, mail):
    days = grouped((m.received_at.date(), m) for m in mail)
    week = lambda day: sum(high(ms) for d, ms in days.items() if day - timedelta(days=6) <= d <= day)
    assert by_key(analytics.daily_risk_trend(spark, folder)) == {
        d: (len(ms), mean([m.score for m in ms]), high(ms), week(d)) for d, ms in days.items()}


def test_mailbox_risk_rollup(spark, folder, mail):
    keys = lambda m: ((m.mailbox, m.risk_level), (m.mailbox, None), (None, None))
    assert by_key(analytics.mailbox_risk_rollup(spark, folder), 2) == {
        k: (len(scores), mean(scores)) for k, scores in grouped((k, m.score) for m in mail for k in keys(m)).items()}


def test_top_risky_messages_per_mailbox(spark, folder, mail):
    expected = {}
    for mailbox, ms in grouped((m.mailbox, m) for m in mail).items():
        for rank, m in enumerate(sorted(ms, key=lambda m: (-m.score, m.message_id))[:2], 1):
            expected[mailbox, rank] = (m.message_id, m.score, m.risk_level)
    assert by_key(analytics.top_risky_messages_per_mailbox(spark, folder, k=2), 2) == expected


def seen(ms):
    return min(m.received_at for m in ms), max(m.received_at for m in ms)


def test_url_authority_prevalence(spark, folder, mail):
    expected = {}
    for name, ms in grouped((a, m) for m in mail for a in m.authorities).items():
        once = list({m.message_id: m for m in ms}.values())
        expected[name] = (len(once), len(ms), mean([m.score for m in once]), max(m.score for m in once), *seen(ms))
    assert by_key(analytics.url_authority_prevalence(spark, folder)) == expected


def test_relay_ip_prevalence(spark, folder, mail):
    assert by_key(analytics.relay_ip_prevalence(spark, folder)) == {
        ip: (len(ms), mean([m.score for m in ms]), max(m.score for m in ms), len({m.mailbox for m in ms}), *seen(ms))
        for ip, ms in grouped((ip, m) for m in mail for ip in set(m.ips)).items()}


def test_attachment_reports(spark, folder, mail):
    files = [(a, m) for m in mail for a in m.attachments]
    assert by_key(analytics.attachment_hash_prevalence(spark, folder)) == {
        digest: (len({m.message_id for _, m in found}), len(found), sorted({a.filename for a, _ in found}),
                 len({m.sender_domain for _, m in found} - {None}), any(a.is_dangerous for a, _ in found), *seen([m for _, m in found]))
        for digest, found in grouped((a.sha256, (a, m)) for a, m in files).items()}
    assert by_key(analytics.attachment_extension_breakdown(spark, folder)) == {
        kind: (len(found), len({m.message_id for _, m in found}), sum(a.size for a, _ in found), any(a.is_dangerous for a, _ in found))
        for kind, found in grouped((a.extension, (a, m)) for a, m in files).items()}


def test_url_indicators(spark, folder, mail):
    found = by_key(analytics.url_indicators(spark, folder).drop("authority"), 2)
    assert found == {(m.message_id, i): (url, m.score, m.risk_level) for m in mail for i, url in enumerate(m.urls, 1)}
