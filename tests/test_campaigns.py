"""Near-duplicate bodies and indicator-linked campaigns, checked against brute force."""

import collections
import itertools
import random

from pyspark.sql import functions as F

from mailrisk.operators.components import connected_components
from mailrisk.operators.setsim import similar_pairs
from mailrisk.plans.campaigns import campaign_timeline, campaigns, near_duplicates
from mailrisk.operators import ingest
from tests.mail import message, multipart, raw_table

# Made-up vocabulary for generated test bodies.
VOCAB = ["invoice", "parcel", "account", "review", "meeting", "update", "payment", "notice",
         "delivery", "team", "report", "schedule", "office", "access", "document", "request"]


def jaccard(a, b):
    return len(a & b) / len(a | b)


def shingle_set(text, k=5):
    w = text.lower().split()
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else None


def test_similar_pairs_matches_brute_force_on_random_sets(spark):
    rng = random.Random(7)
    base = [rng.sample(range(200), rng.randint(5, 40)) for _ in range(12)]
    sets = {}
    for i in range(120):
        s = set(rng.choice(base))
        # Edit a few tokens so that similarities spread over the whole range.
        for _ in range(rng.randint(0, 6)):
            if s and rng.random() < 0.5:
                s.discard(rng.choice(sorted(s)))
            else:
                s.add(rng.randint(0, 400))
        if s:
            sets[i] = s
    sets[500] = set(sets[0])  # an identical copy
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id long, tokens array<long>")
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(df, 0.6).collect()}
    want = {(a, b): jaccard(sets[a], sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
            if jaccard(sets[a], sets[b]) >= 0.6}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)
    assert got[(0, 500)] == 1.0


def test_near_duplicate_bodies(spark):
    rng = random.Random(3)
    text = " ".join(rng.choice(VOCAB) for _ in range(60))
    words = text.split()
    near = " ".join(words[:-1] + ["different"])  # one word changed at the end
    far = " ".join(rng.choice(VOCAB) for _ in range(60))
    spaced = "\n\t" + text.upper().replace(" ", "   ")  # other case and white space
    headers = [("From", "a@corp.example"), ("Subject", "x")]
    bodies = [text, near, far, spaced, "too few words here", "", text]
    contents = [message(headers, b) for b in bodies] + [None, b"\x00\xff junk"]
    raw = raw_table(spark, contents)
    raw = raw.unionByName(raw.where(F.col("message_id") == 1))  # a replayed delivery
    m = ingest.distinct_messages(ingest.ingest(raw).select("message_id", "body"))
    got = {(r.message_a, r.message_b): r.similarity for r in near_duplicates(m).collect()}
    sets = {i + 1: shingle_set(b) for i, b in enumerate(bodies)}
    sets = {k: v for k, v in sets.items() if v}
    want = {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if jaccard(sets[a], sets[b]) >= 0.8}
    assert set(got) == want
    assert {(1, 4), (1, 7), (4, 7), (1, 2)} <= want
    for (a, b), s in got.items():
        assert abs(s - jaccard(sets[a], sets[b])) < 1e-9


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(set)
    for n, k in edges:
        by_key[k].add(n)
        find(n)
    for nodes in by_key.values():
        nodes = sorted(nodes)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_connected_components_on_a_long_chain_and_a_star(spark):
    edges = [(i, f"c{i}") for i in range(1, 40)] + [(i + 1, f"c{i}") for i in range(1, 40)]
    edges += [(1000 + i, "hub") for i in range(50)] + [(2000, "alone")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)
    assert got[40] == 1 and got[1049] == 1000 and got[2000] == 2000


def test_campaigns_link_shared_attachments_and_hosts(spark):
    pdf, exe = b"%PDF made-up bytes", b"MZ made-up bytes"
    h = [("From", "a@corp.example"), ("Subject", "s")]

    def with_file(data, name, url):
        return multipart(h, [("text/plain", f"see {url}", []),
                             ("application/octet-stream", data,
                              [f'Content-Disposition: attachment; filename="{name}"'])],
                         subtype="mixed")

    contents = [
        with_file(pdf, "a.pdf", "http://one.test/x"),         # 1: links to 2 by file
        with_file(pdf, "b.pdf", "http://two.test/x"),         # 2: links to 3 by host
        message(h, "go to http://two.test/y"),                # 3
        message(h, "go to http://Two.test/y"),                # 4: host case differs, no link
        with_file(exe, "c.exe", "http://three.test/"),        # 5: links to 6 by file
        with_file(exe, "d.exe", "http://four.test/"),         # 6
        message(h, "nothing shared http://five.test/"),       # 7
        None,
    ]
    raw = raw_table(spark, contents)
    m = ingest.distinct_messages(ingest.ingest(raw).select("message_id", "attachments", "authorities"))
    got = {r.message_id: (r.campaign_id, r.size) for r in campaigns(m).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_hub_authorities_do_not_link(spark):
    h = [("From", "a@corp.example"), ("Subject", "s")]
    contents = [message(h, "http://hub.test/ and more") for _ in range(4)]
    contents += [message(h, "http://pair.test/"), message(h, "http://pair.test/ http://hub.test/")]
    m = ingest.distinct_messages(ingest.ingest(raw_table(spark, contents)).select(
        "message_id", "attachments", "authorities"))
    got = {r.message_id: (r.campaign_id, r.size) for r in campaigns(m, hub_messages=3).collect()}
    assert got == {5: (5, 2), 6: (5, 2)}


def test_timeline_counts_messages_by_hour(spark, tmp_path):
    link = b"From: a@x.example\n\nhttp://shared.test/%d"
    rows = [(1, "m1", "01:10", link % 1), (2, "m2", "01:50", link % 2), (2, "m2", "01:50", link % 2),
            (3, "m1", "04:00", link % 3), (4, "m1", "04:00", b"From: a@x.example\n\nalone")]
    spark.createDataFrame(rows, "message_id long, mailbox string, t string, content binary").selectExpr(
        "message_id", "mailbox", "to_timestamp('2026-03-01 ' || t) received_at", "content").write.parquet(f"{tmp_path}/raw_mail.parquet")
    got = campaign_timeline(spark, str(tmp_path)).selectExpr(
        "campaign_id", "date_format(hour, 'HH:mm')", "messages", "date_format(first_arrival, 'HH:mm')",
        "date_format(last_arrival, 'HH:mm')", "size", "mailboxes").collect()
    assert sorted(map(tuple, got)) == [(1, "01:00", 2, "01:10", "04:00", 3, 2), (1, "04:00", 1, "01:10", "04:00", 3, 2)]
