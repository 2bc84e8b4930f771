from collections import Counter, defaultdict

from mailrisk.llm import sharding


def check(rows, n, shards):
    assert len(rows) == n
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == min(n, shards) and all(0 <= s < shards for s in slots)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min([len(x) for x in slots.values()] if n >= shards else [0]) <= 1


def test_shards_are_even_and_groups_stay_together(documents, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 50)
    texts = [f"copied {i % 60}" for i in range(300)] + [f"single {i}" for i in range(500)] + ["hot"] * 300 + [None, ""]
    rows = sharding.deal(sharding.text_nodes(documents(texts)), 8).collect()
    check(rows, len(texts), 8)
    together = defaultdict(set)
    for r in rows:
        together[r.link].add(r.shard)
    assert sum(len(s) > 1 for s in together.values()) <= 7
    assert Counter(r.size for r in rows)[1] == 2


def test_few_rows_repeated_rows_and_none(documents):
    docs = documents(["a", "b", "c"])
    check(sharding.deal(sharding.text_nodes(docs), 16).collect(), 3, 16)
    check(sharding.deal(sharding.text_nodes(docs.union(docs)), 2).collect(), 6, 2)
    assert sharding.deal(sharding.text_nodes(docs.where("false")), 16).count() == 0
