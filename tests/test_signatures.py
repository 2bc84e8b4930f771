"""Common trait combinations, on messages made up for the tests."""

import random
from itertools import combinations

from mailrisk.plans import signatures


def closed_sets(messages, labels, least):
    """Every set of traits, tried one by one."""
    found = []
    every = sorted(set().union(*messages.values()))
    for size in range(2, len(every) + 1):
        for traits in combinations(every, size):
            matching = [i for i, has in messages.items() if has.issuperset(traits)]
            if len(matching) >= least and set.intersection(*[messages[i] for i in matching]) == set(traits):
                phish, legit = (sum(labels.get(i) == x for i in matching) for x in ("phish", "legit"))
                found.append((list(traits), len(matching), phish, legit, phish / (phish + legit) if phish + legit else None))
    return sorted(found)


def result(spark, messages, labels, **limits):
    rows = spark.createDataFrame([(i, sorted(t, reverse=True)) for i, t in messages.items()], "message_id long, traits array<string>")
    known = spark.createDataFrame(list(labels.items()), "message_id long, label string")
    return sorted(tuple(r) for r in signatures.common_traits(rows.repartition(3), known, **limits).collect())


def test_combinations_equal_exhaustive_search(spark):
    rng = random.Random(8)
    messages = {i: {t for t in "abcdefg" if rng.random() < .5} for i in range(60)}
    for i in range(0, 60, 3):
        messages[i] |= {"x", "y", "z"}  # always together
    labels = {i: rng.choice(["phish", "legit", "unsure"]) for i in range(0, 60, 2)}
    assert result(spark, messages, labels) == closed_sets(messages, labels, 5)
    assert result(spark, messages, labels, percent=20) == closed_sets(messages, labels, 12)


def test_many_traits_of_one_mailing_are_one_combination(spark):
    links = {f"authority {i:02}" for i in range(40)}
    assert result(spark, {i: links for i in range(5)}, {}) == [(sorted(links), 5, 0, 0, None)]


def test_too_few_messages_have_no_combinations(spark):
    assert result(spark, {i: {"a", "b"} for i in range(4)}, {0: "phish"}) == []
