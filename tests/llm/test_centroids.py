import math
import random
from hashlib import sha256

import numpy as np

from mailrisk.llm.centroids import VantageTree, cluster_vectors


def by_brute_force(rows, clusters, size, rounds):
    """The same clusters from plain loops over all centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        owned = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            mine = [v for (_, v), o in zip(kept, owned) if o == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    final = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = {k: sum(d for _, c, d in final if c == k) for k in range(len(centroids))}
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in final)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, 0.0, 0.5, rng.gauss(0, 1)]) for _ in range(3)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(150)] + rows[:7]  # a group of equal vectors, and repeated rows
    rows += [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [math.nan, 0.0, 0.0]), (905, [math.inf, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    rounded = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = cluster_vectors(vectors, clusters=16, size=3)
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rounded, 16, 3, 3)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema), size=2).count() == 0
    one = cluster_vectors(spark.createDataFrame([(5, [0.5, 1.0])], schema), size=2).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in one] == [(5, 0, 0, 0)]


def test_tree_finds_the_first_of_the_nearest_points():
    rng = np.random.default_rng(1)
    for spread in (2, 30, 1 << 27):
        points = rng.integers(-spread, spread, (60, 5))
        points[40:] = points[:20]
        vectors = np.concatenate([rng.integers(-spread, spread, (500, 5)), points])
        distances = ((vectors[:, None] - points) ** 2).sum(2)
        owner, distance = VantageTree(points).nearest(vectors)
        assert (owner == distances.argmin(1)).all() and (distance == distances.min(1)).all()
