import hashlib
import math

import numpy as np
import pytest

from hazardlens.llm.centroid_clusters import cluster_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, dim):
    """Every distance to every centroid, in Python's whole numbers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[assign(v)[1]].append(v)
        centres = [[sum(xs) // len(g) for xs in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted((i, assign(v)[1], assign(v)[0]) for i, v in kept), centres


def check(spark, rows, k=8, rounds=10, dim=64):
    table = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(5)
    assigned, clusters = cluster_vectors(table, k, rounds, dim)
    expected, centres = plain_clusters(rows, k, rounds, dim)
    assert sorted(tuple(r) for r in assigned.collect()) == expected
    found = {r["cluster"]: (r["centroid"], r["cluster_inertia"]) for r in clusters.collect()}
    assert found == {c: (centres[c], sum(d for _, n, d in expected if n == c)) for c in {n for _, n, _ in expected}}


def test_matches_comparing_all_distances(spark):
    rng = np.random.default_rng(5)
    groups = rng.normal(size=(6, 64)) / 5
    rows = [(i, (groups[i % 6] + rng.normal(size=64) / 20).tolist()) for i in range(400)]
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [None] + [0.5] * 63), (904, [math.nan] * 64),
           (905, [math.inf] + [0.0] * 63), (906, [0.0] * 64), (907, [-0.0001] * 64), (7, rows[7][1])]
    check(spark, rows + odd + [(1000 + i, rows[3][1]) for i in range(150)])


def test_ties_and_few_vectors(spark):
    corners = [(i, [float(i % 2), float(i // 2 % 2)]) for i in range(16)] + [(20, [0.5, 0.5]), (21, [0.5, 0.0])]
    check(spark, corners, k=4, rounds=3, dim=2)
    check(spark, corners[:3], k=8, rounds=2, dim=2)
    for table in cluster_vectors(spark.createDataFrame([], SCHEMA)):
        assert table.count() == 0


@pytest.mark.parametrize("spread", [1, 1000, 1 << 26])
def test_bounds_never_hide_the_nearest(spread):
    rng = np.random.default_rng(spread)
    rows, centres = (rng.integers(-spread, spread, size=(n, 16)) for n in (3000, 20))
    centres[7] = centres[3]
    pivots = centres[:4]
    squared = ((rows[:, None] - centres) ** 2).sum(axis=2)
    to_pivots = np.sqrt(squared[:, :4].astype(float))
    cluster, distance = nearest(rows, to_pivots, centres, pivots)
    assert (cluster == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()
