"""Clusters equal those of a plain search over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from starsync.llm.clustering import NearestCentroid, cluster_vectors


@pytest.mark.parametrize(("vectors", "centroids", "components", "spread"), [(500, 1, 4, 5), (800, 8, 64, 500), (800, 150, 8, 20), (300, 50, 3, 2), (300, 40, 16, 10**6)])
def test_nearest_centroid_equals_brute_force(vectors, centroids, components, spread):
    rng = np.random.default_rng(components)
    rows = rng.integers(-spread, spread, (vectors, components))
    some = rows[rng.integers(0, vectors, centroids)]
    distances = ((rows[:, None] - some[None]) ** 2).sum(axis=2)
    cluster, distance = NearestCentroid(some).search(rows)
    assert cluster.tolist() == distances.argmin(axis=1).tolist()
    assert distance.tolist() == distances.min(axis=1).tolist()


def _plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 5 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r))[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[k], strict=True)] if k in members else c for k, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize(("clusters", "rounds"), [(4, 0), (4, 3), (9, 10)])
def test_clusters_equal_a_plain_run(spark, clusters, rounds):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(i % 3, 0.4, 5).tolist()) for i in range(300)] + [(900 + i, [0.25] * 5) for i in range(40)]
    rows += [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0, None, 1.0, 1.0, 1.0]), (1004, [float("nan")] * 5), (1005, [float("-inf")] * 5), (7, rows[7][1])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cluster int, distance int").repartition(3)
    assigned, centroids = cluster_vectors(table, clusters, rounds, components=5)
    expected, places = _plain_clusters(rows, clusters, rounds)
    assert sorted(tuple(r) for r in assigned.collect()) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == places


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, None)], "vec_id long, embedding array<float>")
    assigned, centroids = cluster_vectors(table, components=2)
    assert sorted(r["distance"] for r in assigned.collect()) == [0, 0] and centroids.count() == 2
    assigned, centroids = cluster_vectors(table.filter("vec_id = 3"), components=2)
    assert assigned.count() == 0 and centroids.count() == 0


def test_components_too_large_for_exact_distances(spark):
    table = spark.createDataFrame([(1, [1e30, 2.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="smaller scale"):
        cluster_vectors(table, components=2)[0].collect()
