"""Exact k-means against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crmlens.llm.clustering import cluster_vectors, whole_vectors


def _plain(vectors, k, rounds):
    """(cluster, squared distance) per vector; the first k vectors are the first centroids."""
    centroids = [list(v) for v in vectors[:k]]

    def assign():
        found = []
        for v in vectors:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        clusters = [c for c, _ in assign()]
        for c in range(len(centroids)):
            members = [v for v, own in zip(vectors, clusters) if own == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centroids


@pytest.mark.parametrize("spread, renew", [(3, 0.25), (60, 0.25), (60, 1.0)])
def test_clusters_match_plain_python(spark, monkeypatch, spread, renew):
    monkeypatch.setattr("crmlens.llm.clustering.RENEW_SHARE", renew)
    draw = random.Random(spread)
    vectors = [[draw.randrange(-spread, spread) + 40 * (i % 4) for _ in range(5)] for i in range(400)]
    vectors += vectors[:30]  # repeated rows and ties
    table = spark.createDataFrame(list(enumerate(vectors)), "id long, whole array<int>").withColumn("round", F.lit("clash"))
    found = cluster_vectors(table.repartition(4), F.col("id"), k=6, rounds=10)
    expected, centroids = _plain(vectors, 6, 10)
    assert found.assigned.columns == ["id", "cluster", "distance"]
    assert {r[0]: (r[1], r[2]) for r in found.assigned.collect()} == dict(enumerate(expected))
    assert found.centroids.tolist() == centroids


def test_odd_vectors(spark):
    good = [[0.5, -0.0001], [1e300, -1e300], [0.5, -0.0001]]
    odd = [None, [], [1.0], [1.0, None], [1.0, float("nan")], [float("inf"), 0.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(good + odd)], "id long, v array<double>")
    kept = whole_vectors(table, "v", length=2)
    assert {r["id"]: r["whole"] for r in kept.collect()} == {0: [512, -1], 1: [1 << 27, -(1 << 27)], 2: [512, -1]}
    found = cluster_vectors(kept.drop("v"), F.col("id"), k=8, rounds=3)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.assigned.collect()} == {0: (0, 0), 1: (1, 0), 2: (0, 0)}
    none = cluster_vectors(kept.drop("v").limit(0), F.col("id"), k=8, rounds=3)
    assert none.assigned.collect() == [] and none.assigned.columns == ["id", "cluster", "distance"]
