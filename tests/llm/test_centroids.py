"""Clusters against a plain search through all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from crashlens.llm.centroids import NeighbourLists, cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: dict[int, list[float]], count: int, rounds: int) -> dict[int, tuple]:
    points = {i: [math.floor(256 * x) for x in v] for i, v in rows.items()}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        centroids = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centroids)]
    found = {i: nearest(p) for i, p in points.items()}
    sums = {k: sum(d for d, j in found.values() if j == k) for k in range(len(centroids))}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, d, sums[k], sum(sums.values()), names[k]) for i, (d, k) in found.items()}


def test_clusters_are_those_of_a_plain_search(spark):
    random.seed(4)
    # Few different values, so that many distances are equal and centroids coincide.
    rows = {i: [random.randrange(-2, 3) / 256 for _ in range(3)] for i in range(400)}
    odd = [(900, None, ""), (901, [1.0], ""), (902, [1.0, None, 1.0], ""), (903, [1.0, float("nan"), 1.0], ""), (904, [1e30, 0.0, 0.0], "")]
    docs = spark.createDataFrame([(i, v, "x") for i, v in rows.items()] + odd, SCHEMA).repartition(6)
    for count in (1, 12, 500):
        got = cluster(docs, length=3, count=count, rounds=3).collect()
        assert {r.vec_id: tuple(r)[1:] for r in got} == plain_clusters(rows, count, 3)


def test_search_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(2)
    centroids, points = rng.integers(-9, 9, (60, 4)), rng.integers(-9, 9, (5000, 4))
    every = ((points[:, None] - centroids[None]) ** 2).sum(2)
    nearest, distance = NeighbourLists(centroids).nearest(points)
    assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_no_vectors_and_repeated_rows(spark):
    assert cluster(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(1, [0.5] * 64, "")] * 3, SCHEMA)
    assert [(r.vec_id, r.distance, r.inertia) for r in cluster(same).collect()] == [(1, 0, 0)] * 3
