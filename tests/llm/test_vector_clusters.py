"""Clustering of vectors against plain loops over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from trafficflow.llm import vector_clusters as vc


def brute_force(vectors: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple]:
    ints = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    first = sorted(ints, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [ints[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in ints.items()}

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            if own := [ints[i] for i, (_, c) in nearest.items() if c == k]:
                centroids[k] = [sum(col) // len(own) for col in zip(*own)]
    nearest, digest = assign(), [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of = [sum(d for d, c in nearest.values() if c == k) for k in range(len(centroids))]
    return {i: (c, d, of[c], sum(of), digest[c]) for i, (d, c) in nearest.items()}


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    near = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(30)]
    out = {i: [x + rng.gauss(0, 0.2) for x in rng.choice(near)] for i in range(300)}
    return out | {300 + i: near[0] for i in range(40)}  # one vector many times


def test_clusters_equal_plain_loops(spark, vectors, tmp_path):
    odd = [(900, None, 1), (901, [1.0] * 63, 1), (902, [1.0] * 63 + [None], 1), (903, [math.nan] * 64, 1),
           (904, [math.inf] + [0.0] * 63, 1), (905, [], 1)]
    rows = [(i, v, 0) for i, v in vectors.items()] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = {r[0]: tuple(r)[1:] for r in vc.clustered_vectors(spark, str(tmp_path)).collect()}
    assert got == brute_force(vectors, 40, 5)


def test_fewer_vectors_than_clusters_none_and_huge_components(spark):
    few = spark.createDataFrame([(i, [float(i)] * 64) for i in (1, 1, 2)] + [(3, [1e300] * 64)],
                                "vec_id long, embedding array<double>")
    rows, centroids = vc.cluster_vectors(vc.kept_vectors(few))
    assert sorted(r["vec_id"] for r in rows.collect()) == [1, 1, 2, 3] and len(centroids) == 4
    assert {r["distance"] for r in rows.collect()} == {0}
    rows, centroids = vc.cluster_vectors(vc.kept_vectors(few.where("vec_id > 9")))
    assert rows.collect() == [] and len(centroids) == 0


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 4], [0, 4], [9, 9]])
    number, distance = vc.nearest_centroids(np.array([[0, 0], [0, 4], [9, 8]]), centroids)
    assert number.tolist() == [0, 1, 3] and distance.tolist() == [16, 0, 1]
