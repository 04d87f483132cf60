"""Centroid clustering against plain k-means in Python's own whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from tripcast.llm.centroids import cluster_vectors
from tripcast.llm.drift_heaps import distances


def plain_clusters(rows, k, rounds, scale=1024, seed=3):
    """The same clustering with every vector compared with every centroid in every round."""
    rows = [(i, [math.floor(x * scale) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        out = []
        for _, v in rows:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        own = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), (o, _) in zip(rows, own) if o == c]
            if members:
                centroids[c] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, c, d, tuple(centroids[c])) for (i, _), (c, d) in zip(rows, assign()))


@pytest.mark.parametrize("copies", [1, 300])
def test_equals_plain_clustering(spark, copies):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(i % 5, 0.8, 4).tolist()) for i in range(400)] + [(1000 + i, [0.5] * 4) for i in range(copies)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = cluster_vectors(df, k=6, rounds=7, dimensions=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in got) == plain_clusters(rows, 6, 7)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None]), (3, None), (4, [1.0]), (5, [float("nan"), 1.0]), (None, [1.0, 2.0]), (1, [-0.0001, 2.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cluster_vectors(df, dimensions=2).collect()
    assert sorted((str(r.vec_id), r.distance) for r in got) == [("1", 0), ("1", 0), ("None", 0)]
    empty = cluster_vectors(df.limit(0), dimensions=2)
    assert empty.collect() == [] and empty.columns == cluster_vectors(df, dimensions=2).columns


def test_large_numbers_are_exact():
    v = np.array([[2**26 + 1, -(2**26)]])
    assert distances(v, np.array([[0, 3]])).tolist() == [[(2**26 + 1) ** 2 + (2**26 + 3) ** 2]]
