"""Clusters against plain k-means in Python's whole numbers."""

import hashlib
import math

import numpy as np

from tidemark.llm.clusters import cluster_vectors, lower_bounds, nearest

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, j) in zip(kept, found) if j == k]
            if mine:
                centroids[k] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assign()
    of = [sum(d for d, j in found if j == k) for k in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, of[k], sum(of), names[k]) for (i, _), (d, k) in zip(kept, found))


def test_equals_plain_clusters(spark):
    source = np.random.default_rng(5)
    tops = source.normal(size=(7, 64))
    values = tops[source.integers(0, 7, 600)] + source.normal(size=(600, 64)) * source.choice([0.01, 0.4], (600, 1))
    rows = [(k, [float(np.float32(x)) for x in v]) for k, v in enumerate(values)]
    rows += [(1000 + k, rows[3][1]) for k in range(200)] + [rows[5]] * 3
    odd = [(2000, None), (2001, []), (2002, [0.5] * 63), (2003, [None] + [0.5] * 63), (2004, [float("nan")] * 64),
           (2005, [float("inf")] * 64), (2006, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 0) for i, v in rows + odd], "vec_id long, embedding array<float>, x string, cluster int")
    found = cluster_vectors(table.repartition(5))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows + odd)


def test_few_and_no_vectors(spark):
    rows = [(k, [float(k // 2)] * 64) for k in range(6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == plain_clusters(rows)
    assert cluster_vectors(table.limit(0)).collect() == []
    named = spark.createDataFrame([("a", [1.0] * 64), (None, [2.0] * 64)], "vec_id string, embedding array<double>")
    assert {r["vec_id"]: r["distance"] for r in cluster_vectors(named).collect()} == {"a": 0, None: 0}


def test_bounds_stay_below_distances():
    source = np.random.default_rng(6)
    x, centroids, pivots = (source.integers(-80, 80, (n, 64)) for n in (500, 16, 8))
    x[:16], x[16:24] = centroids, pivots
    exact = ((x[:, None] - centroids[None]) ** 2).sum(2)
    to_pivots = np.sqrt(((x[:, None] - pivots[None]) ** 2).sum(2))
    low = lower_bounds(to_pivots, centroids, pivots)
    assert (low ** 2 <= exact * (1 + 1e-12)).all() and low.max() > 0
    found, distance = nearest(x, to_pivots, centroids, pivots)
    assert (found == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def test_stored_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    assert sorted(map(tuple, cluster_vectors(table).collect())) == plain_clusters([(r["vec_id"], r["embedding"]) for r in table.collect()])
