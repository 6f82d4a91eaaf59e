"""Clusters with heap-ordered bounds against plain k-means."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cinelake.llm import clustering
from cinelake.sources.tables import read_table
from tests.support import data_dir


def plain_clusters(rows, size, count, rounds):
    """Every vector measured against every centroid in every round."""
    kept = [(key, np.floor(np.array(v, float) * 1024).astype(int)) for key, v in rows if v is not None and len(v) == size and None not in v and np.isfinite(np.array(v, float)).all()]
    points = np.array([v for _, v in kept])
    order = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest(), tuple(points[i])))
    centroids = points[order[:count]]
    for turn in range(rounds + 1):
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([points[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any() else old for c, old in enumerate(centroids)])
    distance = squares[np.arange(len(points)), nearest]
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    return sorted((key, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest(centroids[c])) for (key, _), c, d in zip(kept, nearest, distance))


def test_embeddings_match_plain_clusters(spark):
    for scale in ("sf0.01", "odd"):
        rows = read_table(spark, data_dir(scale), "embeddings").select("vec_id", "embedding").collect()
        found = clustering.embedding_clusters(spark, data_dir(scale)).collect()
        assert sorted(map(tuple, found)) == plain_clusters(rows, 64, 8, 10)


def test_odd_vectors_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(300)]
    rows += rows[:40] + [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [float("inf"), 0.0, 0.0]), (905, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(3)
    found = clustering.clusters(vectors, size=3, count=5, rounds=6).collect()
    assert sorted(map(tuple, found)) == plain_clusters(rows, 3, 5, 6)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [9.0, -9.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.distance) for r in clustering.clusters(vectors, size=2).orderBy("vec_id").collect()] == [(1, 0), (2, 0)]
    assert clustering.clusters(vectors.limit(0), size=2).count() == 0


def test_only_expired_vectors_are_measured():
    rng = np.random.default_rng(4)
    centroids = np.array([[0, 0], [100_000, 0]])
    steps = np.concatenate([centroids[i % 2] + rng.integers(-50, 50, (1, 2)) for i in range(200)])
    heaps, cluster = [[(-np.inf, i) for i in range(200)], []], np.zeros(200, np.int32)
    assert clustering.renew(steps, cluster, heaps, centroids, np.zeros(2)) == 200
    assert clustering.renew(steps, cluster, heaps, centroids + 3, clustering._drifts(centroids, centroids + 3)) == 0
    assert cluster.tolist() == [0, 1] * 100
