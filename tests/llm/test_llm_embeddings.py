"""Clustering of embeddings against plain Python.  All vectors are made up for the tests."""

import hashlib
import math
import random

from marketlens.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, parts long"


def brute(rows, k, rounds, size):
    """The same clustering by whole distances, as {position: (cluster, distance)}, and the centroids."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda x: (digest(x[0]), x[1]))[:k]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        near = [min((gap(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for j in range(len(centroids)):
                own = [v for (_, v), (_, n) in zip(kept, near) if n == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, j, d) for (i, _), (d, j) in zip(kept, near)], centroids


def vectors():
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(200)]
    rows += [(i, [0.5, -0.25, 1.0, 3.0]) for i in range(200, 260)]  # many equal ones
    rows += [(7, rows[7][1]), (None, [1.0, 1.0, 1.0, 1.0]), (300, None), (301, []), (302, [1.0]), (303, [1.0, None, 1.0, 1.0]),
             (304, [math.nan] * 4), (305, [math.inf, 0.0, 0.0, 0.0]), (306, [1e4, -1e4, 0.0, 0.0])]
    return rows


def as_floats(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA).repartition(3)


def test_clusters_match_whole_distances(spark):
    table = as_floats(spark, vectors())
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    for k, rounds in ((5, 3), (1, 1), (400, 2)):
        want, centroids = brute(rows, k, rounds, 4)
        got = cluster_vectors(table, k=k, rounds=rounds, size=4).collect()
        name = lambda x: tuple(-1 if y is None else y for y in x)
        assert sorted(name((r.vec_id, r.cluster, r.distance)) for r in got) == sorted(map(name, want))
        for r in got:
            assert r.inertia == sum(d for _, _, d in want)
            assert r.cluster_inertia == sum(d for _, j, d in want if j == r.cluster)
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_no_usable_vectors(spark):
    table = as_floats(spark, [(1, None), (2, [1.0])])
    assert cluster_vectors(table, size=4).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert cluster_vectors(table, size=4).count() == 0 == cluster_vectors(table.limit(0)).count()
