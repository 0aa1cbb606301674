import hashlib
import math
import random

import numpy as np
import pytest

from metricforge.llm.vector_clusters import Assigner, cluster_vectors


def _expected(rows, dims, k, rounds, scale=256):
    """Every distance in every round, with Python's integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)]
    name = lambda i: "" if i is None else str(i)
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{name(r[0])}".encode()).hexdigest(), r[1]))[:k]]
    for last in [False] * rounds + [True]:
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if not last:
            for j in range(len(centroids)):
                own = [v for (_, v), (_, c) in zip(kept, near, strict=True) if c == j]
                if own:
                    centroids[j] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted((name(i), c, d) for (i, _), (d, c) in zip(kept, near, strict=True)), centroids


@pytest.mark.parametrize("k", [3, 11, 400])
def test_clusters_equal_those_of_all_distances(spark, k):
    rng = random.Random(k)
    centers = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centers)]) for i in range(150)]
    rows += [(i, [1.0, 0.0, 0.5, -0.25]) for i in range(200, 230)]  # ties
    rows += [(230, [60_000.0, -60_000.0, 1.5, 0.0]), (231, [60_000.0, -60_000.0, 1.5, 1.0])]
    # rows that are left out, a NULL id, and repeated rows
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0]), (304, [math.nan] * 4), (305, [math.inf] * 4), (306, [1e30] * 4)]
    rows += [(None, [0.1, 0.2, 0.3, 0.4]), (7, [0.1, 0.2, 0.3, 0.4]), (7, [0.1, 0.2, 0.3, 0.4])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cells", "2 AS cluster", "3 AS slot")
    vectors, clusters = cluster_vectors(table.repartition(5), dims=4, k=k)
    expected, centroids = _expected(rows, 4, k, 5)
    assert sorted(("" if r[0] is None else str(r[0]), r[1], r[2]) for r in vectors.collect()) == expected
    assert [r["centroid"] for r in clusters.orderBy("cluster").collect()] == centroids
    assert sum(r["vectors"] for r in clusters.collect()) == len(expected)


def test_an_empty_table_has_no_clusters(spark):
    vectors, clusters = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert (vectors.count(), clusters.count()) == (0, 0)


def test_bounds_spare_distances_and_changed_centroids_are_measured_again():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-1000, 1000, (32, 8))
    x = centroids[rng.integers(0, 32, 2000)] + rng.integers(-30, 30, (2000, 8))
    first = Assigner([centroids])
    state = first.assign(x, np.full(2000, -1), np.zeros((2000, 4)), np.zeros((2000, 4), np.int32))
    assert first.measured == 2000 * 32
    swapped = centroids[::-1].copy()
    for history, most in (([centroids, centroids + 3], 0.05), ([centroids, swapped, centroids], 0), ([centroids, swapped], 1)):
        again = Assigner(history)
        cluster, distance, *_ = again.assign(x, state[0], state[2], state[3])
        squares = ((x[:, None] - history[-1]) ** 2).sum(2)
        assert (cluster == squares.argmin(1)).all() and (distance == squares.min(1)).all()
        assert again.measured <= most * 2000 * 32
