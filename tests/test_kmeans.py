import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from metricforge.operators import customers as cu
from metricforge.operators.kmeans import best_centres


def points_table(spark, points):
    rows = [(i, *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{c} double" for c in cu.Z_COLS))


def test_cost_is_that_of_the_best_separate_fit(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(m, 0.6, (60, 3)) for m in (0, 2, 4, 7, 9)])
    z = points_table(spark, points).repartition(3)
    centres = np.array(best_centres(z, cu.Z_COLS, "customer_id", 4, 42, 10, 1000))
    cost = ((points[:, None] - centres) ** 2).sum(-1).min(1).sum()
    vectors = VectorAssembler(inputCols=cu.Z_COLS, outputCol="features").transform(z).cache()
    separate = min(KMeans(k=4, seed=s, maxIter=200, tol=1e-9).fit(vectors).summary.trainingCost for s in range(5))
    assert cost <= 1.0001 * separate


def test_fewer_different_points_than_clusters(spark):
    z = points_table(spark, [(2, 0, 0), (1, 0, 0), (0, 5, 0)] * 7)
    found = cu.kmeans_segments(z).groupBy("z_revenue_12m").agg(F.collect_set("segment_cluster").alias("s")).collect()
    assert {r["z_revenue_12m"]: r["s"] for r in found} == {0.0: [0], 1.0: [1], 2.0: [2]}


def test_no_points(spark):
    assert cu.kmeans_segments(points_table(spark, [(0, 0, 0)]).limit(0)).count() == 0
