"""Clusters of vectors around centroids, with exact integer arithmetic and few distance computations.

Vectors are rounded down to a grid, so that every distance and every mean is an exact integer and the
result does not depend on how the rows are spread over tasks.

Each vector keeps, for every group of centroids, the distance to the nearest one of the group that is
not its own, and the round in which it was measured. All earlier centroids are kept. In a later round a
centroid is nearer than that by at most the length of its whole way since then, which is usually much
less than the sum of its steps. Only where this bound does not exceed the distance to the vector's own
centroid is the group measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from metricforge.llm.session import remove_written, ship_package, written

#: Centroids whose nearest distance is kept as one bound.
GROUP_CENTROIDS = 8
#: Largest absolute component on the grid; squared distances of up to 256 components then fit a 64-bit number.
LARGEST = 1 << 26
_FAR = np.iinfo(np.int64).max
_STATE = ("vec_id", "cells", "cluster", "distance", "bounds", "since")


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer vectors; by floating-point numbers where these hold them exactly."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] + (centroids * centroids).sum(1) - 2 * (x @ centroids.T)).astype(np.int64)


class Assigner:
    """Finds the nearest centroid of each vector by the bounds of earlier rounds."""

    def __init__(self, history: list[np.ndarray]):
        self.now, self.centroids = len(history) - 1, history[-1]
        k = len(self.centroids)
        self.groups = [np.arange(i, min(i + GROUP_CENTROIDS, k)) for i in range(0, k, GROUP_CENTROIDS)]
        ways = np.stack([np.sqrt(((self.centroids - old).astype(float) ** 2).sum(1)) for old in history])
        #: by round and group, the longest way of a centroid since that round, rounded up
        self.ways = np.stack([ways[:, g].max(1) for g in self.groups], axis=1) * (1 + 1e-9)
        self.measured = 0

    def assign(self, x: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, since: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cluster (the smaller number at equal distance), squared distance, and the new bounds and their rounds.

        `cluster` is -1 for vectors without a state.
        """
        squares = np.full((len(x), len(self.centroids)), _FAR)
        known = np.flatnonzero(cluster >= 0)
        squares[known, cluster[known]] = ((x[known] - self.centroids[cluster[known]]) ** 2).sum(1)
        own = np.where(cluster >= 0, np.sqrt(squares.min(1).astype(float)), np.inf) * (1 + 1e-9)
        low = bounds - self.ways[since, np.arange(len(self.groups))]
        scanned = ~(own[:, None] < low)
        for g, members in enumerate(self.groups):
            rows = np.flatnonzero(scanned[:, g])
            squares[rows[:, None], members] = squared_distances(x[rows], self.centroids[members])
            self.measured += len(rows) * len(members)
        cluster = squares.argmin(1)
        at = np.arange(len(x)), cluster
        distance = squares[at]
        squares[at] = _FAR
        # where a group was not measured, only the centroid that a vector has just left can be finite here
        nearest = np.stack([squares[:, g].min(1) for g in self.groups], axis=1)
        fresh = scanned | (nearest < _FAR)
        other = np.where(nearest < _FAR, np.sqrt(nearest.astype(float)) * (1 - 1e-9), np.inf)
        bounds = np.where(fresh, np.where(scanned, other, np.minimum(low, other)), bounds)
        return cluster, distance, bounds, np.where(fresh, self.now, since)


def _round(table: DataFrame, history: list[np.ndarray], dims: int) -> DataFrame:
    """The vectors with their new state, and in rows of their own (`slot`, `total`) the sums of each task over its clusters."""
    history = table.sparkSession.sparkContext.broadcast(history)  # rounds x centroids, whatever the number of vectors

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = Assigner(history.value)
        k, groups = len(assigner.centroids), len(assigner.groups)
        totals = np.zeros((k, dims + 2), np.int64)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * groups), pa.array(values.ravel()))
        for batch in batches:
            x = batch["cells"].flatten().to_numpy().astype(np.int64).reshape(-1, dims)
            if "cluster" in batch.schema.names:
                state = (batch["cluster"].to_numpy(), *(batch[c].flatten().to_numpy().reshape(-1, groups) for c in ("bounds", "since")))
            else:
                state = np.full(len(x), -1), np.zeros((len(x), groups)), np.zeros((len(x), groups), np.int32)
            cluster, distance, bounds, since = assigner.assign(x, *state)
            np.add.at(totals, cluster, np.column_stack([x, np.ones(len(x), np.int64), distance]))
            columns = [batch["vec_id"], batch["cells"], pa.array(cluster, pa.int32()), pa.array(distance), lists(bounds), lists(since.astype(np.int32))]
            none = [pa.nulls(len(x), pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(columns + none, names)
        used = np.flatnonzero(totals)
        if len(used):
            empty = [pa.nulls(len(used), t) for t in (pa.from_numpy_dtype(np.int64), pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(empty + [pa.array(used), pa.array(totals.ravel()[used])], names)

    names = [*_STATE, "slot", "total"]
    return table.mapInArrow(
        assign, "vec_id long, cells array<int>, cluster int, distance long, bounds array<double>, since array<int>, slot long, total long"
    )


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 64, k: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2:"
) -> tuple[DataFrame, DataFrame]:
    """The vectors (vec_id, cluster, distance) and the clusters (cluster, centroid, vectors, inertia); distances are squared.

    Used are vectors with exactly `dims` components, none of them NULL, NaN, infinite or larger than
    LARGEST / scale; others have no row. A component x becomes floor(scale * x). The first centroids are
    the `k` vectors with the smallest SHA-256 of `seed` and their id, or all if there are fewer. Each
    round assigns every vector to its nearest centroid and moves the centroids to the means of their
    vectors, rounded down; then the vectors are assigned once more. A cluster without vectors keeps its
    centroid. Repeated rows have a result each; a NULL id counts as an empty text.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    grid = F.transform(vectors[vector], lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = F.forall(vectors[vector], lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    cells = vectors.where((F.size(vectors[vector]) == dims) & usable).select(vectors[vec_id].cast("long").alias("vec_id"), grid.alias("cells"))
    rank = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = np.array([row["cells"] for row in cells.orderBy(rank, "cells").limit(k).collect()], np.int64).reshape(-1, dims)
    if not len(first):
        none = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return none, spark.createDataFrame([], "cluster int, centroid array<long>, vectors long, inertia long")
    history, table, path = [first], cells, None
    for last in [False] * rounds + [True]:
        done, new_path = written(_round(table, history, dims), "vector-clusters")
        if path:
            remove_written(spark, path)
        table, path = done.where("slot IS NULL").select(*_STATE), new_path
        # k * (dims + 2) sums at most
        sums = done.where("slot IS NOT NULL").groupBy("slot").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
        totals = np.zeros(len(first) * (dims + 2), object)
        for row in sums:
            totals[row["slot"]] = int(row["total"])
        totals = totals.reshape(len(first), dims + 2)
        if not last:
            count = totals[:, dims, None]
            history.append(np.where(count > 0, totals[:, :dims] // np.maximum(count, 1), history[-1]).astype(np.int64))
    clusters = [(i, c.tolist(), t[dims], t[dims + 1]) for i, (c, t) in enumerate(zip(history[-1], totals, strict=True))]
    return table.select("vec_id", "cluster", "distance"), spark.createDataFrame(clusters, "cluster int, centroid array<long>, vectors long, inertia long")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster of 40, its squared distance, the sums of these, and a digest of the centroid."""
    vectors, clusters = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = clusters.collect()  # one for each centroid
    digest = lambda row: hashlib.sha256(",".join(map(str, row["centroid"])).encode()).hexdigest()
    described = spark.createDataFrame(
        [(row["cluster"], row["inertia"], sum(r["inertia"] for r in rows), digest(row)) for row in rows],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return vectors.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
