"""k-means from several starts that share every pass over the points.

A pass adds up, for each start and cluster, the members, their sums and their squared distances; tasks return one
row per start and cluster, whatever the number of points. Starts are seeded by k-means++: each further centre is
drawn with a chance in proportion to the squared distance from the centres so far, for all starts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Centres that move less than this have settled.
SETTLED = 1e-12


def _next_seeds(points: DataFrame, cols: list[str], key: str, centres: np.ndarray, seed: int) -> np.ndarray:
    """One more centre for each start; where every point is a centre already, its first one again."""
    names = ["start", "draw", *cols]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in cols])
            rows = []
            for start, known in enumerate(centres):
                # a number in (0, 1] for each key, start and step, the same wherever the row is read
                mixed = batch[key].to_numpy().view(np.uint64) ^ np.uint64(seed + start * 1_000_003 + len(known) * 7_919)
                for shift in (30, 27, 31):
                    mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
                chance = ((mixed >> np.uint64(11)).astype(float) + 1) / 2**53
                weight = ((x[:, None] - known) ** 2).sum(-1).min(1) if len(known) else np.ones(len(x))
                open_ = np.flatnonzero(weight > 0)
                if len(open_):
                    draws = -np.log(chance[open_]) / weight[open_]
                    rows.append([start, draws.min(), *x[open_[draws.argmin()]]])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(rows, float).T], names)

    found = points.mapInArrow(draw, ", ".join(f"{n} double" for n in names))
    chosen = found.groupBy("start").agg(F.min(F.struct("draw", *cols)).alias("best")).collect()
    new = centres[:, 0].copy() if centres.shape[1] else np.zeros((len(centres), len(cols)))
    for row in chosen:
        new[int(row["start"])] = row["best"][1:]
    return np.concatenate([centres, new[:, None]], axis=1)


def _cluster_sums(points: DataFrame, cols: list[str], centres: np.ndarray) -> np.ndarray:
    """[start, cluster, (members, squared distances, sum of each column)]; ties go to the first centre."""
    starts, k, _ = centres.shape
    sums = [f"s{i}" for i in range(2 + len(cols))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((starts, k, len(sums)))
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in cols])
            for start in range(starts):
                distance = ((x[:, None] - centres[start]) ** 2).sum(-1)
                nearest = distance.argmin(1)
                for i, values in enumerate([np.ones(len(x)), distance.min(1), *x.T]):
                    total[start, :, i] += np.bincount(nearest, weights=values, minlength=k)
        columns = [pa.array(np.arange(starts * k)), *[pa.array(c) for c in total.reshape(starts * k, -1).T]]
        yield pa.RecordBatch.from_arrays(columns, ["at", *sums])

    parts = points.mapInArrow(add_up, "at long, " + ", ".join(f"{s} double" for s in sums))
    total = np.zeros((starts * k, len(sums)))
    for row in parts.groupBy("at").agg(*[F.sum(s) for s in sums]).collect():
        total[row["at"]] = row[1:]
    return total.reshape(starts, k, -1)


def best_centres(points: DataFrame, cols: list[str], key: str, k: int, seed: int, starts: int, max_iter: int) -> list[list[float]]:
    """Centres of the non-empty clusters of the start with the least sum of squared distances.

    ``key`` is a column of longs that tells points apart when seeds are drawn. A start that has not settled
    after ``max_iter`` passes is an error, since points could then be nearer to another centre.
    """
    centres = np.zeros((starts, 0, len(cols)))
    for _ in range(k):
        centres = _next_seeds(points, cols, key, centres, seed)
    best, fitted = np.inf, []
    for _ in range(max_iter):
        sums = _cluster_sums(points, cols, centres)
        members = sums[:, :, :1]
        means = np.where(members > 0, sums[:, :, 2:] / np.maximum(members, 1), centres)
        settled = np.abs(means - centres).max((1, 2)) <= SETTLED
        for start in np.flatnonzero(settled):
            cost = sums[start, :, 1].sum()
            if cost < best:
                best, fitted = cost, centres[start][members[start, :, 0] > 0].tolist()
        centres = means[~settled]
        if not len(centres):
            return fitted
    raise RuntimeError(f"{len(centres)} starts of k-means have not settled after {max_iter} passes")
