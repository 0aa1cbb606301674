"""Row-level clean-up: exact de-duplication and newest-row-per-key selection.

Both are aggregations, so Spark combines rows map-side before the shuffle: a key or a group
of copies that holds a large share of the rows shrinks to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_repeats(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Keep one copy of every whole-row duplicate.

    With ``cluster_by``, rows are first hash-partitioned on that column; the de-duplication
    then reuses that partitioning, and so does a following join or aggregation on the same
    column, so the table is shuffled once instead of twice.
    """
    if cluster_by is not None:
        df = df.repartition(cluster_by)
    return df.dropDuplicates()


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (ascending struct order, NULL lowest).

    Implemented as ``max(struct(order..., keep...))`` per key, which is a map-side combinable
    aggregation rather than a window, so a hot key never lands whole in one task.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + keep])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + keep])
