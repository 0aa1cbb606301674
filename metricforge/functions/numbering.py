"""Numbering rows in a global order without a single-task window.

``Window.orderBy(...)`` with no partition, or a window partitioned by a key that holds a third
of the data, funnels those rows through one task. Here the rows are range-partitioned on the
sort key instead (Spark samples the key to pick balanced bounds, so a hot key is split across
partitions when the order also carries a tie-breaker), sorted within each partition and given a
per-partition position. The partition sizes form a table with one row per partition, whose
running total is the offset of each partition; that small table is broadcast back.

The numbered rows are checkpointed into the session's shared checkpoint folder before the
offsets are taken, so the counts and the rows come from one materialised copy even if tasks or
executors are lost and recomputed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricforge.config import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id(): partition index << 33 | position in partition


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def global_sequence(df: DataFrame, order: list[Column], name: str = "seq", start: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following ``order`` over the whole DataFrame.

    ``order`` should be a total order (end it with a unique key) for repeatable numbers;
    sort orders such as ``F.desc("x")`` are accepted.
    """
    n = partitions or _partitions(df)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    part = F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS)
    pos = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over it is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = (ranged.withColumn("_part", part)
                 .join(F.broadcast(offsets), "_part")
                 .withColumn(name, F.col("_off") + pos + F.lit(start))
                 .drop("_part", "_off", "_mid"))
    return out


def sort_orders(cols: list[str], descending: list[bool] | None = None) -> list[Column]:
    """Ascending (NULL first) or descending (NULL last) sort orders for column names."""
    descending = descending or [False] * len(cols)
    return [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(cols, descending)]


def rank_min(df: DataFrame, values: list[str], descending: list[bool], tie_break: list[str],
             name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole DataFrame: ties share the smallest position, gaps follow.

    ``values`` are ranked (each ascending or descending); ``tie_break`` columns complete them
    into a total order. The rank of a tie group is the smallest sequence number inside it,
    found by a map-side combinable aggregation and joined back on the values.
    """
    order = sort_orders(values, descending) + sort_orders(tie_break)
    numbered = global_sequence(df, order, name="_pos")
    first = numbered.groupBy(*values).agg(F.min("_pos").alias(name))
    first = first.select(*[F.col(v).alias(f"_r_{v}") for v in values], name)
    cond = [numbered[v].eqNullSafe(first[f"_r_{v}"]) for v in values]
    return numbered.join(first, cond, "inner").drop(*[f"_r_{v}" for v in values], "_pos")
