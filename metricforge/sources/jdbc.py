"""Relational databases as sources: the shop, warehouse and HR schemas read over JDBC.

A plain JDBC read is one query on one connection, so one task pulls the whole table. Reads
here split the table into ``num_partitions`` ranges of a numeric or date column, one query
per range, so executors read in parallel; filters and selected columns given to the returned
DataFrame are pushed into each range query. The result is conformed to the same declared
types as the Parquet files, so every job runs unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricforge.sources.files import RAW_SCHEMAS


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound,
              upper_bound, num_partitions: int, properties: dict[str, str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``.

    ``lower_bound`` and ``upper_bound`` only set the range boundaries; rows outside them are
    still read (by the first and last range), so the bounds can come from a cheap
    ``MIN``/``MAX`` query or a known key span.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions))
              .option("fetchsize", str(fetch_size)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    name = table.split(".")[-1]
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
