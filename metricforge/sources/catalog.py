"""Catalog sinks: typed tables created if missing, atomic table replacement and BI views.

Replacing a report never rewrites the folder readers are using: each version is written to
a new folder, and only then is the table pointed at it (one catalog operation), so readers
see the old rows or the new rows and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metricforge.config import shared_dir


def quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _new_version(spark: SparkSession, name: str, base_dir: str | None = None) -> str:
    base = (base_dir or f"{shared_dir(spark)}/tables").rstrip("/")
    return f"{base}/{name.replace('.', '/')}/v-{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def create_table_if_missing(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """``CREATE TABLE IF NOT EXISTS`` with the declared column types, stored as Parquet.

    The rows lie in a folder of their own, so files that an earlier session left under the same name,
    but without a catalog entry, are not in the way.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({cols}) USING parquet LOCATION '{_new_version(spark, name)}'")


def create_bucketed_table(df: DataFrame, name: str, key: str, path: str) -> None:
    """Write ``df`` as the new external table ``name``, with one file per bucket of ``key``.

    There are as many buckets as the session has shuffle partitions, so joins and aggregations on ``key``
    find the rows where a shuffle would put them.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))


def replace_table(df: DataFrame, name: str, base_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of the external table ``name`` and switch the table to it.

    Versions live under ``base_dir`` (default: the session's shared folder). The switch is a
    single ``ALTER TABLE ... SET LOCATION``; earlier version folders are left for the
    retention policy of that storage to remove.
    """
    spark = df.sparkSession
    path = _new_version(spark, name, base_dir)
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {quote(name)}")
    else:
        spark.sql(f"CREATE TABLE {quote(name)} USING parquet LOCATION '{path}'")
    return spark.table(name)


def publish_view(df: DataFrame, name: str, base_dir: str | None = None) -> DataFrame:
    """Materialise ``df`` as a snapshot and (re)define the view ``name`` over it.

    ``CREATE OR REPLACE`` of the view is one catalog step, so a reader resolves either the
    previous snapshot or the new one, both complete.
    """
    spark = df.sparkSession
    base = (base_dir or f"{shared_dir(spark)}/views").rstrip("/")
    path = f"{base}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)
