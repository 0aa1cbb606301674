"""Orders and their lines stored by order, so that reports join them without a shuffle.

Both tables hold every row of their files, bucketed on ``order_id`` with as many buckets as the session has
shuffle partitions. Reports read them as long as the files are those they were made from, and the files
themselves otherwise. A session with another number of shuffle partitions gets the same results with a shuffle.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from metricforge.config import new_output_dir
from metricforge.sources import catalog
from metricforge.sources.files import Tables, files_state

BY_ORDER = ["shop_orders", "order_items"]
STATE = "stored_by_order"


def default_database(data_dir: str) -> str:
    """The database of an input folder, so that loads of different folders never mix."""
    return "shop_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


class ShopTables(Tables):
    """The shop tables of a folder: orders and order lines from the store if it is current, all others from the files."""

    def __init__(self, spark: SparkSession, data_dir: str, database: str | None = None):
        super().__init__(spark, data_dir)
        self.stored = _current_version(spark, data_dir, database or default_database(data_dir))

    def __getattr__(self, name: str) -> DataFrame:
        if name in BY_ORDER and self.stored is not None:
            return self.spark.table(f"{self.stored}_{name}")
        return super().__getattr__(name)


def _current_version(spark: SparkSession, data_dir: str, db: str) -> str | None:
    """The common start of the names of the stored tables, None where they are missing or out of date."""
    if not spark.catalog.tableExists(f"{db}.{STATE}"):
        return None
    state = spark.table(f"{db}.{STATE}").first()
    return state["version"] if state["files"] == files_state(spark, data_dir, BY_ORDER) else None


def store_by_order(spark: SparkSession, data_dir: str, database: str | None = None) -> ShopTables:
    """Bring the stored tables of a folder up to date with its files.

    Each version has tables of its own, and is named as the current one when both are complete: reports
    that run meanwhile go on with the tables they started with, and a run that stops changes nothing.
    """
    db = database or default_database(data_dir)
    catalog.ensure_database(spark, db)
    if _current_version(spark, data_dir, db) is None:
        version, files = f"{db}.v{uuid.uuid4().hex[:12]}", files_state(spark, data_dir, BY_ORDER)
        t = Tables(spark, data_dir)
        for name in BY_ORDER:
            catalog.create_bucketed_table(getattr(t, name), f"{version}_{name}", "order_id", new_output_dir(spark, name))
        state = spark.createDataFrame([(version, files)], "version string, files string")
        catalog.replace_table(state, f"{db}.{STATE}")
    return ShopTables(spark, data_dir, db)
