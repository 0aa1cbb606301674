"""Stored tables of the sales warehouse: declared columns, snapshots, and dimensions kept up to date batch by batch."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.operators import dimensions as dims
from metricforge.operators.batches import batches, open_batches, since
from metricforge.sources import catalog

#: Declared columns of the warehouse's dimensional tables.
DECLARED = {
    "dim_date": "date_id int, date date, day int, month int, month_name string, year int",
    "dim_product": "product_sk bigint, product_id string, product_name string, category string, brand string, "
                   "standard_cost decimal(18,4), list_price decimal(18,4), is_current boolean, valid_from date, valid_to date",
    "dim_customer": "customer_sk bigint, customer_id string, customer_name string, segment string, region string, "
                    "is_current boolean, valid_from date, valid_to date",
    "dim_store": "store_sk bigint, store_id string, store_name string, channel string, region string",
    "fact_sales": "sales_id bigint, date_id int, product_sk bigint, customer_sk bigint, store_sk bigint, order_id string, "
                  "quantity decimal(18,2), gross_amount decimal(18,2), discount_amount decimal(18,2), net_amount decimal(18,2), "
                  "cost_amount decimal(18,2), margin_amount decimal(18,2), margin_percent decimal(5,2), "
                  "created_at timestamp_ntz, updated_at timestamp_ntz",
}


def default_database(data_dir: str) -> str:
    """The database of an input folder, so that loads of different folders never mix."""
    return "dw_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def store_table(spark: SparkSession, db: str, name: str, df: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Store ``df`` as the next version of a table, with the declared columns and types if it has any."""
    catalog.ensure_database(spark, db)
    if name in DECLARED:
        schema = T.StructType.fromDDL(DECLARED[name])
        catalog.create_table_if_missing(spark, f"{db}.{name}", schema)
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return catalog.replace_table(df, f"{db}.{name}", base_dir)


#: Business key, tracked columns and surrogate key of the dimensions fed by nightly extracts.
HISTORY = {
    "product": ("product_id", dims.PRODUCT_TRACKED, "product_sk"),
    "customer": ("customer_id", dims.CUSTOMER_TRACKED, "customer_sk"),
}


def load_dimension(spark: SparkSession, db: str, name: str, feed: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Apply the batches of ``feed`` that ``dimension_load_log`` does not hold as they are now to the stored ``dim_<name>``.

    If rows arrived for a day already applied, the dimension is taken back to the day before and all
    batches from then on are applied again; versions that come out as before keep their surrogate keys.
    The dimension is switched to its next snapshot first and the log last, so a run that stops in between
    is made good by the next one in the same way.
    """
    key, tracked, sk = HISTORY[name]
    table, log = f"{db}.dim_{name}", f"{db}.dimension_load_log"
    logged = spark.table(log) if spark.catalog.tableExists(log) else None
    own = logged.filter(F.col("dimension") == name) if logged is not None and spark.catalog.tableExists(table) else None
    first = open_batches(feed, "extracted_at", own).agg(F.min("batch_date")).first()[0]
    if first is None and own is not None:
        return spark.table(table)
    if own is None or first is None:
        stored, dim = None, dims.empty_dimension(spark, feed, key, tracked, sk)
    else:
        stored = spark.table(table)
        dim = dims.dimension_as_of(stored, first - dt.timedelta(days=1))
    pending = feed if first is None else feed.filter(since("extracted_at", first))
    dim, changes = dims.apply_scd2_batches(dim, pending, key, tracked, sk)
    if stored is not None and not stored.filter(F.col("valid_from") >= F.lit(first)).isEmpty():
        dim = dims.keep_keys(dim, stored, key, sk)
    new = store_table(spark, db, f"dim_{name}", dim, base_dir)
    changes = changes.join(batches(pending, "extracted_at"), "batch_date").select(F.lit(name).alias("dimension"), "*")
    if logged is not None:
        keep = F.col("dimension") != name
        changes = changes.unionByName(logged.filter(keep if own is None else keep | (F.col("batch_date") < F.lit(first))))
    store_table(spark, db, "dimension_load_log", changes.coalesce(1), base_dir)  # one row per dimension and day
    return new


def store_dimension(spark: SparkSession, db: str, stores: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Upsert ``stores`` into the stored store dimension: known stores keep their keys, new ones get higher keys."""
    dim = dims.dim_store(stores)
    if spark.catalog.tableExists(f"{db}.dim_store"):
        dim = dims.upsert(spark.table(f"{db}.dim_store"), dim.drop("store_sk"), ["store_id"], "store_sk")
    return store_table(spark, db, "dim_store", dim, base_dir)
