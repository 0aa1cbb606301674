"""Sales warehouse jobs over a folder of raw Parquet tables.

The margin reports read the stored fact of the folder, which is brought up to date first where input
files have changed. ``nightly_load`` writes all tables of the warehouse as new snapshots.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.config import new_output_dir
from metricforge.functions.numbering import materialize
from metricforge.operators import dimensions as dims
from metricforge.operators import line_merge as merge
from metricforge.operators import warehouse as wh
from metricforge.operators.batches import APPLIED, open_batches, since
from metricforge.plans.priced_store import priced_store
from metricforge.plans.warehouse_tables import DECLARED, default_database, load_dimension, store_dimension, store_table
from metricforge.sources.files import Tables
from metricforge.sources.partitions import complete_replacement, exists


@dataclass
class Warehouse:
    dim_product: DataFrame
    dim_customer: DataFrame | None
    dim_store: DataFrame
    priced: DataFrame
    facts: DataFrame


def build(spark: SparkSession, data_dir: str, customers: bool = True) -> Warehouse:
    """Dimensions and priced facts; reports that do not look at customers leave them out."""
    t = Tables(spark, data_dir)
    dim_product = dims.scd2_product(t.product_feed)
    dim_customer = dims.scd2_customer(t.customer_feed) if customers else None
    dim_store = dims.dim_store(t.stores)
    priced = wh.priced_lines(t.receipt_lines, dim_store, dim_product, dim_customer)
    return Warehouse(dim_product, dim_customer, dim_store, priced, wh.fact_rows(priced))


def stage_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.latest_per_key(Tables(spark, data_dir).product_feed)


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.product_changes(Tables(spark, data_dir).product_feed)


def scd2_product(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The type-2 product dimension, stored as a new snapshot of ``dim_product``."""
    return store_table(spark, database or default_database(data_dir), "dim_product",
                  dims.scd2_product(Tables(spark, data_dir).product_feed))


def scd2_customer(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The type-2 customer dimension, stored as a new snapshot of ``dim_customer``."""
    return store_table(spark, database or default_database(data_dir), "dim_customer",
                  dims.scd2_customer(Tables(spark, data_dir).customer_feed))


def dimension_load(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Bring the stored product and customer dimensions up to date; returns what each batch changed."""
    db, t = database or default_database(data_dir), Tables(spark, data_dir)
    load_dimension(spark, db, "product", t.product_feed)
    load_dimension(spark, db, "customer", t.customer_feed)
    return spark.table(f"{db}.dimension_load_log").drop(*APPLIED)


def upsert_customers(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Upsert the customer extracts not applied yet into the stored ``customer_master``, and return it.

    Days that gained rows since they were applied are upserted again. The master is stored before the log
    of its batches, and applying a batch twice changes nothing, so a run may stop anywhere.
    """
    db, feed = database or default_database(data_dir), Tables(spark, data_dir).customer_feed
    name, log = f"{db}.customer_master", f"{db}.customer_master_log"
    master = spark.table(name) if spark.catalog.tableExists(name) else None
    logged = spark.table(log) if master is not None and spark.catalog.tableExists(log) else None
    pending = materialize(open_batches(feed, "extracted_at", logged))  # one row per day
    if master is None or not pending.isEmpty():
        rows = feed.join(F.broadcast(pending.select("batch_date")), F.to_date("extracted_at") == F.col("batch_date"), "left_semi")
        master = store_table(spark, db, "customer_master", dims.upsert_customer_batches(master, rows))
        kept = pending if logged is None else pending.unionByName(logged.join(pending.select("batch_date"), "batch_date", "left_anti"))
        store_table(spark, db, "customer_master_log", kept.coalesce(1))
    return master.drop("extracted_at")


def store_fact(spark: SparkSession, db: str, priced: DataFrame, base_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the sales fact with the dimensions' surrogate keys, and the lines that could not be priced."""
    return (store_table(spark, db, "fact_sales", wh.stored_fact(wh.fact_rows(priced)), base_dir),
            store_table(spark, db, "fact_sales_quarantine", wh.quarantined_lines(priced), base_dir))


def declared_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the dimensional tables and describe every column as read back: type, rows and NULLs.

    Stops with an error when a line of the fact refers to a missing date, product, customer or store.
    """
    db = database or default_database(data_dir)
    nightly_load(spark, data_dir, db)
    tables = {name: spark.table(f"{db}.{name}") for name in DECLARED}
    dimensions = {"date_id": "dim_date", "product_sk": "dim_product", "customer_sk": "dim_customer", "store_sk": "dim_store"}
    lost = wh.unresolved_keys(tables["fact_sales"], {key: tables[name] for key, name in dimensions.items()})
    if any(lost.values()):
        raise ValueError(f"lines of the sales fact without their dimension rows: {lost}")
    rows = []
    for name, table in tables.items():
        n = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first()
        rows += [(name, i, f.name, f.dataType.simpleString(), n["_rows"], n[f.name]) for i, f in enumerate(table.schema.fields, 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, "
                                       "row_count bigint, null_count bigint")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_date(Tables(spark, data_dir).receipt_lines)


def surrogate_keys(spark: SparkSession, data_dir: str, existing_max: int = 0) -> DataFrame:
    return dims.surrogate_keys(Tables(spark, data_dir).product_feed, existing_max)


def fact_sales(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The sales fact by business keys; also stores the dimensions, the keyed fact and its quarantine."""
    db = database or default_database(data_dir)
    t = Tables(spark, data_dir)
    dim_store = store_dimension(spark, db, t.stores)
    priced = materialize(wh.priced_lines(t.receipt_lines, dim_store, scd2_product(spark, data_dir, db),
                                         scd2_customer(spark, data_dir, db)))
    store_fact(spark, db, priced)
    return wh.fact_sales(wh.fact_rows(priced))


def margin_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.margin_by_product_month(w.by_product, w.dim_product, versions="current")


def margin_by_product_month_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.margin_by_product_month(w.by_product, w.dim_product, versions="all")


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.store_daily_revenue(priced_store(spark, data_dir).facts())


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.channel_mix(w.by_store, w.dim_store)


def top_customers_margin_12m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.top_customers_margin(w.facts(wh.look_back_start(as_of)), w.dim_customer, as_of=as_of)


def margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.margin_trend(wh.channel_mix(w.by_store, w.dim_store))


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.category_brand_rollup(w.by_product, w.dim_product)


def store_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    w = priced_store(spark, data_dir)
    return wh.store_rank_in_region(w.by_store, w.dim_store)


def customer_margin_deciles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return wh.customer_margin_deciles(priced_store(spark, data_dir).facts(wh.look_back_start(as_of)), as_of=as_of)


def returns_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.returns_rate(t.receipt_lines, t.stores)


def receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wh.receipt_audit(t.receipt_lines, t.stores, t.product_feed, t.customer_feed,
                            dims.scd2_product(t.product_feed))


def load_reconciliation(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Account for every delivered row per delivery day; the rows that could not be priced are stored with their reason."""
    t = Tables(spark, data_dir)
    outcomes = materialize(wh.load_outcomes(t.receipt_lines, t.stores, dims.scd2_product(t.product_feed)))
    store_table(spark, database or default_database(data_dir), "receipt_lines_not_loaded",
           outcomes.filter(F.col("outcome").startswith("NO_")))
    return wh.load_reconciliation(outcomes)


# One row per applied daily batch, appended after the batch's merge pass.
APPLIED_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()), T.StructField("inserted", T.LongType()),
    T.StructField("updated", T.LongType()), T.StructField("rows_applied", T.LongType()),
    T.StructField("applied_until", T.TimestampNTZType()), T.StructField("applied_at", T.TimestampNTZType())])


def merge_deliveries(spark: SparkSession, receipt_lines: DataFrame, workdir: str, days_per_pass: int = 1,
                     max_passes: int | None = None) -> DataFrame:
    """Apply the daily delivery batches of ``receipt_lines`` to the line table under ``workdir``.

    Batches are the calendar dates of ``ingested_at``, applied in ascending order. After each merge pass
    its dates are appended to the ``applied`` log with the number of rows and the newest time that the
    pass saw, so a run that stops (or is stopped after ``max_passes``) resumes where it was, and a day
    that has gained deliveries since is merged again. A pass that was stopped while it replaced files is
    completed first. ``days_per_pass`` lets a catch-up run merge several pending days in one pass, with
    the same outcome as one day at a time.
    """
    base = workdir.rstrip("/")
    target, log = f"{base}/lines", f"{base}/applied"
    complete_replacement(spark, target, merge.PARTITION_COL, "line_id")
    logged = spark.read.schema(APPLIED_SCHEMA).parquet(log) if exists(spark, log) else None
    # At most one row per calendar day: a small, bounded list for the driver to step through.
    pending = open_batches(receipt_lines, "ingested_at", logged).orderBy("batch_date").collect()
    passes = 0
    for i in range(0, len(pending), days_per_pass):
        if max_passes is not None and passes >= max_passes:
            break
        chunk = pending[i:i + days_per_pass]
        days = [row["batch_date"] for row in chunk]
        batch = receipt_lines.filter(since("ingested_at", days[0]) & ~since("ingested_at", days[-1] + dt.timedelta(days=1))
                                     & F.to_date("ingested_at").isin(days))
        counts = merge.merge_batch(spark, batch, target)
        entry = [(row["batch_date"], *counts.get(row["batch_date"], (0, 0)), *(row[c] for c in APPLIED)) for row in chunk]
        (spark.createDataFrame(entry, T.StructType(APPLIED_SCHEMA.fields[:-1]))
         .withColumn("applied_at", F.localtimestamp())
         .coalesce(1).write.mode("append").parquet(log))
        passes += 1
    out = merge.read_target(spark, target)
    if out is None:
        out = spark.createDataFrame([], merge.TARGET_SCHEMA)
    return out.select(*merge.LINE_COLS)


def fact_sales_merge(spark: SparkSession, data_dir: str, workdir: str | None = None,
                     days_per_pass: int = 366) -> DataFrame:
    """The line-level sales table after merging every daily delivery batch of the folder.

    A first run starts from an empty table and catches up ``days_per_pass`` days per pass;
    pass the same ``workdir`` again to resume after new deliveries.
    """
    work = workdir or new_output_dir(spark, "fact-sales-merge")
    return merge_deliveries(spark, Tables(spark, data_dir).receipt_lines, work, days_per_pass)


def fact_sales_snapshot_daily(spark: SparkSession, data_dir: str, workdir: str | None = None) -> DataFrame:
    """Daily store figures of the incrementally merged lines beside those of a full rebuild, to check the merge."""
    w = build(spark, data_dir, customers=False)
    merged = wh.priced_lines(fact_sales_merge(spark, data_dir, workdir), w.dim_store, w.dim_product, None)
    return wh.daily_comparison(wh.fact_rows(merged), w.facts)


def nightly_load(spark: SparkSession, data_dir: str, database: str | None = None,
                 base_dir: str | None = None) -> DataFrame:
    """The warehouse's nightly run; returns one row per written table with its row count.

    Writes, as new versions of the tables of ``database`` (switched one at a time, each in a
    single catalog step): the ODS images of the product and customer extracts and of the
    receipt lines (latest delivery per line), the type-2 product and customer dimensions
    (only batches not applied yet are added to their history),
    the store and date dimensions, the sales fact with surrogate keys, and the lines that
    could not be priced with their reason. Dimensions are written first and the fact is
    priced from the written copies, so every step reads stored data rather than recomputing
    the history. The default database is named after the input folder.
    """
    db = database or default_database(data_dir)
    t = Tables(spark, data_dir)
    written: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        written[name] = store_table(spark, db, name, df, base_dir)
        return written[name]

    store("ods_product", dims.latest_per_key(t.product_feed))
    store("ods_customer", dims.latest_per_key(t.customer_feed, "customer_id", dims.CUSTOMER_TRACKED))
    lines = store("ods_receipt_line", wh.latest_deliveries(t.receipt_lines))
    dim_product = written["dim_product"] = load_dimension(spark, db, "product", t.product_feed, base_dir)
    dim_customer = written["dim_customer"] = load_dimension(spark, db, "customer", t.customer_feed, base_dir)
    dim_store = written["dim_store"] = store_dimension(spark, db, t.stores, base_dir)
    store("dim_date", dims.dim_date(lines))
    priced = wh.priced_lines(lines, dim_store, dim_product, dim_customer)
    written["fact_sales"], written["fact_sales_quarantine"] = store_fact(spark, db, priced, base_dir)
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(f"{db}.{name}").alias("table_name"), "row_count")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
