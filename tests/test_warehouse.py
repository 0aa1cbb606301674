import datetime as dt

import pytest
from pyspark.sql import functions as F

from metricforge.functions.numbering import materialize
from metricforge.operators import dimensions as dims
from metricforge.operators import warehouse as wh
from metricforge.plans import warehouse as jobs
from metricforge.sources import catalog
from metricforge.sources.files import Tables
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same

CASES = [
    (jobs.stage_latest_per_key, dims.STAGE_LATEST_PER_KEY_SQL, None, False),
    (jobs.product_changes, dims.PRODUCT_CHANGES_SQL, None, False),
    (jobs.scd2_product, dims.SCD2_PRODUCT_SQL, "product_sk", False),
    (jobs.scd2_customer, dims.SCD2_CUSTOMER_SQL, "customer_sk", False),
    (jobs.dim_date, dims.DIM_DATE_SQL, None, False),
    (jobs.surrogate_keys, dims.SURROGATE_KEYS_SQL, None, False),
    (jobs.fact_sales, wh.FACT_SALES_SQL, None, False),
    (jobs.margin_by_product_month, wh.MARGIN_BY_PRODUCT_MONTH_SQL, None, True),
    (jobs.margin_by_product_month_all_versions, wh.MARGIN_BY_PRODUCT_MONTH_ALL_VERSIONS_SQL, None, True),
    (jobs.channel_mix, wh.CHANNEL_MIX_SQL, None, True),
    (jobs.top_customers_margin_12m, wh.TOP_CUSTOMERS_MARGIN_12M_SQL, None, True),
    (jobs.margin_trend, wh.MARGIN_TREND_SQL, None, True),
    (jobs.category_brand_rollup, wh.CATEGORY_BRAND_ROLLUP_SQL, None, False),
    (jobs.store_rank_in_region, wh.STORE_RANK_IN_REGION_SQL, None, False),
    (jobs.customer_margin_deciles, wh.CUSTOMER_MARGIN_DECILES_SQL, None, False),
    (jobs.returns_rate, wh.RETURNS_RATE_SQL, None, False),
    (jobs.receipt_audit, wh.RECEIPT_AUDIT_SQL, None, False),
    (jobs.store_daily_revenue, wh.STORE_DAILY_REVENUE_SQL, None, True),
    (jobs.load_reconciliation, wh.LOAD_RECONCILIATION_SQL, None, False),
    (jobs.dimension_load, dims.DIMENSION_LOAD_SQL, None, False),
    (jobs.upsert_customers, dims.UPSERT_CUSTOMERS_SQL, None, False),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("job,sql,free_key,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, free_key, ordered, sf):
    d = odd_dir() if sf == "odd" else sf_dir(sf)
    df = job(spark, d)
    if free_key:
        assert df.select(free_key).distinct().count() == df.count()
        df = df.drop(free_key)
    assert_same(df, d, sql, ordered)


def test_all_versions_adds_up_to_channel_mix(spark):
    d = sf_dir("0.01")
    w = jobs.build(spark, d)
    a = wh.margin_by_product_month(wh.monthly_totals(w.facts, "product_sk"), w.dim_product, versions="all").agg(F.sum("net_revenue")).first()[0]
    b = wh.channel_mix(wh.monthly_totals(w.facts, "store_sk"), w.dim_store).agg(F.sum("net_revenue")).first()[0]
    c = w.facts.agg(F.sum("net_amount")).first()[0]
    assert a == b == c


def test_fact_and_quarantine_are_stored_and_account_for_every_line(spark):
    d = sf_dir("0.001")
    out = jobs.fact_sales(spark, d, database="dw_fact_test")
    fact, left_out = spark.table("dw_fact_test.fact_sales"), spark.table("dw_fact_test.fact_sales_quarantine")
    lines = Tables(spark, d).receipt_lines.select("line_id").distinct()
    stored = fact.select("sales_id").unionByName(left_out.select(F.col("line_id").alias("sales_id")))
    assert stored.count() == stored.distinct().count() == lines.count()
    keyed = fact.join(spark.table("dw_fact_test.dim_product"), "product_sk").join(spark.table("dw_fact_test.dim_store"), "store_sk")
    assert (sorted(map(tuple, keyed.select("sales_id", "product_id", "store_id").collect()))
            == sorted(map(tuple, out.select("sales_id", "product_id", "store_id").collect())))


def test_a_new_store_leaves_earlier_keys_alone(spark):
    columns = "store_id string, store_name string, channel string, region string"
    first = spark.createDataFrame([("ST-1", "a", None, "N"), ("ST-3", "c", "ONLINE", None)], columns)
    second = spark.createDataFrame([("ST-1", "a", None, "N"), ("ST-2", "b", None, None), ("ST-3", "new name", "ONLINE", None)], columns)
    jobs.store_dimension(spark, "dw_store_test", first)
    got = jobs.store_dimension(spark, "dw_store_test", second)
    assert sorted((r.store_sk, r.store_id, r.store_name) for r in got.collect()) == [(1, "ST-1", "a"), (2, "ST-3", "new name"), (3, "ST-2", "b")]


def test_batches_applied_one_by_one_give_the_full_history(spark):
    rows = [("2024-01-01 02:00", "A", "x"), ("2024-01-01 02:00", "B", None), ("2024-01-01 03:00", "A", "y"),
            ("2024-01-02 02:00", "A", "y"), ("2024-01-02 02:00", "C", "z"), ("2024-01-05 02:00", "B", "w"),
            ("2024-01-05 02:00", "A", None)]
    feed = (spark.createDataFrame(rows, "t string, id string, name string")
            .select("id", "name", F.col("t").cast("timestamp_ntz").alias("extracted_at")))
    dim = dims.empty_dimension(spark, feed, "id", ["name"], "sk")
    for day in sorted({r[0][:10] for r in rows}):
        batch = feed.filter(F.to_date("extracted_at") == F.lit(day).cast("date"))
        for _ in range(2):  # the second time changes nothing
            dim = materialize(dims.apply_scd2_batch(dim, batch, dt.date.fromisoformat(day), "id", ["name"], "sk"))
    full = dims.scd2_history(feed, "id", ["name"], "sk")
    assert sorted(map(str, dim.collect())) == sorted(map(str, full.collect()))


def test_batches_loaded_in_several_runs_give_the_full_history(spark):
    d, db = sf_dir("0.001"), "dw_steps_test"
    feed = Tables(spark, d).customer_feed
    rows = lambda df: sorted(map(str, df.collect()))
    full, master = rows(dims.scd2_customer(feed)), None
    days = [r[0] for r in feed.select(F.to_date("extracted_at")).distinct().orderBy(1).collect()]
    first, second = days[len(days) // 3], days[len(days) // 2]
    upto = lambda day: feed.filter(F.to_date("extracted_at") <= F.lit(day))
    jobs.load_dimension(spark, db, "customer", upto(first))
    logged = materialize(spark.table(f"{db}.dimension_load_log"))
    jobs.load_dimension(spark, db, "customer", upto(second))
    catalog.replace_table(logged, f"{db}.dimension_load_log")  # as if that run had stopped before its log was written
    assert rows(jobs.load_dimension(spark, db, "customer", feed)) == full
    log = rows(spark.table(f"{db}.dimension_load_log"))
    assert len(log) == len(days)
    assert rows(jobs.load_dimension(spark, db, "customer", feed)) == full  # nothing is pending any more
    assert rows(spark.table(f"{db}.dimension_load_log")) == log

    for part in (upto(first), feed.filter(F.to_date("extracted_at") > F.lit(first))):
        master = materialize(dims.upsert_customer_batches(master, part))
    assert rows(master) == rows(dims.upsert_customer_batches(None, feed))


def test_one_current_version_per_key(spark):
    dim = jobs.scd2_product(spark, sf_dir("0.01"))
    per_key = dim.groupBy("product_id").agg(F.count_if("is_current").alias("n"))
    assert per_key.filter("n <> 1").count() == 0


def test_nightly_load_writes_every_table_and_accounts_for_every_line(spark, scratch_dir):
    d = sf_dir("0.001")
    out = {r.table_name.split(".")[1]: r.row_count
           for r in jobs.nightly_load(spark, d, database="dw_nightly_test", base_dir=scratch_dir).collect()}
    assert set(out) == {"ods_product", "ods_customer", "ods_receipt_line", "dim_product", "dim_customer",
                        "dim_store", "dim_date", "fact_sales", "fact_sales_quarantine"}
    lines = Tables(spark, d).receipt_lines.select("line_id").distinct().count()
    assert out["ods_receipt_line"] == lines
    assert out["fact_sales"] + out["fact_sales_quarantine"] == lines
    assert out["fact_sales"] == jobs.fact_sales(spark, d).count()
    assert out["dim_store"] == Tables(spark, d).stores.count()
    # a second run replaces the tables instead of adding to them
    again = {r.table_name.split(".")[1]: r.row_count
             for r in jobs.nightly_load(spark, d, database="dw_nightly_test", base_dir=scratch_dir).collect()}
    assert again == out


def test_declared_tables_have_their_types_and_keep_their_rows(spark):
    d, db = sf_dir("0.001"), "dw_declared_test"
    first = jobs.declared_tables(spark, d, db).collect()
    keys = sorted(map(tuple, spark.table(f"{db}.fact_sales").drop("created_at", "updated_at").collect()), key=str)
    for name, columns in jobs.DECLARED.items():
        own = sorted((r.position, r.column_name, r.data_type) for r in first if r.table_name == name)
        assert ", ".join(f"{column} {kind}" for _, column, kind in own) == columns
    nulls = {(r.table_name, r.column_name): r.null_count for r in first}
    assert nulls["fact_sales", "created_at"] == nulls["fact_sales", "store_sk"] == 0 < nulls["fact_sales", "customer_sk"]
    assert jobs.declared_tables(spark, d, db).collect() == first
    assert sorted(map(tuple, spark.table(f"{db}.fact_sales").drop("created_at", "updated_at").collect()), key=str) == keys


def test_a_fact_without_its_dimension_rows_is_found(spark):
    fact = spark.createDataFrame([(1, None), (1, 5), (2, 6), (None, 5)], "store_sk long, customer_sk long")
    dimensions = {"store_sk": spark.createDataFrame([(1,)], "store_sk long"), "customer_sk": spark.createDataFrame([(5,)], "customer_sk long")}
    assert wh.unresolved_keys(fact, dimensions) == {"store_sk": 2, "customer_sk": 1}


def test_upsert_keeps_surrogate_keys_and_extends_the_key_space(spark):
    target = spark.createDataFrame(
        [(1, "SKU-A", "old", 10), (2, "SKU-B", "keep", 20), (5, None, "null key", 30)],
        "sk bigint, product_id string, name string, price int")
    source = spark.createDataFrame(
        [("SKU-A", "new", 11), ("SKU-D", "fresh", 40), ("SKU-C", "fresh too", 50), (None, "null again", 31)],
        "product_id string, name string, price int")
    got = sorted(tuple(r) for r in dims.upsert(target, source, ["product_id"], "sk").collect())
    # brute force: a dictionary keyed by product_id
    rows = {r[1]: list(r) for r in target.collect()}
    top = max(r[0] for r in rows.values())
    for pid, name, price in sorted(source.collect(), key=lambda r: (r[0] is not None, r[0] or "")):
        if pid in rows:
            rows[pid][2:] = [name, price]
    for pid, name, price in sorted((r for r in source.collect() if r[0] not in rows), key=lambda r: r[0]):
        top += 1
        rows[pid] = [top, pid, name, price]
    assert got == sorted(tuple(v) for v in rows.values())
    assert [r for r in got if r[1] == "SKU-C"][0][0] == 6
