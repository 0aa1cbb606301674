"""Incremental loads of a day that is not over yet, and of rows that arrive for an earlier day."""

import datetime as dt

from pyspark.sql import functions as F

from metricforge.operators import dimensions as dims
from metricforge.plans import warehouse as dw
from metricforge.sources.files import Tables
from tests.conftest import sf_dir


def _rows(df, *drop):
    return sorted(map(str, df.drop(*drop).collect()))


def test_dimension_takes_up_rows_that_arrive_for_days_already_loaded(spark):
    feed = Tables(spark, sf_dir("0.001")).product_feed
    days = [r[0] for r in feed.select(F.to_date("extracted_at")).distinct().orderBy(1).collect()]
    middle = dt.datetime.combine(days[len(days) // 2], dt.time(2, 30))
    early = F.col("extracted_at") < F.lit(middle).cast("timestamp_ntz")
    held_back = F.pmod(F.xxhash64("product_id"), F.lit(5)) == 0  # arrive late, for all days
    first = dw.load_dimension(spark, "late_rows", "product", feed.filter(early & ~held_back))
    keys = {(r.product_id, r.valid_from): r.product_sk for r in first.collect()}
    for part in (feed.filter(~held_back), feed, feed):
        loaded = dw.load_dimension(spark, "late_rows", "product", part)
        now = {(r.product_id, r.valid_from): r.product_sk for r in loaded.collect()}
        assert len(set(now.values())) == len(now)
        assert {k: now[k] for k in keys} == keys  # versions opened earlier keep their surrogate keys
        keys = now
    assert _rows(loaded, "product_sk") == _rows(dims.scd2_product(feed), "product_sk")
    dw.load_dimension(spark, "late_rows_at_once", "product", feed)
    assert _rows(spark.table("late_rows.dimension_load_log")) == _rows(spark.table("late_rows_at_once.dimension_load_log"))


def test_customer_master_takes_up_late_rows_and_keeps_newer_values(spark, scratch_dir):
    t = dt.datetime(2024, 5, 1, 2)
    day = dt.timedelta(days=1)
    # made-up extracts: C1 changes twice, the row in the middle arrives last; C2 appears later on a day already loaded
    rows = [("C1", "First", None, None, t), ("C1", "Third", "PROSPECT", None, t + 2 * day), ("C2", "Late", None, "North", t + dt.timedelta(hours=3)),
            ("C1", "Second", None, None, t + day)]
    for n in (1, 2, 3, 4, 4):
        spark.createDataFrame(rows[:n], "customer_id string, customer_name string, segment string, region string, extracted_at timestamp_ntz") \
            .write.mode("overwrite").parquet(f"{scratch_dir}/customer_feed.parquet")
        master = dw.upsert_customers(spark, scratch_dir, "late_customers")
    got = [tuple(r) for r in master.orderBy("customer_sk").collect()]
    assert got == [(1, "C1", "Third", "PROSPECT", None, t.date(), (t + 2 * day).date()), (2, "C2", "Late", None, "North", t.date(), t.date())]
