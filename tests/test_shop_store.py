import shutil

import pytest

from metricforge.operators import ecommerce as ec
from metricforge.plans import ecommerce as jobs
from metricforge.plans.shop_store import BY_ORDER, ShopTables, store_by_order
from metricforge.sources.files import Tables
from tests.conftest import odd_dir, sf_dir
from tests.oracle import assert_same
from tests.test_plans import physical_plan

REPORTS = [
    (jobs.monthly_revenue, ec.MONTHLY_REVENUE_SQL),
    (jobs.top_products, ec.TOP_PRODUCTS_SQL),
    (jobs.customer_ltv, ec.CUSTOMER_LTV_SQL),
]


def shop_copy(source: str, target: str) -> str:
    for name in ("shop_customers", "products", *BY_ORDER):
        shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    return target


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reports_join_stored_orders_without_a_shuffle(spark, scratch_dir, no_broadcast):
    d = shop_copy(odd_dir(), scratch_dir)
    by_order = "Exchange hashpartitioning(order_id"
    assert by_order in physical_plan(jobs.monthly_revenue(spark, d))
    store_by_order(spark, d)
    for report, sql in REPORTS:
        assert by_order not in physical_plan(report(spark, d))
        assert_same(report(spark, d), d, sql, ordered=True)


def test_stored_orders_follow_their_files(spark, scratch_dir):
    d = shop_copy(sf_dir("0.001"), scratch_dir)
    first = store_by_order(spark, d)
    assert store_by_order(spark, d).stored == first.stored
    for name in BY_ORDER:
        stored, raw = getattr(first, name), getattr(Tables(spark, d), name)
        assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
    shop_copy(odd_dir(), d)
    assert ShopTables(spark, d).stored is None  # reports read the new files
    assert_same(jobs.monthly_revenue(spark, d), d, ec.MONTHLY_REVENUE_SQL, ordered=True)
    assert store_by_order(spark, d).stored not in (None, first.stored)
    assert_same(jobs.monthly_revenue(spark, d), d, ec.MONTHLY_REVENUE_SQL, ordered=True)
