"""Hand-worked cases: one rounding of means, exports of empty reports, tables whose catalog entry is gone."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from metricforge.operators import ecommerce as ec
from metricforge.operators import warehouse as wh
from metricforge.plans import customers, hr, warehouse
from metricforge.sources.catalog import create_table_if_missing
from tests.conftest import sf_dir


def test_mean_margin_percent_is_rounded_once(spark):
    # 0.50 over 101 lines is 0.0049504950..., which rounds to 0.004950
    lines = spark.range(101).select(
        F.lit(1).cast("long").alias("product_sk"), F.lit(dt.date(2024, 5, 6)).alias("sale_date"),
        F.lit(Decimal("1.00")).cast("decimal(18,2)").alias("net_amount"), F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("margin_amount"),
        F.when(F.col("id") == 0, Decimal("0.50")).otherwise(Decimal("0.00")).cast("decimal(5,2)").alias("margin_percent"))
    product = spark.createDataFrame([(1, "c", "b", "p", True)], "product_sk long, category string, brand string, product_name string, is_current boolean")
    assert wh.margin_by_product_month(wh.monthly_totals(lines, "product_sk"), product).first()["avg_margin_percent"] == Decimal("0.004950")


def test_channel_mix_does_not_look_up_customers(spark):
    plan = warehouse.channel_mix(spark, sf_dir("0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_sk" not in plan and "customer_feed" not in plan


def test_export_has_a_row_for_each_file_of_empty_reports(spark, scratch_dir):
    for name in ("employees", "attendance"):
        rows = pq.read_table(os.path.join(sf_dir("0.001"), f"{name}.parquet"))
        pq.write_table(rows.slice(0, 0) if name == "attendance" else rows, os.path.join(scratch_dir, f"{name}.parquet"))
    rows = {r["file_name"]: r["rows"] for r in hr.export_indicators(spark, scratch_dir).collect()}
    assert set(rows) == set(hr.EXPORT_FILES) and rows["absenteeism_by_department.csv"] == 0


def test_tables_can_be_written_again_after_their_catalog_entries_are_lost(spark):
    first = customers.segment_profile(spark, sf_dir("0.001"), table="rerun_scores").collect()
    create_table_if_missing(spark, "rerun_typed", spark.range(1).schema)
    spark.range(3).write.insertInto("rerun_typed")
    for name in ("rerun_scores", "rerun_scores_metrics", "rerun_typed"):
        spark.sql(f"DROP TABLE {name}")  # the files stay, as they do when a session without a lasting catalog ends
    create_table_if_missing(spark, "rerun_typed", spark.range(1).schema)
    assert spark.table("rerun_typed").count() == 0
    again = customers.segment_profile(spark, sf_dir("0.001"), table="rerun_scores").collect()
    assert len(first) == len(again) == 4
    assert sum(r["customers"] for r in again) == spark.table("rerun_scores").count()


def test_shop_reports_count_completed_orders_and_repeated_lines_once(spark):
    may, june = dt.datetime(2024, 5, 31, 23, 59), dt.datetime(2024, 6, 1)
    orders = spark.createDataFrame(
        [(1, 7, may, "COMPLETED"), (2, 7, june, "COMPLETED"), (3, 8, june, "CANCELLED"), (4, 8, june, "completed")],
        "order_id long, customer_id long, order_date timestamp_ntz, status string")
    money = "decimal(18,2)"
    items = spark.createDataFrame(
        [(1, 10, Decimal("2.00"), Decimal("5.00"))] * 2 + [(1, 11, Decimal("1.00"), Decimal("3.50")), (2, 10, Decimal("0.50"), Decimal("4.00")),
         (3, 11, Decimal("9.00"), Decimal("9.00")), (4, 11, Decimal("1.00"), Decimal("9.00"))],
        f"order_id long, product_id long, quantity {money}, unit_price {money}")
    products = spark.createDataFrame([(10, "tea", None, Decimal("2.50")), (11, "cup", "home", Decimal("10.00"))],
                                     f"product_id long, product_name string, category string, current_stock {money}")
    customers = spark.createDataFrame([(7, "Ada"), (8, "Bo")], "customer_id long, full_name string")
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert rows(ec.monthly_revenue(orders, items)) == [(dt.datetime(2024, 5, 1), Decimal("13.5000")), (dt.datetime(2024, 6, 1), Decimal("2.0000"))]
    assert rows(ec.top_products(items, products, orders)) == [(10, "tea", Decimal("12.0000")), (11, "cup", Decimal("3.5000"))]
    assert rows(ec.customer_ltv(customers, orders, items)) == [(7, "Ada", 2, Decimal("15.5000"))]
    # stock risk counts every order's lines: 2.5 of tea are not above the stock, 11 cups are
    assert rows(ec.stock_risk(products, items)) == [(11, "cup", "home", Decimal("10.00"), Decimal("11.00"))]
