"""Shop report jobs over a folder of raw Parquet tables, or its orders and lines as stored by ``shop_store``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricforge.operators import ecommerce as ec
from metricforge.plans.shop_store import ShopTables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.monthly_revenue(t.shop_orders, t.order_items)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.top_products(t.order_items, t.products, t.shop_orders)


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.customer_ltv(t.shop_customers, t.shop_orders, t.order_items)


def stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.stock_risk(t.products, t.order_items)


def stock_risk_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.stock_risk_windowed(t.products, t.order_items, t.shop_orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.customer_cohorts(t.shop_customers, t.shop_orders)


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.order_gaps(ShopTables(spark, data_dir).shop_orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.rfm_scores(t.shop_orders, t.order_items)


def distinct_buyers_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.distinct_buyers_monthly_approx(ShopTables(spark, data_dir).shop_orders)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.order_value_quantiles_approx(t.shop_orders, t.order_items)


def top_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.top_products_approx(ShopTables(spark, data_dir).order_items)


def payment_method_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ec.payment_method_monthly(ShopTables(spark, data_dir).payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.payment_reconciliation(t.shop_orders, t.order_items, t.payments)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.category_revenue_rollup(t.shop_orders, t.order_items, t.products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.top_products_per_category(t.shop_orders, t.order_items, t.products)


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.basket_pairs(t.shop_orders, t.order_items)


def refund_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return ec.refund_rate_monthly(t.shop_orders, t.order_items)
