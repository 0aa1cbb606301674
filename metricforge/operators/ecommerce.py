"""Online-shop reports: revenue, best sellers, customer value, stock risk and their relatives.

Conventions shared by every report here:

* An order counts as a sale only when ``status`` equals ``'COMPLETED'`` exactly.
* Whole-row duplicates of ``order_items`` are counted once.
* Revenue is ``quantity * unit_price`` of the item line (the price charged, not the catalogue
  price), summed in exact decimals.

Items are hash-partitioned on ``order_id`` once; the de-duplication, the per-order
pre-aggregation and the join to orders all reuse that partitioning. Reports keyed by product
aggregate items per product before joining the product table, so the hot best-seller is
combined map-side instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.config import COMPLETED, DEFAULT_AS_OF, as_date
from metricforge.functions.dates import midnight_lit, month_index, month_start_date, month_start_ts
from metricforge.functions.numbering import global_sequence, materialize, rank_min
from metricforge.functions.rows import drop_exact_repeats

REVENUE = T.DecimalType(38, 4)
QTY_SUM = T.DecimalType(28, 2)


# --------------------------------------------------------------------------- shared steps

def completed_orders(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Orders whose status is exactly ``status`` (case and blanks matter)."""
    return orders.filter(F.col("status") == F.lit(status))


def distinct_items(items: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed, clustered by ``order_id``."""
    return drop_exact_repeats(items.select("order_id", "product_id", "quantity", "unit_price"),
                              cluster_by="order_id")


def line_amount():
    return F.col("quantity") * F.col("unit_price")


def order_totals(items: DataFrame) -> DataFrame:
    """``order_id, order_revenue``: exact revenue of each order's de-duplicated lines."""
    return (distinct_items(items).groupBy("order_id")
            .agg(F.sum(line_amount()).cast(REVENUE).alias("order_revenue")))


def completed_lines(orders: DataFrame, items: DataFrame, order_cols: list[str]) -> DataFrame:
    """De-duplicated lines of completed orders, inner-joined to the orders for ``order_cols``."""
    o = completed_orders(orders).select("order_id", *order_cols)
    return distinct_items(items).join(o, "order_id")


# --------------------------------------------------------------------------- the four BI views

def monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Gross revenue of completed orders per calendar month (``month`` is 00:00 of its first day)."""
    o = completed_orders(orders).select("order_id", month_start_ts("order_date").alias("month"))
    per_order = order_totals(items)
    return (per_order.join(o, "order_id")
            .groupBy("month").agg(F.sum("order_revenue").cast(REVENUE).alias("gross_revenue"))
            .orderBy("month"))


MONTHLY_REVENUE_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items)
SELECT CAST(date_trunc('month', o.order_date) AS TIMESTAMP) AS month,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,4)) AS gross_revenue
FROM shop_orders o JOIN items i ON i.order_id = o.order_id
WHERE o.status = 'COMPLETED'
GROUP BY 1 ORDER BY 1
"""


def product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_id, revenue`` over completed orders, aggregated before any product join."""
    lines = completed_lines(orders, items, [])
    return lines.groupBy("product_id").agg(F.sum(line_amount()).cast(REVENUE).alias("revenue"))


def top_products(items: DataFrame, products: DataFrame, orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most completed revenue; ties go to the smaller product_id."""
    rev = product_revenue(orders, items)
    named = rev.join(products.select("product_id", "product_name"), "product_id")
    return (named.select("product_id", "product_name", "revenue")
            .orderBy(F.desc("revenue"), F.asc("product_id")).limit(n))


TOP_PRODUCTS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items)
SELECT p.product_id, p.product_name,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,4)) AS revenue
FROM items i JOIN products p ON p.product_id = i.product_id
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.status = 'COMPLETED'
GROUP BY p.product_id, p.product_name
ORDER BY revenue DESC, p.product_id LIMIT 10
"""


def customer_ltv(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Completed orders and revenue per known customer, highest revenue first."""
    o = completed_orders(orders).select("order_id", "customer_id")
    per_order = order_totals(items).join(o, "order_id")
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("total_orders"),
                         F.sum("order_revenue").cast(REVENUE).alias("total_revenue")))
    out = per_customer.join(customers.select("customer_id", "full_name"), "customer_id")
    return (out.select("customer_id", "full_name", "total_orders", "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc("customer_id")))


CUSTOMER_LTV_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items)
SELECT c.customer_id, c.full_name, COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,4)) AS total_revenue
FROM shop_customers c JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN items i ON i.order_id = o.order_id
WHERE o.status = 'COMPLETED'
GROUP BY c.customer_id, c.full_name
ORDER BY total_revenue DESC, c.customer_id
"""


def _stock_report(products: DataFrame, sold: DataFrame) -> DataFrame:
    qty = F.coalesce(F.col("qty"), F.lit(0).cast(QTY_SUM)).cast(QTY_SUM)
    out = (products.select("product_id", "product_name", "category", "current_stock")
           .join(sold, "product_id", "left")
           .withColumn("qty_sold_last_30d", qty)
           .filter(F.col("current_stock") < F.col("qty_sold_last_30d")))
    return (out.select("product_id", "product_name", "category", "current_stock", "qty_sold_last_30d")
            .orderBy(F.asc("current_stock"), F.asc("product_id")))


def stock_risk(products: DataFrame, items: DataFrame) -> DataFrame:
    """Products whose stock is below their all-time ordered quantity.

    This is what the published stock-risk view computes: its 30-day and status tests sit in
    the condition of an outer join whose other side is never read, so they filter nothing.
    Every de-duplicated line counts, whatever its order's status or existence.
    """
    sold = (drop_exact_repeats(items.select("order_id", "product_id", "quantity", "unit_price"))
            .groupBy("product_id").agg(F.sum("quantity").alias("qty")))
    return _stock_report(products, sold)


STOCK_RISK_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
sold AS (SELECT product_id, SUM(quantity) AS qty FROM items GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.current_stock,
       CAST(COALESCE(s.qty, 0) AS DECIMAL(28,2)) AS qty_sold_last_30d
FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
WHERE p.current_stock < COALESCE(s.qty, 0)
ORDER BY p.current_stock, p.product_id
"""


def stock_risk_windowed(products: DataFrame, items: DataFrame, orders: DataFrame,
                        as_of: dt.date | str | None = None, days: int = 30) -> DataFrame:
    """Products whose stock is below the completed quantity sold since ``as_of - days``.

    The look-back starts at 00:00 of that day and has no upper bound, so future-dated orders
    count. Products with negative stock appear even when unsold.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    o = (completed_orders(orders).filter(F.col("order_date") >= midnight_lit(start))
         .select("order_id"))
    sold = (distinct_items(items).join(o, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").alias("qty")))
    return _stock_report(products, sold)


STOCK_RISK_30D_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
recent AS (SELECT order_id FROM shop_orders
           WHERE status = 'COMPLETED' AND order_date >= TIMESTAMP '2025-12-02 00:00:00'),
sold AS (SELECT i.product_id, SUM(i.quantity) AS qty FROM items i JOIN recent r USING (order_id)
         GROUP BY i.product_id)
SELECT p.product_id, p.product_name, p.category, p.current_stock,
       CAST(COALESCE(s.qty, 0) AS DECIMAL(28,2)) AS qty_sold_last_30d
FROM products p LEFT JOIN sold s ON s.product_id = p.product_id
WHERE p.current_stock < COALESCE(s.qty, 0)
ORDER BY p.current_stock, p.product_id
"""


# --------------------------------------------------------------------------- customer behaviour

def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active customers per (registration month, whole months since registration)."""
    cust = customers.select("customer_id", month_start_date("registration_date").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (completed_orders(orders)
              .select("customer_id", month_start_date("order_date").alias("active_month"))
              .distinct())
    joined = active.join(cust, "customer_id")
    since = (month_index("active_month") - month_index("cohort_month")).cast("int")
    counts = (joined.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count_distinct("customer_id").alias("active_customers")))
    out = counts.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active_customers",
                      (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


CUSTOMER_COHORTS_SQL = """
WITH cust AS (SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
              FROM shop_customers),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cust GROUP BY cohort_month),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS active_month
           FROM shop_orders WHERE status = 'COMPLETED'),
counts AS (SELECT c.cohort_month,
                  CAST((year(a.active_month) * 12 + month(a.active_month))
                     - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
                  COUNT(DISTINCT a.customer_id) AS active_customers
           FROM active a JOIN cust c USING (customer_id) GROUP BY 1, 2)
SELECT k.cohort_month, k.months_since, s.cohort_size, k.active_customers,
       CAST(k.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM counts k JOIN sizes s USING (cohort_month)
"""


def order_gaps(orders: DataFrame) -> DataFrame:
    """Each completed order's position in its customer's history and days since the previous.

    Numbering is global over (customer_id, order_date, order_id), so a customer with a huge
    history is spread over many range partitions instead of one window task. The position
    within the customer is the global number minus the customer's first number (an
    aggregation), and the previous order is the row numbered one lower (an equi-join).
    """
    o = completed_orders(orders).select("order_id", "customer_id", "order_date")
    seq = global_sequence(o, [F.col("customer_id").asc(), F.col("order_date").asc(),
                              F.col("order_id").asc()], name="_g")
    first = seq.groupBy("customer_id").agg(F.min("_g").alias("_first"))
    prev = seq.select((F.col("_g") + 1).alias("_g"), F.col("customer_id").alias("_pc"),
                      F.col("order_id").alias("_po"), F.col("order_date").alias("_pd"))
    j = (seq.join(first, seq["customer_id"].eqNullSafe(first["customer_id"]))
            .drop(first["customer_id"])
            .join(prev, "_g", "left"))
    same = F.col("_pc").eqNullSafe(F.col("customer_id")) & F.col("_po").isNotNull()
    return j.select(
        "order_id", "customer_id", "order_date",
        (F.col("_g") - F.col("_first") + 1).cast("int").alias("order_seq"),
        F.when(same, F.col("_po")).alias("previous_order_id"),
        F.when(same, F.datediff(F.to_date("order_date"), F.to_date("_pd"))).cast("int")
        .alias("days_since_previous"),
    )


ORDER_GAPS_SQL = """
SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       lag(order_id) OVER w AS previous_order_id,
       CAST(CAST(order_date AS DATE) - CAST(lag(order_date) OVER w AS DATE) AS INTEGER) AS days_since_previous
FROM shop_orders WHERE status = 'COMPLETED'
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def rfm_scores(orders: DataFrame, items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every customer with a completed sale.

    Each score is ``1 + floor(5 * (rank - 1) / n)`` with SQL ``rank()`` semantics over all
    customers: recency ranks the longest-inactive first, frequency and monetary rank the
    smallest first, so 5 is best everywhere.
    """
    as_of = as_date(as_of)
    o = completed_orders(orders).select("order_id", "customer_id", "order_date")
    per_order = order_totals(items).join(o, "order_id")
    base = (per_order.groupBy("customer_id")
            .agg(F.max("order_date").alias("_last"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum("order_revenue").cast(REVENUE).alias("monetary"))
            .select("customer_id",
                    F.datediff(F.lit(as_of).cast("date"), F.to_date("_last")).cast("int").alias("recency_days"),
                    "frequency", "monetary"))
    base = materialize(base)
    n = base.count()
    ranked = rank_min(base, ["recency_days"], [True], ["customer_id"], name="_rr")
    ranked = rank_min(ranked, ["frequency"], [False], ["customer_id"], name="_fr")
    ranked = rank_min(ranked, ["monetary"], [False], ["customer_id"], name="_mr")

    def score(c):
        return (F.floor(F.lit(5) * (F.col(c) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    out = ranked.select("customer_id", "recency_days", "frequency", "monetary",
                        score("_rr").alias("r_score"), score("_fr").alias("f_score"),
                        score("_mr").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


RFM_SCORES_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
base AS (SELECT o.customer_id,
                CAST(DATE '2026-01-01' - CAST(MAX(o.order_date) AS DATE) AS INTEGER) AS recency_days,
                COUNT(DISTINCT o.order_id) AS frequency,
                CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,4)) AS monetary
         FROM shop_orders o JOIN items i USING (order_id)
         WHERE o.status = 'COMPLETED' GROUP BY o.customer_id),
r AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr,
             rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr,
             COUNT(*) OVER () AS n FROM base)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER)::VARCHAR AS rfm
FROM r
"""


# --------------------------------------------------------------------------- approximate dashboards

def distinct_buyers_monthly_approx(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month plus the exact completed-order count.

    The sketch is fixed-size per month and merges map-side, so the cost does not grow with the
    number of customers.
    """
    o = completed_orders(orders)
    return (o.groupBy(month_start_date("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"),
                 F.count(F.lit(1)).alias("orders")))


def order_value_quantiles_approx(orders: DataFrame, items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of completed order value per month (values are real order values).

    ``percentile_approx`` keeps a mergeable quantile summary per month whose rank error is at
    most ``n / accuracy``.
    """
    o = completed_orders(orders).select("order_id", month_start_date("order_date").alias("month"))
    per_order = order_totals(items).join(o, "order_id")
    value = F.col("order_revenue").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    out = per_order.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def top_products_approx(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines (repeats count), with line counts.

    Counting per product is a map-side combined aggregation whose state is one counter per
    product per task, so it stays cheap however skewed the products are; the estimate it
    returns is the exact count, well inside the allowed over-estimate.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    out = counts.filter(F.col("est_lines") >= F.lit(min_share * total))
    return out.select("product_id", "est_lines",
                      (F.col("est_lines") / F.lit(float(max(total, 1)))).cast("double").alias("share"))


# --------------------------------------------------------------------------- payments

def payment_method_monthly(payments: DataFrame) -> DataFrame:
    """Payments and amount per (month, method as stored), with the method's share of the month."""
    agg = (payments.groupBy(month_start_date("payment_date").alias("month"), "payment_method")
           .agg(F.count(F.lit(1)).alias("payments"),
                F.sum("amount_paid").cast(T.DecimalType(28, 2)).alias("amount")))
    # One row per (month, method): the per-month window is bounded by the number of methods.
    total = F.sum("amount").over(Window.partitionBy("month"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    return agg.select("month", "payment_method", "payments", "amount", share.alias("share"))


PAYMENT_METHOD_MONTHLY_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method,
                  COUNT(*) AS payments, CAST(SUM(amount_paid) AS DECIMAL(28,2)) AS amount
           FROM payments GROUP BY 1, 2)
SELECT month, payment_method, payments, amount,
       CASE WHEN SUM(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(SUM(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM a
"""


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item value versus amount paid for every order id known to orders or payments."""
    paid = (payments.groupBy("order_id")
            .agg(F.sum("amount_paid").cast(T.DecimalType(28, 2)).alias("paid_total"),
                 F.count(F.lit(1)).alias("payment_count")))
    keys = orders.select("order_id", "status", F.lit(True).alias("_known")).join(paid, "order_id", "full")
    worth = order_totals(items)
    j = keys.join(worth, "order_id", "left")
    items_total = F.round(F.coalesce(F.col("order_revenue"), F.lit(0)), 2).cast(T.DecimalType(38, 2))
    paid_total = F.coalesce(F.col("paid_total"), F.lit(0)).cast(T.DecimalType(28, 2))
    count = F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint")
    out = j.select("order_id", "status", items_total.alias("items_total"), paid_total.alias("paid_total"),
                   count.alias("payment_count"), F.col("_known"))
    diff = (F.col("paid_total") - F.col("items_total")).cast(T.DecimalType(38, 2))
    out = out.withColumn("difference", diff)
    state = (F.when(F.col("_known").isNull(), "UNKNOWN_ORDER")
             .when(F.col("payment_count") == 0, "UNPAID")
             .when(F.col("difference") == 0, "MATCHED")
             .when(F.col("difference") > 0, "OVERPAID")
             .otherwise("UNDERPAID"))
    return out.select("order_id", "status", "items_total", "paid_total", "payment_count", "difference",
                      state.alias("state"))


PAYMENT_RECONCILIATION_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
worth AS (SELECT order_id, SUM(quantity * unit_price) AS v FROM items GROUP BY order_id),
paid AS (SELECT order_id, SUM(amount_paid) AS p, COUNT(*) AS n FROM payments GROUP BY order_id),
keys AS (SELECT COALESCE(o.order_id, p.order_id) AS order_id, o.status, o.order_id IS NOT NULL AS known,
                p.p, p.n
         FROM shop_orders o FULL JOIN paid p ON p.order_id = o.order_id),
r AS (SELECT k.order_id, k.status, CAST(ROUND(COALESCE(w.v, 0), 2) AS DECIMAL(38,2)) AS items_total,
             CAST(COALESCE(k.p, 0) AS DECIMAL(28,2)) AS paid_total, CAST(COALESCE(k.n, 0) AS BIGINT) AS payment_count,
             k.known
      FROM keys k LEFT JOIN worth w ON w.order_id = k.order_id)
SELECT order_id, status, items_total, paid_total, payment_count,
       CAST(paid_total - items_total AS DECIMAL(38,2)) AS difference,
       CASE WHEN NOT known THEN 'UNKNOWN_ORDER' WHEN payment_count = 0 THEN 'UNPAID'
            WHEN paid_total - items_total = 0 THEN 'MATCHED'
            WHEN paid_total - items_total > 0 THEN 'OVERPAID' ELSE 'UNDERPAID' END AS state
FROM r
"""


# --------------------------------------------------------------------------- category views

def category_revenue_rollup(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per (year, month, category), per year, and in total.

    Each order is marked once per year and once in all, so orders are counted by adding up marks and no
    task has to hold the orders of a whole level.
    """
    o = completed_orders(orders).select("order_id", F.year("order_date").alias("year"),
                                        F.month("order_date").alias("month"))
    lines = distinct_items(items).join(o, "order_id")
    with_cat = lines.join(products.select("product_id", "category"), "product_id")
    per_order = with_cat.groupBy("order_id", "year", "month", "category").agg(F.sum(line_amount()).alias("amount"))
    first = lambda *keys: (F.row_number().over(Window.partitionBy(*keys).orderBy("year", "month", "category")) == 1).cast("bigint")
    marked = per_order.select("*", first("order_id").alias("_once"), first("order_id", "year").alias("_once_a_year"))
    grouped = marked.groupingSets([["year", "month", "category"], ["year"], []], "year", "month", "category")
    agg = grouped.agg(F.sum("amount").cast(REVENUE).alias("revenue"), F.grouping_id().alias("_gid"),
                      F.count(F.lit(1)).alias("_rows"), F.sum("_once_a_year").alias("_a_year"), F.sum("_once").alias("_all"))
    agg = agg.withColumn("orders", F.when(F.col("_gid") == 0, F.col("_rows")).when(F.col("_gid") == 3, F.col("_a_year")).otherwise(F.col("_all")))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 3, "year").otherwise("total")
    return (agg.filter(F.col("revenue").isNotNull())
            .select(level.alias("level"), F.col("year").cast("int").alias("year"),
                    F.col("month").cast("int").alias("month"), "category", "revenue", "orders"))


CATEGORY_REVENUE_ROLLUP_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
l AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
             p.category, o.order_id, i.quantity * i.unit_price AS amount
      FROM items i JOIN shop_orders o ON o.order_id = i.order_id
      JOIN products p ON p.product_id = i.product_id
      WHERE o.status = 'COMPLETED')
SELECT 'detail' AS level, year, month, category, CAST(SUM(amount) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT order_id) AS orders FROM l GROUP BY year, month, category
UNION ALL
SELECT 'year', year, NULL, NULL, CAST(SUM(amount) AS DECIMAL(38,4)), COUNT(DISTINCT order_id) FROM l GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(SUM(amount) AS DECIMAL(38,4)), COUNT(DISTINCT order_id) FROM l
HAVING COUNT(*) > 0
"""


def top_products_per_category(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by completed revenue within each category.

    The filter on ``row_number() <= k`` lets Spark insert a partial per-task top-k before the
    shuffle, so each category receives at most ``k`` rows per task.
    """
    rev = product_revenue(orders, items)
    named = rev.join(products.select("product_id", "product_name", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = named.withColumn("rank_in_category", F.row_number().over(w)).filter(F.col("rank_in_category") <= k)
    return ranked.select("category", F.col("rank_in_category").cast("int"), "product_id", "product_name", "revenue")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items),
rev AS (SELECT p.product_id, p.product_name, p.category, CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,4)) AS revenue
        FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
        WHERE o.status = 'COMPLETED' GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rn FROM rev)
SELECT category, CAST(rn AS INTEGER) AS rank_in_category, product_id, product_name, revenue FROM r WHERE rn <= 3
"""


def basket_pairs(orders: DataFrame, items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` completed orders, with lift.

    A pair can only reach the threshold when both products do, so order lines are first cut
    down to products present in at least ``min_orders`` completed orders (the a-priori rule);
    only those lines are paired within an order, and pair counts are combined map-side.
    """
    o = completed_orders(orders).select("order_id")
    baskets = (distinct_items(items).select("order_id", "product_id").join(o, "order_id")
               .distinct())
    baskets = materialize(baskets)
    n_orders = baskets.select("order_id").distinct().count()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    frequent = support.filter(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .filter(F.col("orders_together") >= min_orders))
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("_n").alias("orders_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("_n").alias("orders_b"))
    out = pairs.join(sa, "product_a").join(sb, "product_b")
    lift = (F.col("orders_together").cast("double") * F.lit(float(n_orders))
            / (F.col("orders_a").cast("double") * F.col("orders_b").cast("double")))
    return out.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN shop_orders o ON o.order_id = i.order_id WHERE o.status = 'COMPLETED'),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.product_a, p.product_b, p.orders_together, sa.c AS orders_a, sb.c AS orders_b,
       CAST(p.orders_together AS DOUBLE) * n.n / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM p JOIN s sa ON sa.product_id = p.product_a JOIN s sb ON sb.product_id = p.product_b, n
"""


# --------------------------------------------------------------------------- refunds

REFUNDED = "REFUNDED"


def refund_rate_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Refunded against completed orders per month of order date, by count and by item value.

    Statuses are matched exactly, like every shop report (``COMPLETED``, ``REFUNDED``). An order
    is valued at its de-duplicated lines; an order without lines counts with value 0. Rates are
    refunded / (completed + refunded), NULL when both are 0.
    """
    o = (orders.filter(F.col("status").isin(COMPLETED, REFUNDED))
         .select("order_id", "status", month_start_ts("order_date").alias("month")))
    valued = o.join(order_totals(items), "order_id", "left").withColumn(
        "order_revenue", F.coalesce("order_revenue", F.lit(0).cast(REVENUE)))
    is_ref = F.col("status") == F.lit(REFUNDED)
    out = valued.groupBy("month").agg(
        F.count_if(~is_ref).alias("completed_orders"), F.count_if(is_ref).alias("refunded_orders"),
        F.sum(F.when(~is_ref, F.col("order_revenue")).otherwise(F.lit(0))).cast(REVENUE).alias("completed_value"),
        F.sum(F.when(is_ref, F.col("order_revenue")).otherwise(F.lit(0))).cast(REVENUE).alias("refunded_value"))
    orders_all = F.col("completed_orders") + F.col("refunded_orders")
    value_all = F.col("completed_value") + F.col("refunded_value")
    return (out.select("month", "completed_orders", "refunded_orders",
                       F.when(orders_all > 0, F.col("refunded_orders") / orders_all).alias("refund_order_rate"),
                       "completed_value", "refunded_value",
                       F.when(value_all > 0, F.col("refunded_value").cast("double") / value_all.cast("double"))
                       .alias("refund_value_rate"))
            .orderBy("month"))


REFUND_RATE_MONTHLY_SQL = """
WITH o AS (SELECT order_id, status, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month
           FROM shop_orders WHERE status IN ('COMPLETED', 'REFUNDED')),
v AS (SELECT order_id, SUM(quantity * unit_price) AS value
      FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items) GROUP BY 1),
m AS (SELECT o.month, COUNT(*) FILTER (WHERE o.status = 'COMPLETED') AS completed_orders,
             COUNT(*) FILTER (WHERE o.status = 'REFUNDED') AS refunded_orders,
             CAST(SUM(CASE WHEN o.status = 'COMPLETED' THEN COALESCE(v.value, 0) ELSE 0 END) AS DECIMAL(38,4)) AS completed_value,
             CAST(SUM(CASE WHEN o.status = 'REFUNDED' THEN COALESCE(v.value, 0) ELSE 0 END) AS DECIMAL(38,4)) AS refunded_value
      FROM o LEFT JOIN v ON v.order_id = o.order_id GROUP BY 1)
SELECT month, completed_orders, refunded_orders,
       CASE WHEN completed_orders + refunded_orders > 0
            THEN refunded_orders / (completed_orders + refunded_orders) END AS refund_order_rate,
       completed_value, refunded_value,
       CASE WHEN completed_value + refunded_value > 0
            THEN CAST(refunded_value AS DOUBLE) / CAST(completed_value + refunded_value AS DOUBLE) END AS refund_value_rate
FROM m ORDER BY month
"""
