"""Sales and margin warehouse: point-in-time priced fact and the margin reports over it.

The fact prices every receipt line with the product version valid on its sale date, so a
later price change never rewrites history. The version lookup is an equi-join on the business
key with a date-range condition; the dimension side holds a handful of versions per key, so
Spark either broadcasts it (when its measured size is under the broadcast threshold) or
shuffles both sides on the key and lets adaptive execution split a hot key's partition.

Amounts are exact decimals rounded half away from zero to cents (Spark's ``round``):

* gross = quantity * list_price, discount = quantity * list_price * rate, cost = quantity * standard_cost
* net = gross - discount, margin = net - cost, margin_percent = 100 * margin / net to 2 decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricforge.config import as_date
from metricforge.functions.dates import minus_months, month_start_date
from metricforge.functions.numbering import global_sequence
from metricforge.functions.rows import newest_per_key
from metricforge.operators.dimensions import SCD2_CUSTOMER_SQL, SCD2_PRODUCT_SQL

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
PERCENT = T.DecimalType(5, 2)
_PRODUCT_EXACT = T.DecimalType(28, 6)  # quantity(18,2) * price(18,4) is exact at scale 6

RECEIPT_COLS = ["line_id", "order_ref", "sale_ts", "ingested_at", "store_id", "product_id",
                "customer_id", "quantity", "discount_rate"]


# --------------------------------------------------------------------------- receipt lines

def latest_deliveries(receipt_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: the delivery with the greatest ``ingested_at``.

    Deliveries equal in (line_id, ingested_at) are copies, so the choice is unambiguous.
    A per-key max of a struct, combined map-side, instead of a window.
    """
    return newest_per_key(receipt_lines.select(*RECEIPT_COLS), ["line_id"], ["ingested_at"])


def date_id(c) -> F.Column:
    d = F.col(c) if isinstance(c, str) else c
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def _valid_on(day: F.Column, valid_from: F.Column, valid_to: F.Column) -> F.Column:
    return (valid_from <= day) & (valid_to.isNull() | (day <= valid_to))


def lines_with_versions(receipt_lines: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                        dim_customer: DataFrame | None) -> DataFrame:
    """Latest delivery of every line with its store, product and customer versions: all that ``with_amounts`` needs.

    All lines are kept; ``store_sk`` / ``product_sk`` are NULL where no store or valid product
    version exists, and ``customer_sk`` where the customer is anonymous or has no valid version.
    Without ``dim_customer`` no customer is looked up and all customer columns but the reference are NULL.
    """
    lines = latest_deliveries(receipt_lines).withColumn("sale_date", F.to_date("sale_ts"))
    stores = dim_store.select("store_sk", F.col("store_id").alias("_s_id"))
    prod = dim_product.select("product_sk", F.col("product_id").alias("_p_id"),
                              F.col("valid_from").alias("product_valid_from"),
                              F.col("valid_to").alias("_p_to"), "list_price", "standard_cost")
    j = lines.join(stores, lines["store_id"] == stores["_s_id"], "left")
    j = j.join(prod, (j["product_id"] == prod["_p_id"])
               & _valid_on(j["sale_date"], prod["product_valid_from"], prod["_p_to"]), "left")
    if dim_customer is None:
        j = j.withColumns({"customer_sk": F.lit(None).cast("long"), "customer_valid_from": F.lit(None).cast("date")})
    else:
        cust = dim_customer.select("customer_sk", F.col("customer_id").alias("_c_id"),
                                   F.col("valid_from").alias("customer_valid_from"),
                                   F.col("valid_to").alias("_c_to"))
        j = j.join(cust, (j["customer_id"] == cust["_c_id"])
                   & _valid_on(j["sale_date"], cust["customer_valid_from"], cust["_c_to"]), "left")
    return j.select("line_id", "order_ref", "sale_date", "ingested_at", "store_sk", "store_id", "product_sk", "product_id",
                    "product_valid_from", "customer_sk", "customer_id", "customer_valid_from", "quantity", "discount_rate",
                    "list_price", "standard_cost")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Lines with versions and their amounts, which are computed where a product version with both prices exists."""
    rate = F.coalesce(F.col("discount_rate"), F.lit(0).cast("decimal(4,2)"))
    qp = (F.col("quantity") * F.col("list_price")).cast(_PRODUCT_EXACT)
    gross = F.round(qp, 2).cast(MONEY)
    discount = F.round(qp * rate, 2).cast(MONEY)
    cost = F.round((F.col("quantity") * F.col("standard_cost")).cast(_PRODUCT_EXACT), 2).cast(MONEY)
    j = lines.withColumns({"gross_amount": gross, "discount_amount": discount, "cost_amount": cost})
    j = j.withColumn("net_amount", (F.col("gross_amount") - F.col("discount_amount")).cast(MONEY))
    j = j.withColumn("margin_amount", (F.col("net_amount") - F.col("cost_amount")).cast(MONEY))
    pct = F.round(F.try_divide(F.col("margin_amount") * 100, F.col("net_amount")).cast("decimal(38,10)"), 2)
    j = j.withColumn("margin_percent",
                     F.when((F.col("net_amount") != 0) & (F.abs(pct) < 1000), pct.cast(PERCENT)))
    known_customer = F.col("customer_sk").isNotNull()
    return j.select(
        "line_id", "order_ref", "sale_date", "ingested_at", "store_sk", "store_id", "product_sk",
        "product_id", "product_valid_from", "customer_sk",
        F.when(known_customer, F.col("customer_id")).alias("customer_id"),
        F.when(known_customer, F.col("customer_valid_from")).alias("customer_valid_from"),
        F.col("customer_id").alias("customer_ref"), "quantity", "discount_rate", "list_price",
        "standard_cost", "gross_amount", "discount_amount", "net_amount", "cost_amount",
        "margin_amount", "margin_percent")


def priced_lines(receipt_lines: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                 dim_customer: DataFrame | None) -> DataFrame:
    """Latest delivery of every line with its store, product and customer versions and its amounts."""
    return with_amounts(lines_with_versions(receipt_lines, dim_store, dim_product, dim_customer))


def _is_priceable() -> F.Column:
    return (F.col("store_sk").isNotNull() & F.col("product_sk").isNotNull()
            & F.col("list_price").isNotNull() & F.col("standard_cost").isNotNull())


def quarantined_lines(priced: DataFrame) -> DataFrame:
    """Lines that cannot enter the fact, with the reason."""
    reason = (F.when(F.col("store_sk").isNull(), "no_store")
              .when(F.col("product_sk").isNull(), "no_product_version")
              .otherwise("no_price"))
    return (priced.filter(~_is_priceable())
            .select("line_id", "order_ref", "sale_date", "store_id", "product_id",
                    F.col("customer_ref").alias("customer_id"), "quantity", "discount_rate",
                    "ingested_at", reason.alias("reason")))


FACT_COLS = ["sales_id", "date_id", "product_id", "product_valid_from", "customer_id",
             "customer_valid_from", "store_id", "order_id", "quantity", "gross_amount",
             "discount_amount", "net_amount", "cost_amount", "margin_amount", "margin_percent"]


def fact_rows(priced: DataFrame) -> DataFrame:
    """Fact lines with both the surrogate keys and the natural keys of their versions."""
    return (priced.filter(_is_priceable())
            .select(F.col("line_id").alias("sales_id"), date_id("sale_date").alias("date_id"),
                    "sale_date", "product_sk", "store_sk", "customer_sk", "product_id",
                    "product_valid_from", "customer_id", "customer_valid_from", "store_id",
                    F.col("order_ref").alias("order_id"), "quantity", "gross_amount",
                    "discount_amount", "net_amount", "cost_amount", "margin_amount",
                    "margin_percent"))


def stored_fact(facts: DataFrame) -> DataFrame:
    """The fact table as stored: surrogate keys of the dimensions, no natural keys, and the time of loading."""
    return facts.select("sales_id", "date_id", "product_sk", "customer_sk", "store_sk", "order_id",
                        "quantity", "gross_amount", "discount_amount", "net_amount", "cost_amount",
                        "margin_amount", "margin_percent", F.localtimestamp().alias("created_at"),
                        F.localtimestamp().alias("updated_at"))


def unresolved_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> dict[str, int]:
    """Per surrogate key column of ``fact``, the lines whose key its dimension lacks.

    NULL counts as lacking, except for ``customer_sk``: anonymous sales have none. Lines are counted
    per key before the keys are looked up.
    """
    out = {}
    for key, dimension in dimensions.items():
        used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        if key == "customer_sk":
            used = used.filter(F.col(key).isNotNull())
        out[key] = used.join(dimension.select(key), key, "left_anti").agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    return out


def fact_sales(facts: DataFrame) -> DataFrame:
    """The fact as business keys: each line names its product and customer versions by valid_from."""
    return facts.select(*FACT_COLS)


# --------------------------------------------------------------------------- margin reports

#: What the monthly reports add up: lines, amounts and the margin percentages of the lines that have one.
TOTALS = {"lines": "bigint", "net_amount": "decimal(38,2)", "margin_amount": "decimal(38,2)",
          "percent_sum": "decimal(38,2)", "percent_lines": "bigint"}


def monthly_totals(facts: DataFrame, key: str) -> DataFrame:
    """The sums of the fact per ``key`` and sale month, from which the monthly reports are made.

    ``key`` is a surrogate key, so the totals hold when the attributes of a store or product are corrected.
    """
    sums = {"lines": F.count(F.lit(1)), "net_amount": F.sum("net_amount"), "margin_amount": F.sum("margin_amount"),
            "percent_sum": F.coalesce(F.sum("margin_percent"), F.lit(0)), "percent_lines": F.count("margin_percent")}
    return (facts.groupBy(key, F.trunc("sale_date", "month").alias("sale_month"))
            .agg(*[sums[name].cast(kind).alias(name) for name, kind in TOTALS.items()]))


def updated_totals(totals: DataFrame, old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``totals`` after the fact lines ``old`` were replaced by ``new``; no other lines are read."""
    taken = monthly_totals(old, key).select(key, "sale_month", *[(-F.col(name)).alias(name) for name in TOTALS])
    together = totals.unionByName(taken).unionByName(monthly_totals(new, key)).groupBy(key, "sale_month")
    return together.agg(*[F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()]).filter("lines > 0")


def _ym(totals: DataFrame) -> DataFrame:
    return totals.withColumns({"year": F.year("sale_month").cast("int"),
                               "month": F.month("sale_month").cast("int")})


def margin_by_product_month(totals: DataFrame, dim_product: DataFrame, versions: str = "current") -> DataFrame:
    """Monthly net revenue, margin and mean line margin percent per product attributes.

    ``versions="current"`` joins each line to the version it points to and keeps current
    versions only, so lines sold under a closed version drop out (the warehouse query's
    behaviour). ``versions="all"`` keeps every line under the attributes it was sold with.
    ``totals`` are those per ``product_sk``.
    """
    dim = dim_product.select("product_sk", "category", "brand", "product_name", "is_current")
    if versions == "current":
        dim = dim.filter("is_current")
    elif versions != "all":
        raise ValueError("versions must be 'current' or 'all'")
    j = _ym(totals).join(dim, "product_sk")
    mean = F.when(F.sum("percent_lines") > 0,
                  # narrow types leave the quotient 15 decimals, so that only the last step rounds
                  F.round(F.sum("percent_sum").cast("decimal(20,2)") / F.sum("percent_lines").cast("decimal(12,0)"), 6))
    out = (j.groupBy("year", "month", "category", "brand", "product_name")
           .agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
                F.sum("margin_amount").cast(MONEY_SUM).alias("margin_value"),
                mean.cast(T.DecimalType(9, 6)).alias("avg_margin_percent")))
    return out.orderBy("year", "month", F.col("category").asc_nulls_last(),
                       F.col("brand").asc_nulls_last(), F.col("product_name").asc_nulls_last())


MARGIN_BY_PRODUCT_MONTH_TEMPLATE = """
SELECT CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       p.category, p.brand, p.product_name,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(f.margin_amount) AS DECIMAL(28,2)) AS margin_value,
       CAST(ROUND(AVG(CAST(f.margin_percent AS DECIMAL(18,8))), 6) AS DECIMAL(9,6)) AS avg_margin_percent
FROM fact f JOIN dim_product p ON p.product_id = f.product_id AND p.valid_from = f.product_valid_from
{where}
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2, 3 NULLS LAST, 4 NULLS LAST, 5 NULLS LAST
"""


def channel_mix(totals: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Monthly net revenue and margin per store channel (NULL channel is its own group), from totals per ``store_sk``."""
    j = _ym(totals).join(dim_store.select("store_sk", "channel"), "store_sk")
    out = j.groupBy("channel", "year", "month").agg(
        F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("margin_amount").cast(MONEY_SUM).alias("margin_value"))
    return out.orderBy("year", "month", F.col("channel").asc_nulls_last())


CHANNEL_MIX_SQL_BODY = """
SELECT s.channel, CAST(year(f.sale_date) AS INTEGER) AS year, CAST(month(f.sale_date) AS INTEGER) AS month,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(f.margin_amount) AS DECIMAL(28,2)) AS margin_value
FROM fact f JOIN stores s ON s.store_id = f.store_id
GROUP BY 1, 2, 3
"""


def store_daily_revenue(facts: DataFrame) -> DataFrame:
    """Net revenue, margin and line count per store and sale day, with month-to-date totals.

    Lines are summed per store and day first (partial aggregation before the shuffle), so the
    running-total window sorts one row per store and day: a store holding a large share of all
    lines still adds at most 31 rows to each of its month partitions.
    """
    daily = (facts.groupBy("store_id", "sale_date")
             .agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_revenue"),
                  F.sum("margin_amount").cast(MONEY_SUM).alias("margin_value"),
                  F.count(F.lit(1)).alias("line_count")))
    to_date = (Window.partitionBy("store_id", F.trunc("sale_date", "month")).orderBy("sale_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = daily.select("store_id", "sale_date", "net_revenue", "margin_value", "line_count",
                       F.sum("net_revenue").over(to_date).cast(MONEY_SUM).alias("month_to_date_net"))
    return out.orderBy("store_id", "sale_date")


def daily_comparison(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Store figures per sale day from two versions of the fact, side by side; ``matches`` is true where they agree.

    A side without lines that day has 0. The month-to-date total is that of ``merged``.
    """
    names = ["lines", "net_revenue", "margin_value"]

    def daily(facts: DataFrame, prefix: str = "") -> DataFrame:
        return facts.groupBy("store_id", "sale_date").agg(
            F.count(F.lit(1)).alias(prefix + names[0]), F.sum("net_amount").cast(MONEY_SUM).alias(prefix + names[1]),
            F.sum("margin_amount").cast(MONEY_SUM).alias(prefix + names[2]))

    both = daily(merged).join(daily(rebuilt, "rebuilt_"), ["store_id", "sale_date"], "full").fillna(0)
    to_date = (Window.partitionBy("store_id", F.trunc("sale_date", "month")).orderBy("sale_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matches = F.lit(True)
    for name in names:
        matches &= F.col(name) == F.col(f"rebuilt_{name}")
    return both.select("store_id", "sale_date", *names,
                       F.sum("net_revenue").over(to_date).cast(T.DecimalType(38, 2)).alias("month_to_date_net"),
                       *[f"rebuilt_{name}" for name in names], matches.alias("matches"))


STORE_DAILY_REVENUE_BODY = """
, daily AS (
  SELECT f.store_id, f.sale_date, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
         CAST(SUM(f.margin_amount) AS DECIMAL(28,2)) AS margin_value, COUNT(*) AS line_count
  FROM fact f GROUP BY 1, 2)
SELECT d.store_id, d.sale_date, d.net_revenue, d.margin_value, d.line_count,
       (SELECT CAST(SUM(e.net_revenue) AS DECIMAL(28,2)) FROM daily e
         WHERE e.store_id = d.store_id AND date_trunc('month', e.sale_date) = date_trunc('month', d.sale_date)
           AND e.sale_date <= d.sale_date) AS month_to_date_net
FROM daily d ORDER BY 1, 2
"""


def look_back_start(as_of, months: int = 12) -> dt.date:
    return minus_months(as_date(as_of), months)


def top_customers_margin(facts: DataFrame, dim_customer: DataFrame, as_of=None, months: int = 12,
                         n: int = 20) -> DataFrame:
    """The ``n`` customers with most margin since ``as_of`` minus ``months`` (no upper bound).

    Only lines pointing at a current customer version count. Margin is summed per customer
    version first, so the top-n sort runs on one row per customer.
    """
    start = look_back_start(as_of, months)
    per_version = (facts.filter((F.col("sale_date") >= F.lit(start)) & F.col("customer_sk").isNotNull())
                   .groupBy("customer_sk").agg(F.sum("margin_amount").alias("_m")))
    cur = dim_customer.filter("is_current").select("customer_sk", "customer_id", "customer_name", "segment")
    out = (per_version.join(cur, "customer_sk")
           .groupBy("customer_id", "customer_name", "segment")
           .agg(F.sum("_m").cast(MONEY_SUM).alias("total_margin")))
    return out.orderBy(F.desc("total_margin"), F.asc("customer_id")).limit(n)


TOP_CUSTOMERS_MARGIN_12M_BODY = """
SELECT c.customer_id, c.customer_name, c.segment, CAST(SUM(f.margin_amount) AS DECIMAL(28,2)) AS total_margin
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id AND c.valid_from = f.customer_valid_from
WHERE c.is_current AND f.sale_date >= DATE '2025-01-01'
GROUP BY 1, 2, 3 ORDER BY total_margin DESC, c.customer_id LIMIT 20
"""


def margin_trend(mix: DataFrame) -> DataFrame:
    """Share, rank, previous-month change, year-to-date and 3-month mean per channel and month.

    Runs on the monthly channel totals (channels x months rows), so the per-channel windows
    are small. Calendar neighbours are found with range frames on a month index, so a month
    missing for a channel yields NULL rather than the row before it.
    """
    m = mix.withColumn("_mi", F.col("year") * 12 + F.col("month") - 1)
    month_w = Window.partitionBy("year", "month")
    by_channel = Window.partitionBy("channel").orderBy("_mi")
    total = F.sum("net_revenue").over(month_w)
    prev = F.sum("net_revenue").over(by_channel.rangeBetween(-1, -1))
    ytd = F.sum("net_revenue").over(Window.partitionBy("channel", "year").orderBy("month")
                                    .rangeBetween(Window.unboundedPreceding, 0))
    avg3 = F.avg("net_revenue").over(by_channel.rangeBetween(-2, 0))
    out = m.select(
        "channel", "year", "month", "net_revenue",
        F.when(total != 0, F.col("net_revenue").cast("double") / total.cast("double")).alias("share_of_month"),
        F.rank().over(month_w.orderBy(F.desc("net_revenue"))).cast("int").alias("rank_in_month"),
        prev.cast(MONEY_SUM).alias("prev_month_net"),
        (F.col("net_revenue") - prev).cast(T.DecimalType(29, 2)).alias("change_vs_prev"),
        ytd.cast(T.DecimalType(38, 2)).alias("ytd_net"),
        F.round(avg3, 6).cast(T.DecimalType(32, 6)).alias("avg_3m_net"))
    return out.orderBy("year", "month", F.col("channel").asc_nulls_last())


MARGIN_TREND_BODY = """
SELECT m.channel, m.year, m.month, m.net_revenue,
       CASE WHEN SUM(m.net_revenue) OVER (PARTITION BY m.year, m.month) <> 0
            THEN CAST(m.net_revenue AS DOUBLE) / CAST(SUM(m.net_revenue) OVER (PARTITION BY m.year, m.month) AS DOUBLE) END
            AS share_of_month,
       CAST(rank() OVER (PARTITION BY m.year, m.month ORDER BY m.net_revenue DESC) AS INTEGER) AS rank_in_month,
       p.net_revenue AS prev_month_net,
       CAST(m.net_revenue - p.net_revenue AS DECIMAL(29,2)) AS change_vs_prev,
       CAST((SELECT SUM(y.net_revenue) FROM mix y WHERE y.channel IS NOT DISTINCT FROM m.channel
             AND y.year = m.year AND y.month <= m.month) AS DECIMAL(38,2)) AS ytd_net,
       CAST(ROUND((SELECT AVG(y.net_revenue) FROM mix y WHERE y.channel IS NOT DISTINCT FROM m.channel
             AND y.year * 12 + y.month BETWEEN m.year * 12 + m.month - 2 AND m.year * 12 + m.month), 6)
            AS DECIMAL(32,6)) AS avg_3m_net
FROM mix m LEFT JOIN mix p ON p.channel IS NOT DISTINCT FROM m.channel
     AND p.year * 12 + p.month = m.year * 12 + m.month - 1
"""


def category_brand_rollup(totals: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Net revenue and margin per (category, brand), per category, and in total.

    Uses the product version valid at each sale. ``rollup`` computes all three levels from
    one pre-aggregated pass; ``grouping_id`` tells a subtotal row from a NULL value.
    """
    per_version = totals.groupBy("product_sk").agg(
        F.sum("lines").alias("_n"), F.sum("net_amount").alias("_net"), F.sum("margin_amount").alias("_m"))
    j = per_version.join(dim_product.select("product_sk", "category", "brand"), "product_sk")
    r = j.rollup("category", "brand").agg(
        F.grouping_id().alias("_g"), F.sum("_n").cast("bigint").alias("lines"),
        F.sum("_net").cast(MONEY_SUM).alias("net_revenue"), F.sum("_m").cast(MONEY_SUM).alias("margin_value"))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    ratio = F.when(F.col("net_revenue") != 0,
                   F.col("margin_value").cast("double") / F.col("net_revenue").cast("double"))
    return r.select(level.alias("level"), "category", "brand", "lines", "net_revenue", "margin_value",
                    ratio.alias("margin_ratio"))


CATEGORY_BRAND_ROLLUP_BODY = """
SELECT CASE GROUPING(p.category, p.brand) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       p.category, p.brand, COUNT(*) AS lines,
       CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(SUM(f.margin_amount) AS DECIMAL(28,2)) AS margin_value,
       CASE WHEN SUM(f.net_amount) <> 0 THEN CAST(SUM(f.margin_amount) AS DOUBLE) / CAST(SUM(f.net_amount) AS DOUBLE) END
            AS margin_ratio
FROM fact f JOIN dim_product p ON p.product_id = f.product_id AND p.valid_from = f.product_valid_from
GROUP BY ROLLUP (p.category, p.brand)
"""


def store_rank_in_region(totals: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Monthly net revenue per store, ranked within its region (NULL region is one region).

    The rank window is partitioned by (region, year, month), so each partition holds at
    most the stores of one region.
    """
    per_store = _ym(totals).select("store_sk", "year", "month", F.col("net_amount").cast(MONEY_SUM).alias("net_revenue"))
    j = per_store.join(dim_store.select("store_sk", "store_id", "region"), "store_sk")
    w = Window.partitionBy("region", "year", "month")
    return j.select("store_id", "region", "year", "month", "net_revenue",
                    F.rank().over(w.orderBy(F.desc("net_revenue"))).cast("int").alias("rank_in_region"),
                    F.count(F.lit(1)).over(w).cast("bigint").alias("stores_in_region"))


STORE_RANK_IN_REGION_BODY = """
, s AS (SELECT f.store_id, st.region, CAST(year(f.sale_date) AS INTEGER) AS year,
                  CAST(month(f.sale_date) AS INTEGER) AS month, CAST(SUM(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
           FROM fact f JOIN stores st ON st.store_id = f.store_id GROUP BY 1, 2, 3, 4)
SELECT store_id, region, year, month, net_revenue,
       CAST(rank() OVER (PARTITION BY region, year, month ORDER BY net_revenue DESC) AS INTEGER) AS rank_in_region,
       COUNT(*) OVER (PARTITION BY region, year, month) AS stores_in_region
FROM s
"""


def customer_margin_deciles(facts: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Ten equal-sized bands of customers by margin since ``as_of`` minus ``months``.

    Position p of n (margin descending, customer_id ascending) gives decile
    1 + floor(10 (p - 1) / n). Positions come from a range-partitioned global numbering,
    not a single-partition window.
    """
    start = look_back_start(as_of, months)
    per_customer = (facts.filter((F.col("sale_date") >= F.lit(start)) & F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("margin_amount").cast(MONEY_SUM).alias("total_margin")))
    numbered = global_sequence(per_customer, [F.desc("total_margin"), F.asc("customer_id")], name="_p")
    n = max(1, numbered.count())  # the numbered rows are checkpointed, so this is a cheap scan
    decile = (F.lit(1) + F.floor(F.lit(10) * (F.col("_p") - 1) / F.lit(n))).cast("int")
    return numbered.select("customer_id", "total_margin", decile.alias("decile"))


CUSTOMER_MARGIN_DECILES_BODY = """
, c AS (SELECT customer_id, CAST(SUM(margin_amount) AS DECIMAL(28,2)) AS total_margin FROM fact
           WHERE customer_id IS NOT NULL AND sale_date >= DATE '2025-01-01' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total_margin DESC, customer_id) AS p, COUNT(*) OVER () AS n FROM c)
SELECT customer_id, total_margin, CAST(1 + floor(10 * (p - 1) / n) AS INTEGER) AS decile FROM r
"""


def returns_rate(receipt_lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Sold and returned quantity per store and month over the latest delivery of every line."""
    lines = latest_deliveries(receipt_lines)
    q = F.col("quantity")
    per = (lines.groupBy("store_id", month_start_date("sale_ts").alias("month"))
           .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast(MONEY_SUM).alias("sold_qty"),
                F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast(MONEY_SUM).alias("returned_qty")))
    ch = stores.groupBy("store_id").agg(F.max("channel").alias("channel"))
    out = per.join(ch, "store_id", "left")
    rate = F.when(F.col("sold_qty") != 0, F.col("returned_qty").cast("double") / F.col("sold_qty").cast("double"))
    return out.select("store_id", "channel", "month", "sold_qty", "returned_qty", rate.alias("return_rate"))


RETURNS_RATE_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
                          FROM receipt_lines) WHERE rn = 1),
p AS (SELECT store_id, CAST(date_trunc('month', sale_ts) AS DATE) AS month,
             CAST(COALESCE(SUM(CASE WHEN quantity > 0 THEN quantity END), 0) AS DECIMAL(28,2)) AS sold_qty,
             CAST(COALESCE(SUM(CASE WHEN quantity < 0 THEN -quantity END), 0) AS DECIMAL(28,2)) AS returned_qty
      FROM l GROUP BY 1, 2)
SELECT p.store_id, s.channel, p.month, p.sold_qty, p.returned_qty,
       CASE WHEN p.sold_qty <> 0 THEN CAST(p.returned_qty AS DOUBLE) / CAST(p.sold_qty AS DOUBLE) END AS return_rate
FROM p LEFT JOIN stores s ON s.store_id = p.store_id
"""


def receipt_audit(receipt_lines: DataFrame, stores: DataFrame, product_feed: DataFrame,
                  customer_feed: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Counts of delivery-quality problems, one row per check.

    Deliveries equal in (line_id, ingested_at) are copies. One pass counts them and finds each
    line's latest delivery; references are resolved with left joins against the distinct keys of
    the master tables, so no master table is ever collected.
    """
    values = [c for c in RECEIPT_COLS if c not in ("line_id", "ingested_at")]
    deliveries = (receipt_lines.groupBy("line_id", "ingested_at")
                  .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*values)).alias("_v")))
    latest = (deliveries.groupBy("line_id")
              .agg(F.sum(F.col("_n") - 1).alias("_copies"), F.count(F.lit(1)).alias("_distinct"),
                   F.max(F.struct("ingested_at", "_v")).alias("_best"))
              .select("line_id", "_copies", "_distinct", "_best.ingested_at", "_best._v.*")
              .withColumn("sale_date", F.to_date("sale_ts")))
    known_store = stores.select(F.col("store_id").alias("_st")).distinct()
    known_product = product_feed.select(F.col("product_id").alias("_pf")).distinct()
    known_customer = customer_feed.select(F.col("customer_id").alias("_cf")).distinct()
    versions = dim_product.select(F.col("product_id").alias("_pv"), F.col("valid_from").alias("_vf"),
                                  F.col("valid_to").alias("_vt"))
    with_version = (latest.join(versions, (latest["product_id"] == versions["_pv"])
                                & _valid_on(latest["sale_date"], versions["_vf"], versions["_vt"]), "left")
                    .select(*latest.columns, F.col("_pv").isNotNull().alias("_has_version")))
    j = (with_version.join(known_store, with_version["store_id"] == known_store["_st"], "left")
         .join(known_product, F.col("product_id") == known_product["_pf"], "left")
         .join(known_customer, F.col("customer_id") == known_customer["_cf"], "left"))
    per_line = j.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("redelivered"),
        F.count_if(F.col("_distinct") >= 2).alias("corrected"),
        F.count_if(F.col("ingested_at") > F.col("sale_ts") + F.expr("INTERVAL 1 DAY")).alias("late"),
        F.count_if(F.col("_st").isNull()).alias("unknown_store"),
        F.count_if(F.col("_pf").isNull()).alias("unknown_product"),
        F.count_if(F.col("_pf").isNotNull() & ~F.col("_has_version")).alias("no_product_version"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("_cf").isNull()).alias("unknown_customer"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"))
    return _audit_rows(per_line)


def load_outcomes(receipt_lines: DataFrame, stores: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What became of every delivered row: one row per delivery and outcome, with the ``rows`` it stands for.

    The first that applies: ``REPEAT`` (a further copy of a delivery), ``SUPERSEDED`` (the line has a
    later delivery), ``NO_STORE``, ``NO_PRODUCT_VERSION``, ``NO_PRICE`` or ``LOADED``. A delivery
    without a time counts as the earliest of its line.
    """
    values = ["order_ref", "sale_ts", "store_id", "product_id", "customer_id", "quantity", "discount_rate"]
    d = (receipt_lines.groupBy("line_id", "ingested_at")
         .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*values)).alias("_v"))
         .select("line_id", "ingested_at", "_n", "_v.*"))
    newest = F.max("ingested_at").over(Window.partitionBy("line_id"))  # a few deliveries for each line
    d = d.withColumn("_old", ~F.col("ingested_at").eqNullSafe(newest)).withColumn("_day", F.to_date("sale_ts"))
    known = stores.select(F.col("store_id").alias("_st")).distinct()
    versions = dim_product.select(F.col("product_id").alias("_p"), F.col("valid_from").alias("_vf"),
                                  F.col("valid_to").alias("_vt"), "list_price", "standard_cost")
    j = (d.join(known, F.col("store_id") == F.col("_st"), "left")
         .join(versions, (F.col("product_id") == F.col("_p"))
               & _valid_on(F.col("_day"), F.col("_vf"), F.col("_vt")), "left"))
    outcome = (F.when(F.col("_old"), "SUPERSEDED").when(F.col("_st").isNull(), "NO_STORE")
               .when(F.col("_p").isNull(), "NO_PRODUCT_VERSION")
               .when(F.col("list_price").isNull() | F.col("standard_cost").isNull(), "NO_PRICE").otherwise("LOADED"))
    kinds = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("bigint").alias("rows")),
                    F.struct(F.lit("REPEAT").alias("outcome"), (F.col("_n") - 1).alias("rows")))
    return j.select("line_id", "ingested_at", *values, F.inline(kinds)).filter("rows > 0")


def load_reconciliation(outcomes: DataFrame) -> DataFrame:
    """Delivered rows and their quantity per delivery day and outcome."""
    return (outcomes.groupBy(F.to_date("ingested_at").alias("delivery_date"), "outcome")
            .agg(F.sum("rows").alias("deliveries"), F.sum(F.col("quantity") * F.col("rows")).cast(MONEY_SUM).alias("quantity")))


LOAD_RECONCILIATION_SQL = """
WITH dim_product AS (""" + SCD2_PRODUCT_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY line_id, ingested_at) AS copy,
             MAX(ingested_at) OVER (PARTITION BY line_id) AS newest FROM receipt_lines),
o AS (SELECT r.*, CASE WHEN copy > 1 THEN 'REPEAT'
                       WHEN ingested_at IS DISTINCT FROM newest THEN 'SUPERSEDED'
                       WHEN NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = r.store_id) THEN 'NO_STORE'
                       WHEN p.product_id IS NULL THEN 'NO_PRODUCT_VERSION'
                       WHEN p.list_price IS NULL OR p.standard_cost IS NULL THEN 'NO_PRICE'
                       ELSE 'LOADED' END AS outcome
      FROM r LEFT JOIN dim_product p ON p.product_id = r.product_id AND p.valid_from <= CAST(r.sale_ts AS DATE)
           AND (p.valid_to IS NULL OR CAST(r.sale_ts AS DATE) <= p.valid_to))
SELECT CAST(ingested_at AS DATE) AS delivery_date, outcome, COUNT(*) AS deliveries,
       CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity
FROM o GROUP BY 1, 2
"""


def _audit_rows(totals: DataFrame) -> DataFrame:
    """Turn a one-row frame of named counts into (check_name, violations) rows."""
    pairs = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in totals.columns)
    return totals.selectExpr(f"stack({len(totals.columns)}, {pairs}) AS (check_name, violations)")


# --------------------------------------------------------------------------- SQL statements of the same results
# DuckDB statements of the same results, used as independent checks. Margin percent is
# computed there in integer cents so that its rounding is exact.

WAREHOUSE_CTES = """
WITH dim_product AS (""" + SCD2_PRODUCT_SQL + """),
dim_customer AS (""" + SCD2_CUSTOMER_SQL + """),
latest AS (SELECT * EXCLUDE (rn), CAST(sale_ts AS DATE) AS sale_date
           FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
                 FROM receipt_lines) WHERE rn = 1),
priced AS (
  SELECT l.line_id, l.order_ref, l.sale_date, l.store_id, l.product_id, p.valid_from AS product_valid_from,
         c.customer_id, c.valid_from AS customer_valid_from, l.quantity,
         CAST(l.quantity * p.list_price AS DECIMAL(28,6)) AS qp, COALESCE(l.discount_rate, 0) AS rate,
         CAST(round(CAST(l.quantity * p.standard_cost AS DECIMAL(28,6)), 2) AS DECIMAL(18,2)) AS cost_amount
  FROM latest l JOIN stores s ON s.store_id = l.store_id
  JOIN dim_product p ON p.product_id = l.product_id AND p.valid_from <= l.sale_date
       AND (p.valid_to IS NULL OR l.sale_date <= p.valid_to)
  LEFT JOIN dim_customer c ON c.customer_id = l.customer_id AND c.valid_from <= l.sale_date
       AND (c.valid_to IS NULL OR l.sale_date <= c.valid_to)
  WHERE p.list_price IS NOT NULL AND p.standard_cost IS NOT NULL),
amounts AS (
  SELECT *, CAST(round(qp, 2) AS DECIMAL(18,2)) AS gross_amount,
         CAST(round(qp * rate, 2) AS DECIMAL(18,2)) AS discount_amount FROM priced),
nets AS (SELECT *, CAST(gross_amount - discount_amount AS DECIMAL(18,2)) AS net_amount FROM amounts),
margins AS (SELECT *, CAST(net_amount - cost_amount AS DECIMAL(18,2)) AS margin_amount,
                   CAST(net_amount * 100 AS BIGINT) AS nc FROM nets),
pcts AS (SELECT *, CASE WHEN nc <> 0 THEN sign(CAST(margin_amount * 100 AS BIGINT)) * sign(nc)
                   * ((20000 * abs(CAST(margin_amount * 100 AS BIGINT)) + abs(nc)) // (2 * abs(nc))) END AS pc
         FROM margins),
fact AS (
  SELECT line_id AS sales_id, CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_id,
         sale_date, product_id, product_valid_from, customer_id, customer_valid_from, store_id, order_ref AS order_id,
         quantity, gross_amount, discount_amount, net_amount, cost_amount, margin_amount,
         CASE WHEN abs(pc) < 100000 THEN CAST(pc / 100 AS DECIMAL(5,2)) END AS margin_percent
  FROM pcts)
"""

FACT_SALES_SQL = WAREHOUSE_CTES + """
SELECT sales_id, date_id, product_id, product_valid_from, customer_id, customer_valid_from, store_id, order_id,
       quantity, gross_amount, discount_amount, net_amount, cost_amount, margin_amount, margin_percent
FROM fact
"""

MARGIN_BY_PRODUCT_MONTH_SQL = WAREHOUSE_CTES + MARGIN_BY_PRODUCT_MONTH_TEMPLATE.format(where="WHERE p.is_current")
MARGIN_BY_PRODUCT_MONTH_ALL_VERSIONS_SQL = WAREHOUSE_CTES + MARGIN_BY_PRODUCT_MONTH_TEMPLATE.format(where="")
CHANNEL_MIX_SQL = WAREHOUSE_CTES + CHANNEL_MIX_SQL_BODY + "ORDER BY 2, 3, 1 NULLS LAST\n"
TOP_CUSTOMERS_MARGIN_12M_SQL = WAREHOUSE_CTES + TOP_CUSTOMERS_MARGIN_12M_BODY
MARGIN_TREND_SQL = (WAREHOUSE_CTES + ", mix AS (" + CHANNEL_MIX_SQL_BODY + ")" + MARGIN_TREND_BODY
                    + "ORDER BY m.year, m.month, m.channel NULLS LAST\n")
CATEGORY_BRAND_ROLLUP_SQL = WAREHOUSE_CTES + CATEGORY_BRAND_ROLLUP_BODY
STORE_RANK_IN_REGION_SQL = WAREHOUSE_CTES + STORE_RANK_IN_REGION_BODY
CUSTOMER_MARGIN_DECILES_SQL = WAREHOUSE_CTES + CUSTOMER_MARGIN_DECILES_BODY
STORE_DAILY_REVENUE_SQL = WAREHOUSE_CTES + STORE_DAILY_REVENUE_BODY

RECEIPT_AUDIT_SQL = """
WITH dim_product AS (""" + SCD2_PRODUCT_SQL + """),
latest AS (SELECT * EXCLUDE (rn), CAST(sale_ts AS DATE) AS sale_date
           FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
                 FROM receipt_lines) WHERE rn = 1),
dist AS (SELECT DISTINCT line_id, order_ref, sale_ts, ingested_at, store_id, product_id, customer_id, quantity,
                discount_rate FROM receipt_lines)
SELECT 'redelivered' AS check_name, (SELECT COUNT(*) FROM receipt_lines) - (SELECT COUNT(*) FROM dist) AS violations
UNION ALL SELECT 'corrected', (SELECT COUNT(*) FROM (SELECT line_id FROM dist GROUP BY 1 HAVING COUNT(*) >= 2))
UNION ALL SELECT 'late', (SELECT COUNT(*) FROM latest WHERE ingested_at > sale_ts + INTERVAL 1 DAY)
UNION ALL SELECT 'unknown_store', (SELECT COUNT(*) FROM latest l
                                   WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = l.store_id))
UNION ALL SELECT 'unknown_product', (SELECT COUNT(*) FROM latest l
                                     WHERE NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = l.product_id))
UNION ALL SELECT 'no_product_version', (SELECT COUNT(*) FROM latest l
     WHERE EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = l.product_id)
       AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = l.product_id AND d.valid_from <= l.sale_date
                       AND (d.valid_to IS NULL OR l.sale_date <= d.valid_to)))
UNION ALL SELECT 'unknown_customer', (SELECT COUNT(*) FROM latest l WHERE l.customer_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = l.customer_id))
UNION ALL SELECT 'negative_quantity', (SELECT COUNT(*) FROM latest WHERE quantity < 0)
"""
