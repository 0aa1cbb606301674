"""Customer scoring: purchase features, churn label, segments, churn model and lifetime value.

The feature window and the label window meet at ``cutoff = as_of - 180 days``: features look
at the 12 months up to the cutoff, the label at the days after it. Every step is a
DataFrame aggregation, an MLlib estimator or k-means passes; nothing is collected but scalars (class sizes,
means and deviations, cluster centres).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.config import as_date
from metricforge.functions.dates import minus_months
from metricforge.functions.numbering import global_sequence, materialize
from metricforge.operators.ecommerce import completed_lines, line_amount
from metricforge.operators.kmeans import best_centres

SPEND = ["revenue_12m", "txn_count_12m", "avg_ticket_12m"]
MODEL_FEATURES = SPEND + ["distinct_categories_12m", "revenue_last_90d"]


def cutoff_date(as_of=None, days: int = 180) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def transactions(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Completed, de-duplicated order lines with their product category and amount."""
    lines = completed_lines(orders, items, ["customer_id", "order_date"])
    return (lines.join(products.select("product_id", "category"), "product_id")
            .select("customer_id", "order_id", F.to_date("order_date").alias("txn_date"), "category",
                    line_amount().alias("amount")))


def customer_features(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                      as_of=None, days: int = 180) -> DataFrame:
    """Spend features of every customer over the 12 months up to the cutoff.

    Lines are first summed per order (so a customer with many orders shuffles one row per
    order), then per customer; categories are counted from (customer, category) pairs.
    """
    cutoff = cutoff_date(as_of, days)
    start = minus_months(cutoff, 12)
    recent = cutoff - dt.timedelta(days=90)
    t = transactions(orders, items, products).filter(
        (F.col("txn_date") > F.lit(start)) & (F.col("txn_date") <= F.lit(cutoff)))
    per_order = t.groupBy("customer_id", "order_id", "txn_date").agg(F.sum("amount").alias("_amt"))
    spend = per_order.groupBy("customer_id").agg(
        F.sum("_amt").alias("_rev"), F.count(F.lit(1)).alias("txn_count_12m"),
        F.sum(F.when(F.col("txn_date") > F.lit(recent), F.col("_amt"))).alias("_rev90"))
    cats = (t.filter(F.col("category").isNotNull()).select("customer_id", "category").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_cats")))
    j = customers.select("customer_id").distinct().join(spend, "customer_id", "left").join(cats, "customer_id", "left")
    rev = F.col("_rev").cast("double")
    return j.select(
        "customer_id", rev.alias("revenue_12m"), F.col("txn_count_12m").cast("bigint"),
        (rev / F.col("txn_count_12m")).alias("avg_ticket_12m"),
        F.coalesce("_cats", F.lit(0)).cast("bigint").alias("distinct_categories_12m"),
        F.coalesce(F.col("_rev90").cast("double"), F.lit(0.0)).alias("revenue_last_90d"))


_TRANSACTIONS_CTE = """
tx AS (SELECT o.customer_id, o.order_id, CAST(o.order_date AS DATE) AS txn_date, p.category,
              i.quantity * i.unit_price AS amount
       FROM shop_orders o JOIN (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM order_items) i
            ON i.order_id = o.order_id
       JOIN products p ON p.product_id = i.product_id WHERE o.status = 'COMPLETED')
"""

CUSTOMER_FEATURES_SQL = "WITH" + _TRANSACTIONS_CTE + """,
w AS (SELECT * FROM tx WHERE txn_date > DATE '2024-07-05' AND txn_date <= DATE '2025-07-05')
SELECT c.customer_id, CAST(SUM(w.amount) AS DOUBLE) AS revenue_12m,
       CAST(NULLIF(COUNT(DISTINCT w.order_id), 0) AS BIGINT) AS txn_count_12m,
       CAST(SUM(w.amount) AS DOUBLE) / NULLIF(COUNT(DISTINCT w.order_id), 0) AS avg_ticket_12m,
       COUNT(DISTINCT w.category) AS distinct_categories_12m,
       COALESCE(CAST(SUM(CASE WHEN w.txn_date > DATE '2025-04-06' THEN w.amount END) AS DOUBLE), 0) AS revenue_last_90d
FROM (SELECT DISTINCT customer_id FROM shop_customers) c LEFT JOIN w ON w.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def churn_label(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                as_of=None, days: int = 180) -> DataFrame:
    """1 when the customer has no transaction after the cutoff up to ``as_of``, else 0."""
    day = as_date(as_of)
    cutoff = cutoff_date(as_of, days)
    active = (transactions(orders, items, products)
              .filter((F.col("txn_date") > F.lit(cutoff)) & (F.col("txn_date") <= F.lit(day)))
              .select(F.col("customer_id").alias("_active")).distinct())
    c = customers.select("customer_id").distinct()
    j = c.join(active, c["customer_id"] == active["_active"], "left")
    return j.select("customer_id", F.when(F.col("_active").isNull(), 1).otherwise(0).cast("int").alias("churn_label"))


CHURN_LABEL_SQL = "WITH" + _TRANSACTIONS_CTE + """,
r AS (SELECT DISTINCT customer_id FROM tx WHERE txn_date > DATE '2025-07-05' AND txn_date <= DATE '2026-01-01')
SELECT c.customer_id, CAST(CASE WHEN r.customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_label
FROM (SELECT DISTINCT customer_id FROM shop_customers) c LEFT JOIN r ON r.customer_id = c.customer_id
"""


def prepare_features(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill missing (NULL or NaN) spend features with 0 and add ln(1 + revenue)."""
    return _filled(features.join(labels, "customer_id"))


def _filled(j: DataFrame) -> DataFrame:
    j = j.fillna(0, subset=SPEND)
    log = F.when(F.col("revenue_12m") > -1, F.log1p("revenue_12m"))
    return j.select("customer_id", "revenue_12m", F.col("txn_count_12m").cast("bigint"), "avg_ticket_12m",
                    "distinct_categories_12m", "revenue_last_90d", log.alias("revenue_12m_log"), "churn_label")


PREPARE_FEATURES_SQL = "WITH f AS (" + CUSTOMER_FEATURES_SQL + "), l AS (" + CHURN_LABEL_SQL + """)
SELECT f.customer_id, COALESCE(f.revenue_12m, 0) AS revenue_12m, COALESCE(f.txn_count_12m, 0) AS txn_count_12m,
       COALESCE(f.avg_ticket_12m, 0) AS avg_ticket_12m, f.distinct_categories_12m, f.revenue_last_90d,
       CASE WHEN COALESCE(f.revenue_12m, 0) > -1 THEN ln(1 + COALESCE(f.revenue_12m, 0)) END AS revenue_12m_log,
       l.churn_label
FROM f JOIN l ON l.customer_id = f.customer_id
"""


def purchases_to_date(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer and day with purchases: spend and orders up to the end of that day, and that day's categories.

    The spend of any period is the difference of two rows, so features for any number of dates come from
    this table. Running totals go over days, not order lines: a customer has at most one row a day.
    """
    t = transactions(orders, items, products).filter(F.col("txn_date").isNotNull())
    per_order = t.groupBy("customer_id", "txn_date", "order_id").agg(
        F.sum("amount").alias("amount"), F.collect_set("category").alias("categories"))
    per_day = per_order.groupBy("customer_id", "txn_date").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"),
        F.array_distinct(F.flatten(F.collect_list("categories"))).alias("categories"))
    to_date = Window.partitionBy("customer_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("customer_id", "txn_date", "categories", F.sum("amount").over(to_date).alias("spent_to_date"),
                          F.sum("orders").over(to_date).alias("orders_to_date"))


def prepared_features_at(customers: DataFrame, purchases: DataFrame, as_of=None, days: int = 180) -> DataFrame:
    """The rows of ``prepare_features`` for one reference date, from the running totals of ``purchases_to_date``."""
    day, cutoff = as_date(as_of), cutoff_date(as_of, days)
    bounds = {"start": minus_months(cutoff, 12), "recent": cutoff - dt.timedelta(days=90), "cutoff": cutoff, "end": day}
    totals = F.struct("txn_date", "spent_to_date", "orders_to_date")
    in_window = (F.col("txn_date") > F.lit(bounds["start"])) & (F.col("txn_date") <= F.lit(cutoff))
    seen = purchases.filter(F.col("txn_date") <= F.lit(day)).groupBy("customer_id").agg(
        *[F.max(F.when(F.col("txn_date") <= F.lit(bound), totals)).alias(name) for name, bound in bounds.items()],
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(in_window, F.col("categories")))))).alias("categories"))

    def between(total: str, first: str, last: str):
        return F.coalesce(F.col(last)[total], F.lit(0)) - F.coalesce(F.col(first)[total], F.lit(0))

    revenue = between("spent_to_date", "start", "cutoff").cast("double")
    orders = between("orders_to_date", "start", "cutoff")
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return _filled(known.join(seen, "customer_id", "left").select(
        "customer_id", revenue.alias("revenue_12m"), orders.alias("txn_count_12m"),
        (revenue / F.nullif(orders, F.lit(0))).alias("avg_ticket_12m"),
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("distinct_categories_12m"),
        between("spent_to_date", "recent", "cutoff").cast("double").alias("revenue_last_90d"),
        F.when(between("orders_to_date", "cutoff", "end") > 0, 0).otherwise(1).alias("churn_label")))


# --------------------------------------------------------------------------- segments

def standardize(prepared: DataFrame, cols: list[str] = SPEND) -> DataFrame:
    """Population z-scores of ``cols`` (0 for a constant column), named ``z_<col>``."""
    stats = prepared.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd or math.isnan(sd):
            out.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return prepared.select("customer_id", *out)


STANDARDIZE_SQL = "WITH p AS (" + PREPARE_FEATURES_SQL + """)
SELECT customer_id,
       CASE WHEN stddev_pop(revenue_12m) OVER () > 0
            THEN (revenue_12m - avg(revenue_12m) OVER ()) / stddev_pop(revenue_12m) OVER () ELSE 0 END AS z_revenue_12m,
       CASE WHEN stddev_pop(txn_count_12m) OVER () > 0
            THEN (txn_count_12m - avg(txn_count_12m) OVER ()) / stddev_pop(txn_count_12m) OVER () ELSE 0 END AS z_txn_count_12m,
       CASE WHEN stddev_pop(avg_ticket_12m) OVER () > 0
            THEN (avg_ticket_12m - avg(avg_ticket_12m) OVER ()) / stddev_pop(avg_ticket_12m) OVER () ELSE 0 END
            AS z_avg_ticket_12m
FROM p
"""

Z_COLS = [f"z_{c}" for c in SPEND]


def kmeans_segments(z: DataFrame, k: int = 4, seed: int = 42, starts: int = 10, max_iter: int = 1000,
                    rows_per_partition: int = 500_000) -> DataFrame:
    """k-means on the z-scores: the best of ``starts`` seeded fits by within-cluster cost.

    Clusters are numbered by ascending ``z_revenue_12m`` of their centres. A fit that has not settled
    after ``max_iter`` passes is an error, since customers could then be nearer to another centre.
    """
    # Every iteration is one pass over the points: size the partitions to the data so that a
    # pass costs tasks in proportion to the rows, not to the shuffle setting.
    parts = max(1, math.ceil(z.count() / rows_per_partition))
    points = materialize(z.select("customer_id", *Z_COLS, F.xxhash64("customer_id").alias("_key")).repartition(parts))
    centres = sorted(best_centres(points, Z_COLS, "_key", k, seed, starts, max_iter))
    distances = F.array(*[sum((F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(Z_COLS, centre, strict=True))
                          for centre in centres]).cast("array<double>")
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return points.select("customer_id", *Z_COLS, nearest.cast("int").alias("segment_cluster"))


# --------------------------------------------------------------------------- churn model

def split_quotas(class_sizes: dict[int, int], test_share: float = 0.3) -> dict[int, int]:
    """Test rows per class: floor shares of ceil(share * n), the rest by largest remainder."""
    n = sum(class_sizes.values())
    total = math.ceil(round(test_share * n, 9))
    quotas = {c: (total * m) // n for c, m in class_sizes.items()}
    rest = total - sum(quotas.values())
    by_remainder = sorted(class_sizes, key=lambda c: (-((total * class_sizes[c]) % n), c))
    for c in by_remainder[:rest]:
        quotas[c] += 1
    return quotas


def stratified_split(prepared: DataFrame, test_share: float = 0.3, seed: int = 42,
                     label: str = "churn_label") -> DataFrame:
    """Mark exactly the per-class quota of each class as test rows, chosen by a seeded hash.

    Rows are numbered in (label, hash(seed, customer_id), customer_id) order over the whole
    frame with a range-partitioned numbering; a row is test when its position within its
    class is within the quota. The choice depends only on the seed and the ids.
    """
    sizes = {r[label]: r["n"] for r in prepared.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return prepared.select("customer_id", label, F.lit(False).alias("is_test"))
    quotas = split_quotas(sizes, test_share)
    offsets, acc = {}, 0
    for c in sorted(sizes):
        offsets[c] = acc
        acc += sizes[c]
    h = F.xxhash64(F.lit(seed), F.col("customer_id"))
    keyed = prepared.select("customer_id", label, h.alias("_h"))
    numbered = global_sequence(keyed, [F.col(label).asc(), F.col("_h").asc(), F.col("customer_id").asc()], name="_pos")
    limit = F.lit(None).cast("bigint")
    base = F.lit(None).cast("bigint")
    for c in sizes:
        limit = F.when(F.col(label) == c, F.lit(quotas[c])).otherwise(limit)
        base = F.when(F.col(label) == c, F.lit(offsets[c])).otherwise(base)
    return numbered.select("customer_id", label, ((F.col("_pos") - base) <= limit).alias("is_test"))


def class_weights(split: DataFrame, label: str = "churn_label") -> DataFrame:
    """Balanced weights n / (classes * n_c) over the training rows."""
    train = split.filter(~F.col("is_test"))
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    totals = counts.agg(F.sum("train_rows").alias("n"), F.count(F.lit(1)).alias("k")).first()
    if not totals["k"]:
        return counts.select(label, "train_rows", F.lit(None).cast("double").alias("weight"))
    w = F.lit(float(totals["n"])) / (F.lit(float(totals["k"])) * F.col("train_rows"))
    return counts.select(F.col(label).cast("int").alias(label), "train_rows", w.alias("weight"))


def churn_scores(prepared: DataFrame, split: DataFrame, trees: int = 300, depth: int = 8, seed: int = 42,
                 features: list[str] = MODEL_FEATURES) -> tuple[DataFrame, object]:
    """Train a weighted random forest on the training rows and score every customer.

    Returns ``(scores, model)``; scores has ``customer_id, churn_label, is_test, churn_proba,
    predicted``. Training rows are scored in-sample, as the exported table expects.
    """
    data = prepared.join(split.select("customer_id", "is_test"), "customer_id")
    model = fit_churn_model(data, trees, depth, seed, features)
    return score_churn(model, data, "is_test"), model


def _spread(train: DataFrame) -> DataFrame:
    """Training rows in partitions by customer, as many as the rows need.

    The forest keeps a counter per tree beside each row, so a partition grows to many times its size in bytes.
    Partitions and their order depend on the rows alone, and so do the samples of the trees.
    """
    rows = train.count()
    parts = max(1, math.ceil(rows / 100_000), min(64, math.ceil(rows / 2_500)))
    return train.repartition(parts, "customer_id").sortWithinPartitions("customer_id")


def fit_churn_model(data: DataFrame, trees: int = 300, depth: int = 8, seed: int = 42,
                    features: list[str] = MODEL_FEATURES) -> PipelineModel:
    """A random forest trained on the rows of ``data`` that are not ``is_test``, both classes weighing the same."""
    # There are only two classes: a join by class that is not broadcast would put all customers into two tasks.
    weights = F.broadcast(class_weights(data).select("churn_label", "weight"))
    train = _spread(data.filter(~F.col("is_test"))).join(weights, "churn_label")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(labelCol="churn_label", featuresCol="features", weightCol="weight",
                                    numTrees=trees, maxDepth=depth, featureSubsetStrategy="2", seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(materialize(train))


def score_churn(model: PipelineModel, data: DataFrame, *keep: str) -> DataFrame:
    """``customer_id, churn_label``, the columns ``keep``, the model's ``churn_proba`` and ``predicted``."""
    proba = vector_to_array("probability")[1]
    return (model.transform(data).select("customer_id", "churn_label", *keep, proba.alias("churn_proba"))
            .withColumn("predicted", (F.col("churn_proba") >= 0.5).cast("int")))


def stand_in_score(df: DataFrame) -> DataFrame:
    """A fixed, data-derived score (customer_id mod 11) / 10 for testing the metric steps."""
    return df.withColumn("churn_proba", (F.col("customer_id") % 11) / F.lit(10.0))


def roc_auc(scored: DataFrame, score: str = "churn_proba", label: str = "churn_label") -> DataFrame:
    """Exact ROC AUC (ties count half) with class counts; AUC is NULL when a class is empty."""
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("positives"),
                        F.count_if(F.col(label) == 0).alias("negatives"))
    c = counts.first()
    auc = None
    if c["positives"] and c["negatives"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                                  metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double"))))
    return counts.select("positives", "negatives", F.lit(auc).cast("double").alias("auc"))


def classification_report(scored: DataFrame, label: str = "churn_label", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    y, p = F.col(label), F.col(predicted)
    c = scored.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                   F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    def f1(pr, rc):
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    m = c.select(
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        ratio(tp + tn, tp + tn + fp + fn).alias("acc"), (tp + tn + fp + fn).alias("n"))
    m = m.withColumns({"f1": f1(F.col("p1"), F.col("r1")), "f0": f1(F.col("p0"), F.col("r0"))})

    def wavg(a, b):
        return F.when(F.col("n") > 0, (F.col(a) * F.col("s0") + F.col(b) * F.col("s1")) / F.col("n")).otherwise(0.0)

    def row(name, pr, rc, f, support):
        return F.struct(F.lit(name).alias("label"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1"), support.alias("support"))

    c_ = F.col
    rows = m.select(F.array(
        row("0", c_("p0"), c_("r0"), c_("f0"), c_("s0")),
        row("1", c_("p1"), c_("r1"), c_("f1"), c_("s1")),
        row("accuracy", c_("acc"), c_("acc"), c_("acc"), c_("n")),
        row("macro avg", (c_("p0") + c_("p1")) / 2, (c_("r0") + c_("r1")) / 2, (c_("f0") + c_("f1")) / 2, c_("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), c_("n")),
    ).alias("r"))
    return rows.select(F.inline("r")).select("label", "precision", "recall", "f1",
                                             F.col("support").cast("bigint").alias("support"))


def ltv_score(revenue: F.Column, proba: F.Column) -> F.Column:
    """Revenue times 3 below probability 0.3, times 2 below 0.6, else (or when NULL) times 1."""
    return (F.when(proba < 0.3, revenue * 3).when(proba < 0.6, revenue * 2).otherwise(revenue))


def segment_profile(scores: DataFrame, prepared: DataFrame) -> DataFrame:
    """Size, mean spend, churn rate, mean churn probability and total value per segment."""
    j = scores.join(prepared.select("customer_id", "revenue_12m", "txn_count_12m"), "customer_id")
    return (j.groupBy("segment_cluster")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("revenue_12m").alias("avg_revenue_12m"),
                 F.avg("txn_count_12m").alias("avg_txn_count_12m"), F.avg("churn_label").alias("churn_rate"),
                 F.avg("churn_proba").alias("avg_churn_proba"), F.sum("ltv_score").alias("total_ltv"))
            .orderBy("segment_cluster"))


ROC_AUC_SQL = "WITH l AS (" + CHURN_LABEL_SQL + """),
s AS (SELECT churn_label AS y, (customer_id % 11) / 10.0 AS p FROM l),
r AS (SELECT y, (rank() OVER (ORDER BY p) + rank() OVER (ORDER BY p) + COUNT(*) OVER (PARTITION BY p) - 1) / 2.0
             AS avg_rank FROM s),
c AS (SELECT COUNT(*) FILTER (WHERE y = 1) AS positives, COUNT(*) FILTER (WHERE y = 0) AS negatives,
             SUM(avg_rank) FILTER (WHERE y = 1) AS rank_sum FROM r)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN CAST((rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) AS DOUBLE) END AS auc
FROM c
"""

CLASSIFICATION_REPORT_SQL = "WITH l AS (" + CHURN_LABEL_SQL + """),
s AS (SELECT churn_label AS y, CASE WHEN (customer_id % 11) / 10.0 >= 0.5 THEN 1 ELSE 0 END AS yhat FROM l),
c AS (SELECT COUNT(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, COUNT(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
             COUNT(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, COUNT(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn FROM s),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             tp + fn AS s1, tn + fp AS s0, tp + tn + fp + fn AS n FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
             CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
"""

LTV_SCORE_SQL = "WITH p AS (" + PREPARE_FEATURES_SQL + """),
s AS (SELECT customer_id, revenue_12m, (customer_id % 11) / 10.0 AS churn_proba FROM p)
SELECT customer_id, revenue_12m, churn_proba,
       CASE WHEN churn_proba < 0.3 THEN revenue_12m * 3 WHEN churn_proba < 0.6 THEN revenue_12m * 2
            ELSE revenue_12m END AS ltv_score
FROM s
"""
