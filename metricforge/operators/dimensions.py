"""Warehouse dimensions: staging images, type-2 history, surrogate keys, calendar and stores.

A type-2 dimension keeps one row per version of a business key, with an inclusive
``[valid_from, valid_to]`` date range whose open end is NULL and an ``is_current`` flag.
Two ways to maintain it are offered and give the same rows:

* ``scd2_history`` builds the whole dimension from the full staging history in one set-based
  pass: newest row per (key, batch date), compare each with the key's previous kept row
  (a window over at most one row per key and day), then close each version the day before
  the next one starts.
* ``apply_scd2_batch`` applies one staged batch to an existing dimension, as a nightly load
  does: staged rows with no current version or with a null-safe difference in a tracked
  column close the current version (ending the day before the batch) and open a new one.
  It returns the next snapshot; the caller writes it to a new location. ``apply_scd2_batches``
  does the same for all pending batches in one pass and reports what each of them changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricforge.functions.numbering import global_sequence, materialize
from metricforge.functions.rows import drop_exact_repeats, newest_per_key

PRODUCT_TRACKED = ["product_name", "category", "brand", "standard_cost", "list_price"]
CUSTOMER_TRACKED = ["customer_name", "segment", "region"]


def latest_per_key(staging: DataFrame, key: str = "product_id", tracked: list[str] = PRODUCT_TRACKED,
                   ts: str = "extracted_at") -> DataFrame:
    """ODS image: per key the staged row with the greatest ``ts``; ties go to the greatest
    tracked values (NULL lowest). Values are returned as stored."""
    best = newest_per_key(staging, [key], [ts] + tracked, keep=[])
    return best.select(key, *tracked, ts)


STAGE_LATEST_PER_KEY_SQL = """
SELECT product_id, product_name, category, brand, standard_cost, list_price, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
        standard_cost DESC NULLS LAST, list_price DESC NULLS LAST) AS rn FROM product_feed)
WHERE rn = 1
"""


def _differs(tracked: list[str], prefix: str) -> F.Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(c).eqNullSafe(F.col(prefix + c))
    return cond


def staged_changes(staging: DataFrame, key: str, tracked: list[str], ts: str = "extracted_at") -> DataFrame:
    """Per (key, batch date) the newest staged row, kept when it is the key's first or differs
    null-safely from the key's previous kept row. Adds ``batch_date`` and ``change_type``."""
    per_batch = newest_per_key(staging.withColumn("batch_date", F.to_date(ts)),
                               [key, "batch_date"], [ts] + tracked, keep=[])
    # One row per key and calendar day: the window per key is bounded by the number of days.
    w = Window.partitionBy(key).orderBy("batch_date")
    prev = per_batch.select("*", F.lag("batch_date").over(w).alias("_prev_batch"),
                            *[F.lag(c).over(w).alias("_p_" + c) for c in tracked])
    first = F.col("_prev_batch").isNull()
    changed = prev.filter(first | _differs(tracked, "_p_"))
    return changed.select(key, "batch_date",
                          F.when(first, "NEW").otherwise("CHANGED").alias("change_type"), *tracked)


def product_changes(product_feed: DataFrame) -> DataFrame:
    return staged_changes(product_feed, "product_id", PRODUCT_TRACKED)


PRODUCT_CHANGES_SQL = """
WITH b AS (SELECT *, CAST(extracted_at AS DATE) AS batch_date FROM product_feed),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, batch_date ORDER BY extracted_at DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
        standard_cost DESC NULLS LAST, list_price DESC NULLS LAST) AS rn FROM b) WHERE rn = 1),
l AS (SELECT *, lag(batch_date) OVER w AS pb, lag(product_name) OVER w AS pn, lag(category) OVER w AS pc,
             lag(brand) OVER w AS pbr, lag(standard_cost) OVER w AS ps, lag(list_price) OVER w AS pl
      FROM k WINDOW w AS (PARTITION BY product_id ORDER BY batch_date))
SELECT product_id, batch_date, CASE WHEN pb IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_type,
       product_name, category, brand, standard_cost, list_price
FROM l
WHERE pb IS NULL OR product_name IS DISTINCT FROM pn OR category IS DISTINCT FROM pc
   OR brand IS DISTINCT FROM pbr OR standard_cost IS DISTINCT FROM ps OR list_price IS DISTINCT FROM pl
"""


def versions_from_changes(changes: DataFrame, key: str, tracked: list[str], sk: str) -> DataFrame:
    """Turn change rows into type-2 versions with validity ranges and surrogate keys.

    Surrogate keys are numbered in (valid_from, key) order, so versions opened by later
    batches always receive larger keys and keys already given never move.
    """
    w = Window.partitionBy(key).orderBy("batch_date")
    nxt = F.lead("batch_date").over(w)
    v = changes.select(key, *tracked, F.col("batch_date").alias("valid_from"),
                       F.date_sub(nxt, 1).alias("valid_to"))
    v = v.withColumn("is_current", F.col("valid_to").isNull())
    v = global_sequence(v, [F.col("valid_from").asc(), F.col(key).asc()], name=sk)
    return v.select(sk, key, *tracked, "is_current", "valid_from", "valid_to")


def scd2_history(staging: DataFrame, key: str, tracked: list[str], sk: str, ts: str = "extracted_at") -> DataFrame:
    return versions_from_changes(staged_changes(staging, key, tracked, ts), key, tracked, sk)


def scd2_product(product_feed: DataFrame) -> DataFrame:
    """Type-2 product dimension equal to applying every staged batch in date order."""
    return scd2_history(product_feed, "product_id", PRODUCT_TRACKED, "product_sk")


def scd2_customer(customer_feed: DataFrame) -> DataFrame:
    """Type-2 customer dimension tracking name, segment and region (exact, null-safe)."""
    return scd2_history(customer_feed, "customer_id", CUSTOMER_TRACKED, "customer_sk")


SCD2_PRODUCT_SQL = """
WITH c AS (""" + PRODUCT_CHANGES_SQL + """)
SELECT product_id, product_name, category, brand, standard_cost, list_price,
       lead(batch_date) OVER (PARTITION BY product_id ORDER BY batch_date) IS NULL AS is_current,
       batch_date AS valid_from,
       CAST(lead(batch_date) OVER (PARTITION BY product_id ORDER BY batch_date) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM c
"""

SCD2_CUSTOMER_SQL = """
WITH b AS (SELECT *, CAST(extracted_at AS DATE) AS batch_date FROM customer_feed),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY extracted_at DESC,
        customer_name DESC NULLS LAST, segment DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM b) WHERE rn = 1),
l AS (SELECT *, lag(batch_date) OVER w AS pb, lag(customer_name) OVER w AS pn, lag(segment) OVER w AS ps,
             lag(region) OVER w AS pr
      FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY batch_date)),
c AS (SELECT * FROM l WHERE pb IS NULL OR customer_name IS DISTINCT FROM pn OR segment IS DISTINCT FROM ps
         OR region IS DISTINCT FROM pr)
SELECT customer_id, customer_name, segment, region,
       lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) IS NULL AS is_current,
       batch_date AS valid_from,
       CAST(lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM c
"""


def assign_keys(df: DataFrame, order: list[str], name: str, start_after: int = 0) -> DataFrame:
    """Surrogate keys ``start_after + 1, + 2, ...`` in ascending ``order`` (binary order for text).

    Gap-free and repeatable: the numbering depends only on the values, not on partitioning
    or file order. Passing only new business keys with ``start_after`` set to the previous
    maximum extends an existing key space without touching earlier keys.
    """
    return global_sequence(df, [F.col(c).asc() for c in order], name=name, start=start_after + 1)


def surrogate_keys(product_feed: DataFrame, existing_max: int = 0) -> DataFrame:
    ids = product_feed.select("product_id").distinct()
    return assign_keys(ids, ["product_id"], "product_sk", existing_max).select("product_id", "product_sk")


SURROGATE_KEYS_SQL = """
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk
FROM (SELECT DISTINCT product_id FROM product_feed)
"""


def upsert(target: DataFrame, source: DataFrame, keys: list[str], sk: str) -> DataFrame:
    """Type-1 upsert of ``source`` into ``target``; returns the next snapshot.

    ``source`` holds at most one row per business key. Matched rows take the source's values
    and keep their surrogate key ``sk``; unmatched source rows are inserted with new keys
    above the target's maximum; target rows absent from the source stay as they are. Two
    joins on the business key and one small aggregate (the maximum key), so nothing passes
    through one task.
    """
    cols = [c for c in target.columns if c != sk]
    existing = target.select(sk, *[F.col(k).alias(f"_t_{k}") for k in keys])
    on = [source[k].eqNullSafe(existing[f"_t_{k}"]) for k in keys]
    matched = source.join(existing, on, "inner").select(sk, *cols)
    new = source.join(existing, on, "left_anti").select(*cols)
    incoming = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    untouched = target.join(incoming, [target[k].eqNullSafe(incoming[f"_s_{k}"]) for k in keys],
                            "left_anti").select(sk, *cols)
    max_sk = target.agg(F.max(sk)).first()[0] or 0
    inserted = assign_keys(new, keys, sk, max_sk).select(sk, *cols)
    return untouched.unionByName(matched).unionByName(inserted)


def apply_scd2_batch(dim: DataFrame, batch: DataFrame, batch_date: dt.date, key: str, tracked: list[str],
                     sk: str, ts: str = "extracted_at") -> DataFrame:
    """Apply one staged batch to a type-2 dimension and return the next snapshot.

    The batch is reduced to its newest row per key first (several rows per key would open
    several current versions). Closed versions are never altered; a rerun of the same batch
    finds no differences and returns the dimension unchanged.
    """
    source = latest_per_key(batch, key, tracked, ts).drop(ts)
    current = dim.filter("is_current").select(key, F.lit(True).alias("_has_current"),
                                              *[F.col(c).alias("_d_" + c) for c in tracked])
    cmp = source.join(current, key, "left")
    changed = cmp.filter(F.col("_has_current").isNull() | _differs(tracked, "_d_")).select(key, *tracked)
    changed_keys = changed.select(F.col(key).alias("_ck"))
    close = F.col("is_current") & F.col("_ck").isNotNull()
    kept = (dim.join(changed_keys, dim[key] == changed_keys["_ck"], "left")
               .select(sk, key, *tracked,
                       F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
                       "valid_from",
                       F.when(close, F.lit(batch_date - dt.timedelta(days=1)).cast("date"))
                        .otherwise(F.col("valid_to")).alias("valid_to")))
    max_sk = dim.agg(F.max(sk)).first()[0] or 0
    opened = assign_keys(changed, [key], sk, max_sk).select(
        sk, key, *tracked, F.lit(True).alias("is_current"),
        F.lit(batch_date).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return kept.unionByName(opened)


def dimension_as_of(dim: DataFrame, day: dt.date) -> DataFrame:
    """The type-2 dimension as it was after the batch of ``day``: later versions gone, those they closed open again."""
    is_open = F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))
    return (dim.filter(F.col("valid_from") <= F.lit(day))
            .withColumn("is_current", is_open)
            .withColumn("valid_to", F.when(~is_open, F.col("valid_to"))))


def apply_scd2_batches(dim: DataFrame, staging: DataFrame, key: str, tracked: list[str], sk: str,
                       ts: str = "extracted_at") -> tuple[DataFrame, DataFrame]:
    """Apply all batches of ``staging``, each later than any applied before, to a type-2 dimension.

    Returns the next snapshot and, per batch date, the keys received, new, changed and unchanged
    and the current and closed versions after it. Rows and surrogate keys are those of applying one
    batch after the other: each staged row is compared with its key's previous one, the first with the
    stored current version.
    """
    staged = newest_per_key(staging.withColumn("batch_date", F.to_date(ts)), [key, "batch_date"], [ts] + tracked, keep=[])
    current = dim.filter("is_current").select(sk, key, F.col("valid_from").alias("batch_date"), *tracked)
    # One row per key and calendar day, as in staged_changes.
    w = Window.partitionBy(key).orderBy("batch_date")
    rows = staged.select(F.lit(None).cast("bigint").alias(sk), key, "batch_date", *tracked).unionByName(current)
    rows = rows.select("*", F.lag("batch_date").over(w).alias("_before"), *[F.lag(c).over(w).alias("_p_" + c) for c in tracked])
    step = (F.when(F.col(sk).isNotNull(), "STORED").when(F.col("_before").isNull(), "NEW")
            .when(_differs(tracked, "_p_"), "CHANGED").otherwise("UNCHANGED"))
    steps = materialize(rows.select(sk, key, "batch_date", *tracked, step.alias("step")))

    ends = F.date_sub(F.lead("batch_date").over(w), 1)
    versions = (steps.filter("step <> 'UNCHANGED'").withColumn("valid_to", ends)
                .withColumn("is_current", F.col("valid_to").isNull()).withColumnRenamed("batch_date", "valid_from"))
    before = dim.agg(F.max(sk).alias("top"), F.count_if("is_current").alias("current"), F.count_if(~F.col("is_current")).alias("closed")).first()
    opened = global_sequence(versions.filter(F.col(sk).isNull()).drop(sk), [F.col("valid_from").asc(), F.col(key).asc()],
                             name=sk, start=(before["top"] or 0) + 1)
    columns = [sk, key, *tracked, "is_current", "valid_from", "valid_to"]
    after = (dim.filter(~F.col("is_current")).select(columns)
             .unionByName(versions.filter(F.col(sk).isNotNull()).select(columns)).unionByName(opened.select(columns)))

    counted = steps.filter("step <> 'STORED'").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("keys_received"),
        *[F.count_if(F.col("step") == s).alias(f"{s.lower()}_keys") for s in ("NEW", "CHANGED", "UNCHANGED")])
    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    log = counted.select("*", (F.sum("new_keys").over(so_far) + before["current"]).alias("current_rows"),
                         (F.sum("changed_keys").over(so_far) + before["closed"]).alias("closed_rows"))
    return after, log


def keep_keys(dim: DataFrame, stored: DataFrame, key: str, sk: str) -> DataFrame:
    """``dim`` with the surrogate keys that its versions have in ``stored``; other versions get keys above all of those.

    A version is the same if it has the same business key and starts on the same day.
    """
    known = stored.select(key, "valid_from", F.col(sk).alias("_stored"))
    found = materialize(dim.join(known, [key, "valid_from"], "left"))
    top = stored.agg(F.max(sk)).first()[0] or 0
    opened = global_sequence(found.filter(F.col("_stored").isNull()).drop(sk, "_stored"),
                             [F.col("valid_from").asc(), F.col(key).asc()], name=sk, start=top + 1)
    kept = found.filter(F.col("_stored").isNotNull()).withColumn(sk, F.col("_stored"))
    return kept.select(dim.columns).unionByName(opened.select(dim.columns))


DIMENSION_LOAD_SQL = """
WITH v AS (SELECT 'product' AS dimension, product_id AS id, valid_from FROM (""" + SCD2_PRODUCT_SQL + """)
           UNION ALL SELECT 'customer', customer_id, valid_from FROM (""" + SCD2_CUSTOMER_SQL + """)),
f AS (SELECT *, valid_from = MIN(valid_from) OVER (PARTITION BY dimension, id) AS is_first FROM v),
n AS (SELECT dimension, valid_from AS batch_date, COUNT(*) FILTER (is_first) AS new_keys,
             COUNT(*) FILTER (NOT is_first) AS changed_keys FROM f GROUP BY 1, 2),
r AS (SELECT 'product' AS dimension, CAST(extracted_at AS DATE) AS batch_date, COUNT(DISTINCT product_id) AS keys_received
      FROM product_feed GROUP BY 1, 2
      UNION ALL SELECT 'customer', CAST(extracted_at AS DATE), COUNT(DISTINCT customer_id) FROM customer_feed GROUP BY 1, 2),
j AS (SELECT dimension, batch_date, keys_received, COALESCE(new_keys, 0) AS new_keys, COALESCE(changed_keys, 0) AS changed_keys
      FROM r LEFT JOIN n USING (dimension, batch_date))
SELECT *, keys_received - new_keys - changed_keys AS unchanged_keys,
       CAST(SUM(new_keys) OVER w AS BIGINT) AS current_rows, CAST(SUM(changed_keys) OVER w AS BIGINT) AS closed_rows
FROM j WINDOW w AS (PARTITION BY dimension ORDER BY batch_date)
"""


def upsert_customer_batches(master: DataFrame | None, customer_feed: DataFrame) -> DataFrame:
    """Type-1 customer master after all batches of ``customer_feed``, whenever they arrive.

    A known customer takes the values of its newest staged row, unless those in ``master`` are newer, and
    keeps its key; new customers get the next keys by first batch, then by id. Customers that the feed does
    not name stay as they are. ``extracted_at`` is the time of the values.
    """
    values = ["extracted_at", *CUSTOMER_TRACKED]
    batch = F.to_date("extracted_at")
    staged = customer_feed.groupBy("customer_id").agg(
        F.max(F.struct(*values)).alias("newest"), F.min(batch).alias("first_batch"), F.max(batch).alias("last_batch"))
    columns = ["customer_sk", "customer_id", *CUSTOMER_TRACKED, "first_batch", "last_batch", "extracted_at"]
    order = [F.col("first_batch").asc(), F.col("customer_id").asc()]
    if master is None:
        return global_sequence(staged.select("*", "newest.*"), order, name="customer_sk").select(columns)
    known = master.select("customer_sk", "customer_id", F.struct(*values).alias("known"),
                          F.col("first_batch").alias("known_first"), F.col("last_batch").alias("known_last"))
    both = staged.join(known, "customer_id", "full").select(
        "customer_sk", "customer_id", F.greatest("newest", "known").alias("newest"),
        F.least("first_batch", "known_first").alias("first_batch"), F.greatest("last_batch", "known_last").alias("last_batch"))
    both = materialize(both.select("*", "newest.*"))
    top = master.agg(F.max("customer_sk")).first()[0] or 0
    added = global_sequence(both.filter(F.col("customer_sk").isNull()).drop("customer_sk"), order, name="customer_sk", start=top + 1)
    return both.filter(F.col("customer_sk").isNotNull()).select(columns).unionByName(added.select(columns))


UPSERT_CUSTOMERS_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC,
             customer_name DESC NULLS LAST, segment DESC NULLS LAST, region DESC NULLS LAST) AS rn,
           CAST(MIN(extracted_at) OVER (PARTITION BY customer_id) AS DATE) AS first_batch FROM customer_feed)
SELECT row_number() OVER (ORDER BY first_batch, customer_id) AS customer_sk, customer_id, customer_name, segment, region,
       first_batch, CAST(extracted_at AS DATE) AS last_batch
FROM k WHERE rn = 1
"""


def empty_dimension(spark, staging: DataFrame, key: str, tracked: list[str], sk: str) -> DataFrame:
    """An empty type-2 dimension with the column types of ``staging``."""
    return staging.select(F.lit(None).cast("bigint").alias(sk), key, *tracked,
                          F.lit(True).alias("is_current"), F.lit(None).cast("date").alias("valid_from"),
                          F.lit(None).cast("date").alias("valid_to")).limit(0)


# --------------------------------------------------------------------------- calendar and stores

def dim_date(receipt_lines: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, with yyyymmdd ``date_id``.

    The day list is generated from the two bounds, so its size is the calendar span only.
    """
    bounds = receipt_lines.agg(F.min(F.to_date("sale_ts")).alias("lo"), F.max(F.to_date("sale_ts")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_id"),
        "date", F.dayofmonth("date").cast("int").alias("day"), F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMM").alias("month_name"), F.year("date").cast("int").alias("year"))


DIM_DATE_SQL = """
WITH b AS (SELECT MIN(CAST(sale_ts AS DATE)) AS lo, MAX(CAST(sale_ts AS DATE)) AS hi FROM receipt_lines),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b') AS month_name, CAST(year(date) AS INTEGER) AS year
FROM d
"""


def dim_store(stores: DataFrame) -> DataFrame:
    """Store dimension with stable surrogate keys numbered in store_id order."""
    s = drop_exact_repeats(stores.select("store_id", "store_name", "channel", "region"))
    return assign_keys(s, ["store_id"], "store_sk").select("store_sk", "store_id", "store_name", "channel", "region")
