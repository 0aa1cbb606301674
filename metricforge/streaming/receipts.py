"""Daily quantity and line count per store, kept current from the receipt-line stream.

A sale line may be delivered several times: re-sent unchanged, or corrected with another
quantity. The report must count each ``line_id`` once, with the values of its latest
delivery (greatest ``ingested_at``). Built-in streaming aggregations cannot take a value back
out of a group once added, so each micro-batch is turned into *changes* instead:

* the latest delivery of each of its lines adds itself: +1 line and +quantity to its (store, sale date);
* the delivery that counted before, if an earlier micro-batch had one, takes itself back out:
  -1 line and -quantity. A delivery older than the one that counts, or a copy of it, changes nothing.

The changes are kept as the history that later micro-batches look lines up in, and are summed per
store and sale date into the ledger; the report is the ledger summed per group.

All deliveries of a line arrive within ``max_delay`` of each other, so a micro-batch reads only the
history from ``max_delay`` before its earliest delivery on. Files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricforge.functions.rows import newest_per_key
from metricforge.streaming.ledger import Ledger, run

QTY_SUM = T.DecimalType(28, 2)

LEDGER_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("quantity", QTY_SUM),
])

KEY = ["line_id", "loose"]

HISTORY_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("loose", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    *LEDGER_SCHEMA.fields,
])


def deliveries(receipt_lines: DataFrame) -> DataFrame:
    """Deliveries of lines. One without a line or a time replaces no other and is told apart by ``loose``."""
    loose = F.col("line_id").isNull() | F.col("ingested_at").isNull()
    return receipt_lines.select(
        "line_id", F.when(loose, F.coalesce(F.col("ingested_at").cast("string"), F.lit(""))).alias("loose"), "ingested_at",
        "store_id", F.to_date("sale_ts").alias("sale_date"), F.col("quantity").cast(QTY_SUM).alias("quantity"))


def changes(receipt_lines: DataFrame, earlier: DataFrame | None, max_delay: str = "16 days") -> DataFrame:
    """What a micro-batch changes in the counted deliveries, given the ``earlier`` changes."""
    # Few lines come twice in a micro-batch: dealt by line first, rows are sorted once and not on both sides of the shuffle.
    new = newest_per_key(deliveries(receipt_lines).repartition(*KEY), KEY, ["ingested_at"])
    if earlier is None:
        return new.withColumn("lines", F.lit(1).cast("bigint"))
    first = receipt_lines.agg(F.min("ingested_at")).first()[0]
    since = F.lit(first).cast("timestamp_ntz") - F.expr(f"INTERVAL {max_delay}")
    known = earlier.filter((F.col("lines") > 0) & (F.col("ingested_at").isNull() | (F.col("ingested_at") >= since)))
    same_line = F.col("n.line_id").eqNullSafe(F.col("k.line_id")) & F.col("n.loose").eqNullSafe(F.col("k.loose"))
    counted = newest_per_key(known.alias("k").join(new.alias("n"), same_line, "left_semi"), KEY, ["ingested_at"])
    both = new.alias("n").join(counted.withColumn("found", F.lit(True)).alias("k"), same_line, "left").filter(
        F.col("found").isNull() | (F.col("n.ingested_at") > F.col("k.ingested_at")))

    def change(side: str, sign: int) -> F.Column:
        kept = [F.col(f"{side}.{c}").alias(c) for c in (*KEY, "ingested_at", "store_id", "sale_date")]
        return F.struct(*kept, (F.col(f"{side}.quantity") * sign).cast(QTY_SUM).alias("quantity"),
                        F.lit(sign).cast("bigint").alias("lines"))

    return both.select(F.inline(F.when(F.col("found"), F.array(change("n", 1), change("k", -1))).otherwise(F.array(change("n", 1)))))


def daily_partials(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("store_id", "sale_date")
            .agg(F.sum("lines").alias("lines"), F.sum("quantity").cast(QTY_SUM).alias("quantity")))


def start(receipt_lines: DataFrame, ledger_path: str, history_path: str, checkpoint: str,
          max_delay: str = "16 days", trigger: str | None = None) -> StreamingQuery:
    return run(receipt_lines, Ledger(ledger_path, LEDGER_SCHEMA), daily_partials, checkpoint, trigger,
               history=Ledger(history_path, HISTORY_SCHEMA),
               news=lambda batch, earlier: changes(batch, earlier, max_delay))


def result(spark: SparkSession, ledger_path: str) -> DataFrame:
    """One row per store and sale date over the latest delivery of every line so far."""
    parts = Ledger(ledger_path, LEDGER_SCHEMA).read(spark)
    out = parts.groupBy("store_id", "sale_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast(QTY_SUM).alias("quantity"))
    return out.filter(F.col("lines") > 0).orderBy("store_id", "sale_date")


def view_sql(ledger_path: str) -> str:
    return (f"SELECT store_id, sale_date, CAST(SUM(lines) AS BIGINT) AS lines, "
            f"CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity FROM parquet.`{ledger_path}` "
            f"GROUP BY store_id, sale_date HAVING SUM(lines) > 0")


# The final result over a fully consumed stream, as one batch statement over the same table.
RECEIPTS_STREAM_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn
                 FROM receipt_lines) WHERE rn = 1)
SELECT store_id, CAST(sale_ts AS DATE) AS sale_date, COUNT(*) AS lines,
       CAST(SUM(quantity) AS DECIMAL(28,2)) AS quantity
FROM latest GROUP BY 1, 2 ORDER BY 1, 2
"""
