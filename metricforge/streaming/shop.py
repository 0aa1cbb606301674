"""Monthly completed revenue kept current from the order and order-line streams.

Orders and their lines arrive as two independent streams and either side of a pair may come
first. The plan uses only built-in stateful operators, so all work stays in the JVM:

* order lines pass an exact ``dropDuplicates`` over the whole row, so a line repeated in a
  later file is counted once;
* completed orders (status exactly ``'COMPLETED'``) are reduced to ``order_id, month``;
* a stream-stream inner join on ``order_id`` pairs each line with its order whenever the
  second of the two arrives. Both sides keep their rows in the state store, partitioned by
  ``order_id`` across the shuffle partitions, because no bound on how far apart a pair can
  arrive is known;
* each micro-batch's newly matched lines are summed per month and written to the ledger.

Order ids are unique, so every distinct line matches at most one order and its revenue enters
the ledger exactly once. The report is the ledger summed per month. For very large state use
the RocksDB state store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricforge.config import COMPLETED
from metricforge.functions.dates import month_start_ts
from metricforge.operators.ecommerce import REVENUE
from metricforge.streaming.ledger import Ledger, run

LEDGER_SCHEMA = T.StructType([
    T.StructField("month", T.TimestampNTZType()),
    T.StructField("gross_revenue", REVENUE),
])


def matched_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order lines joined to their completed order's month, as pairs complete.

    Nothing is ever dropped from the join or de-duplication state, so an order and its lines may
    arrive any time apart, also when the stream was stopped in between.
    """
    o = (orders.filter(F.col("status") == F.lit(COMPLETED))
         .select("order_id", month_start_ts("order_date").alias("month")))
    return items.select("order_id", "product_id", "quantity", "unit_price").dropDuplicates().join(o, "order_id")


def monthly_partials(matched: DataFrame) -> DataFrame:
    """Revenue of one micro-batch's newly matched lines per month."""
    return (matched.groupBy("month")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).cast(REVENUE).alias("gross_revenue")))


def start(orders: DataFrame, items: DataFrame, ledger_path: str, checkpoint: str,
          trigger: str | None = None) -> StreamingQuery:
    ledger = Ledger(ledger_path, LEDGER_SCHEMA)
    return run(matched_lines(orders, items), ledger, monthly_partials, checkpoint, trigger)


def result(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The running report: one row per month with completed revenue so far."""
    parts = Ledger(ledger_path, LEDGER_SCHEMA).read(spark)
    return (parts.groupBy("month").agg(F.sum("gross_revenue").cast(REVENUE).alias("gross_revenue"))
            .orderBy("month"))


def view_sql(ledger_path: str) -> str:
    return (f"SELECT month, CAST(SUM(gross_revenue) AS DECIMAL(38,4)) AS gross_revenue "
            f"FROM parquet.`{ledger_path}` GROUP BY month")
