"""Idempotent micro-batch sink: one folder of partial results per batch id.

Structured Streaming re-runs the last micro-batch after a failure with the same batch id, the
same input offsets and the same restored operator state. Writing that batch's rows with
``mode("overwrite")`` to ``<ledger>/batch_id=<id>`` therefore replaces a half-written or
complete earlier attempt instead of adding to it: the sink is exactly-once without any
transaction log beyond the query's own checkpoint.

Readers see the running result as an aggregation over all batch folders; each folder is
small (one row per group touched by the batch), so the read cost grows with the number of
groups and batches, not with the input.

Reports in which a row depends on rows of earlier micro-batches keep those in a second ledger, their
history, in files: reading it back is an ordinary join of the new rows with the part of it that can concern them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from metricforge.sources.catalog import quote


class Ledger:
    """A folder of per-batch partial results with a fixed row schema."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def writer(self, partials: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``partials(batch)`` to the batch's own folder."""
        cols = [f.name for f in self.schema.fields]

        def write(batch: DataFrame, batch_id: int) -> None:
            # One small file: with coalesce(1), a single task would hold the aggregation of every partition at once.
            out = partials(batch).select(*cols)
            out.repartition(1).write.mode("overwrite").parquet(self.batch_path(batch_id))

        return write

    def recorder(self, news: Callable[[DataFrame, DataFrame | None], DataFrame],
                 then: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that keeps ``news(batch, earlier)`` here and passes it on to ``then``.

        ``earlier`` has what all earlier micro-batches kept, and is None in the first. A repeated
        micro-batch does not see its own first attempt.
        """
        def record(batch: DataFrame, batch_id: int) -> None:
            spark, path = batch.sparkSession, self.batch_path(batch_id)
            earlier = self.read(spark).filter(F.col("batch_id") < batch_id).drop("batch_id") if batch_id else None
            news(batch, earlier).select(*self.schema.names).write.mode("overwrite").parquet(path)
            then(spark.read.schema(self.schema).parquet(path), batch_id)

        return record

    def read(self, spark: SparkSession) -> DataFrame:
        """All partial rows written so far (empty before the first batch)."""
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path)


def run(stream: DataFrame, ledger: Ledger, partials: Callable[[DataFrame], DataFrame], checkpoint: str,
        trigger: str | None = None, query_name: str | None = None, history: Ledger | None = None,
        news: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None) -> StreamingQuery:
    """Start ``stream`` into ``ledger``; progress and operator state live in ``checkpoint``.

    With ``history``, ``partials`` gets the rows ``news(batch, earlier)``, which are kept there.

    ``trigger=None`` processes everything available now and stops (a catch-up or scheduled
    run); any other value is a processing-time interval such as ``"1 minute"``.
    """
    write = ledger.writer(partials)
    w = (stream.writeStream.foreachBatch(history.recorder(news, write) if history else write)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Define a catalog view over a ledger so BI tools always read the current running result."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {select_sql}")
