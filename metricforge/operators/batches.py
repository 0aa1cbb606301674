"""Which daily batches of a feed a load has not applied yet, or not as they are now.

A batch is all rows of a calendar day. A load logs, for every day, how many rows it applied and the time of
the newest one. A day that has gained rows since then is open again, whether it is the last day, of which
more rows were still to come, or an earlier one with late rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a log keeps of an applied batch beside `batch_date`.
APPLIED = ["rows_applied", "applied_until"]


def batches(feed: DataFrame, ts: str) -> DataFrame:
    """One row per calendar day of ``feed``: batch_date, rows_applied and applied_until. Rows without a time are in no batch."""
    day = F.to_date(ts).alias("batch_date")
    return (feed.filter(F.col(ts).isNotNull()).groupBy(day)
            .agg(F.count(F.lit(1)).alias("rows_applied"), F.max(ts).alias("applied_until")))


def open_batches(feed: DataFrame, ts: str, log: DataFrame | None) -> DataFrame:
    """The batches that ``log`` does not hold with the same number of rows and newest time."""
    found = batches(feed, ts)
    return found if log is None else found.join(log.select("batch_date", *APPLIED), ["batch_date", *APPLIED], "left_anti")


def since(ts: str, day: dt.date) -> Column:
    """Rows of ``day`` or later, as a comparison that reaches the Parquet scan."""
    return F.col(ts) >= F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
