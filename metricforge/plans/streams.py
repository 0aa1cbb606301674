"""Streaming jobs over a folder of raw Parquet tables or landing folders.

Each job reads its tables as streams, processes everything available (``trigger=None``) or
keeps running on an interval, and returns the running report read back from its ledger.
``workdir`` holds the query checkpoint (offsets, commits and operator state), the ledger and its history;
passing the same ``workdir`` again resumes where the previous run stopped. Without one, a new
folder under the session's shared checkpoint folder is used. With ``view``, a catalog view of
that name is (re)defined over the ledger so BI tools always read the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricforge.config import new_output_dir
from metricforge.sources.files import read_stream, read_table, table_path
from metricforge.streaming import attendance, receipts, shop
from metricforge.streaming.ledger import publish_view


def _paths(spark: SparkSession, workdir: str | None, label: str) -> tuple[str, str]:
    base = (workdir or new_output_dir(spark, label)).rstrip("/")
    return f"{base}/checkpoint", f"{base}/ledger"


def _source(data_dir: str, name: str, sources: dict[str, str] | None) -> str:
    """Where table ``name`` arrives: an explicit landing folder, else the table's file."""
    return (sources or {}).get(name) or table_path(data_dir, name)


def _finish(spark: SparkSession, query, trigger: str | None, view: str | None, view_sql: str) -> None:
    if view:
        publish_view(spark, view, view_sql)
    if trigger is None:
        query.awaitTermination()


def revenue_stream(spark: SparkSession, data_dir: str, workdir: str | None = None,
                   sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                   trigger: str | None = None, view: str | None = None) -> DataFrame:
    """Monthly completed revenue from the ``shop_orders`` and ``order_items`` streams."""
    checkpoint, ledger = _paths(spark, workdir, "revenue-stream")
    orders = read_stream(spark, _source(data_dir, "shop_orders", sources), "shop_orders", max_files_per_trigger)
    items = read_stream(spark, _source(data_dir, "order_items", sources), "order_items", max_files_per_trigger)
    q = shop.start(orders, items, ledger, checkpoint, trigger)
    _finish(spark, q, trigger, view, shop.view_sql(ledger))
    return shop.result(spark, ledger)


def absenteeism_stream(spark: SparkSession, data_dir: str, workdir: str | None = None,
                       sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                       trigger: str | None = None, view: str | None = None) -> DataFrame:
    """Monthly absenteeism per department from the ``attendance`` stream and the employee table."""
    checkpoint, ledger = _paths(spark, workdir, "absenteeism-stream")
    stream = read_stream(spark, _source(data_dir, "attendance", sources), "attendance", max_files_per_trigger)
    employees = read_table(spark, data_dir, "employees")
    q = attendance.start(stream, employees, ledger, checkpoint, trigger)
    _finish(spark, q, trigger, view, attendance.view_sql(ledger))
    return attendance.result(spark, ledger)


def receipts_stream(spark: SparkSession, data_dir: str, workdir: str | None = None,
                    sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
                    max_delay: str = "16 days", trigger: str | None = None,
                    view: str | None = None) -> DataFrame:
    """Daily lines and quantity per store from the ``receipt_lines`` stream."""
    checkpoint, ledger = _paths(spark, workdir, "receipts-stream")
    stream = read_stream(spark, _source(data_dir, "receipt_lines", sources), "receipt_lines", max_files_per_trigger)
    q = receipts.start(stream, ledger, f"{ledger}-history", checkpoint, max_delay, trigger)
    _finish(spark, q, trigger, view, receipts.view_sql(ledger))
    return receipts.result(spark, ledger)


