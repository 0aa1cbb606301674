"""Streaming reports: stop and restart over landing folders, repeats, late and corrected rows."""

import datetime as dt
import decimal
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import types as T

from metricforge.operators.ecommerce import MONTHLY_REVENUE_SQL
from metricforge.plans import streams
from metricforge.sources.files import RAW_SCHEMAS
from metricforge.streaming.attendance import ABSENTEEISM_STREAM_SQL
from metricforge.streaming.ledger import Ledger
from metricforge.streaming.receipts import RECEIPTS_STREAM_SQL
from tests.conftest import sf_dir
from tests.oracle import assert_same


def land(folder: str, name: str, table: pa.Table) -> None:
    """Drop one Parquet file into a landing folder, as an upstream export would."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"))


def test_revenue_stream_survives_restart_with_either_side_first(spark, scratch_dir):
    d = sf_dir("0.01")
    orders, items = table(d, "shop_orders"), table(d, "order_items")
    even_o = pc.equal(pc.bit_wise_and(orders["order_id"], 1), 0)
    even_i = pc.equal(pc.bit_wise_and(items["order_id"], 1), 0)
    lo, li = os.path.join(scratch_dir, "orders"), os.path.join(scratch_dir, "items")
    work = os.path.join(scratch_dir, "work")
    sources = {"shop_orders": lo, "order_items": li}
    # first run: even orders but only odd lines, so most lines wait for their order
    land(lo, "o1", orders.filter(even_o))
    land(li, "i1", items.filter(pc.invert(even_i)))
    streams.revenue_stream(spark, d, workdir=work, sources=sources, max_files_per_trigger=1)
    # second run resumes: the other halves plus a file repeating some lines already seen
    land(lo, "o2", orders.filter(pc.invert(even_o)))
    land(li, "i2", items.filter(even_i))
    land(li, "i3", items.slice(0, 500))
    out = streams.revenue_stream(spark, d, workdir=work, sources=sources, max_files_per_trigger=1)
    assert_same(out, d, MONTHLY_REVENUE_SQL)
    # a third run with nothing new changes nothing
    again = streams.revenue_stream(spark, d, workdir=work, sources=sources)
    assert again.collect() == out.collect()


def test_absenteeism_stream_drops_repeats_across_batches(spark, scratch_dir):
    d = sf_dir("0.01")
    att = table(d, "attendance")
    years = pc.year(att["work_date"])
    landing = os.path.join(scratch_dir, "attendance")
    work = os.path.join(scratch_dir, "work")
    sources = {"attendance": landing}
    land(landing, "a1", att.filter(pc.less_equal(years, 2023)))
    streams.absenteeism_stream(spark, d, workdir=work, sources=sources)
    land(landing, "a2", att.filter(pc.greater(years, 2023)))
    land(landing, "a3", att.slice(0, 1000))
    out = streams.absenteeism_stream(spark, d, workdir=work, sources=sources, max_files_per_trigger=1)
    assert_same(out, d, ABSENTEEISM_STREAM_SQL)


def test_receipts_stream_matches_latest_delivery_over_daily_files(spark, scratch_dir):
    d = sf_dir("0.001")
    lines = table(d, "receipt_lines").sort_by("ingested_at")
    days = pc.strftime(lines["ingested_at"], format="%Y-%m")
    landing = os.path.join(scratch_dir, "receipts")
    work = os.path.join(scratch_dir, "work")
    months = sorted(set(days.to_pylist()))
    half = len(months) // 2
    for m in months[:half]:
        land(landing, m, lines.filter(pc.equal(days, m)))
    streams.receipts_stream(spark, d, workdir=work, sources={"receipt_lines": landing},
                            max_files_per_trigger=4)
    for m in months[half:]:
        land(landing, m, lines.filter(pc.equal(days, m)))
    out = streams.receipts_stream(spark, d, workdir=work, sources={"receipt_lines": landing},
                                  max_files_per_trigger=4)
    assert_same(out, d, RECEIPTS_STREAM_SQL)


def _receipt(line_id, sale, ingested, store, qty):
    return {"line_id": line_id, "order_ref": f"R{line_id}", "sale_ts": sale, "ingested_at": ingested,
            "store_id": store, "product_id": "SKU-1", "customer_id": None,
            "quantity": decimal.Decimal(qty), "discount_rate": None}


def test_receipts_stream_late_corrected_and_resent_lines(spark, scratch_dir):
    schema = pa.schema([
        ("line_id", pa.int64()), ("order_ref", pa.string()), ("sale_ts", pa.timestamp("us")),
        ("ingested_at", pa.timestamp("us")), ("store_id", pa.string()), ("product_id", pa.string()),
        ("customer_id", pa.string()), ("quantity", pa.decimal128(18, 2)),
        ("discount_rate", pa.decimal128(4, 2))])
    assert len(schema) == len(RAW_SCHEMAS["receipt_lines"])
    day = dt.datetime(2024, 3, 1, 10)
    landing = os.path.join(scratch_dir, "receipts")
    work = os.path.join(scratch_dir, "work")
    batches = [
        [_receipt(1, day, day, "ST-A", "2.00"), _receipt(2, day, day, "ST-A", "1.00")],
        # line 1 corrected; line 2 re-sent unchanged; newer sales move the event time on
        [_receipt(1, day, day + dt.timedelta(days=1), "ST-A", "5.00"),
         _receipt(2, day, day, "ST-A", "1.00"),
         _receipt(3, day + dt.timedelta(days=20), day + dt.timedelta(days=20), "ST-B", "-1.00")],
        # line 4 arrives 15 days after its sale; line 2 is re-sent once more
        [_receipt(4, day + dt.timedelta(days=6), day + dt.timedelta(days=21), "ST-A", "3.00"),
         _receipt(2, day, day + dt.timedelta(days=2), "ST-A", "1.00")],
    ]
    for i, rows in enumerate(batches):
        land(landing, f"b{i}", pa.Table.from_pylist(rows, schema=schema))
        out = streams.receipts_stream(spark, "unused", workdir=work,
                                      sources={"receipt_lines": landing})
    got = {(r.store_id, r.sale_date): (r.lines, r.quantity) for r in out.collect()}
    assert got == {
        ("ST-A", dt.date(2024, 3, 1)): (2, decimal.Decimal("6.00")),
        ("ST-A", dt.date(2024, 3, 7)): (1, decimal.Decimal("3.00")),
        ("ST-B", dt.date(2024, 3, 21)): (1, decimal.Decimal("-1.00")),
    }


def test_receipts_stream_counts_files_that_arrive_out_of_order(spark, scratch_dir):
    """Deliveries older than those of earlier runs count too, and none is kept in operator state."""
    landing, work = os.path.join(scratch_dir, "receipts"), os.path.join(scratch_dir, "work")
    lines = table(sf_dir("0.001"), "receipt_lines")
    recent = pc.greater_equal(lines["ingested_at"], pa.scalar(dt.datetime(2024, 1, 5), lines["ingested_at"].type))
    for name, part in (("b1", lines.filter(recent)), ("b2", lines.filter(pc.invert(recent))), ("b3", lines.slice(0, 300))):
        land(landing, name, part)
        out = streams.receipts_stream(spark, "unused", workdir=work, sources={"receipt_lines": landing})
    assert_same(out, sf_dir("0.001"), RECEIPTS_STREAM_SQL)
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))


def test_ledger_computes_partials_in_many_tasks_and_writes_one_file(spark, scratch_dir):
    def task_of_each_row(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().taskAttemptId()] * len(batch))], ["task"])

    ledger = Ledger(scratch_dir, T.StructType([T.StructField("task", T.LongType())]))
    ledger.writer(lambda batch: batch.mapInArrow(task_of_each_row, "task long"))(spark.range(0, 8, 1, 4), 0)
    assert ledger.read(spark).select("task").distinct().count() == 4
    assert len([f for f in os.listdir(ledger.batch_path(0)) if f.endswith(".parquet")]) == 1
