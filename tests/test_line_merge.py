"""Incremental merge of receipt deliveries: resume, re-run, moved lines, whole-table result."""

import datetime as dt
import decimal
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from metricforge.operators import warehouse as wh
from metricforge.plans import warehouse as dw
from metricforge.sources.files import RAW_SCHEMAS
from tests.conftest import sf_dir


def test_moved_only_line_appears_once_and_each_day_has_its_own_counts(spark, scratch_dir):
    t0 = dt.datetime(2024, 5, 1, 9)
    day = dt.timedelta(days=1)

    def row(line_id, sale, ingested, qty):
        return (line_id, "R1", sale, ingested, "ST-0002", "SKU-9", None, decimal.Decimal(qty), None)

    lines = spark.createDataFrame(
        [row(1, t0, t0, "1.00"), row(1, t0 + day, t0 + day, "2.00"), row(2, t0, t0 + day, "3.00"),
         row(1, t0 + 2 * day, t0 + 2 * day, "4.00")], RAW_SCHEMAS["receipt_lines"])
    expected = {t0.date(): (1, 0), t0.date() + day: (1, 1), t0.date() + 2 * day: (0, 1)}
    for days_per_pass in (1, 2, 3):
        work = f"{scratch_dir}/{days_per_pass}"
        out = dw.merge_deliveries(spark, lines, work, days_per_pass=days_per_pass)
        assert sorted((r.line_id, r.quantity) for r in out.collect()) == [(1, decimal.Decimal("4.00")), (2, decimal.Decimal("3.00"))]
        log = spark.read.parquet(f"{work}/applied").collect()
        assert {r.batch_date: (r.inserted, r.updated) for r in log} == expected


def test_merged_lines_match_a_rebuild_day_by_day(spark, scratch_dir):
    d = sf_dir("0.001")
    out = dw.fact_sales_snapshot_daily(spark, d, scratch_dir)
    facts = dw.build(spark, d, customers=False).facts
    total = facts.agg(F.sum("net_amount")).first()[0]
    assert out.agg(F.bool_and("matches"), F.sum("net_revenue"), F.sum("rebuilt_net_revenue")).first()[:] == (True, total, total)
    lost = facts.orderBy("sales_id").first()
    differing = wh.daily_comparison(facts.filter(F.col("sales_id") != lost.sales_id), facts).filter("NOT matches").collect()
    assert [(r.store_id, r.sale_date, r.rebuilt_lines - r.lines) for r in differing] == [(lost.store_id, lost.sale_date, 1)]


def _receipts(spark, rows):
    """Made-up deliveries (line, hours after the first of May, quantity)."""
    t0 = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([(i, "R1", t0, t0 + dt.timedelta(hours=h), "ST-0002", "SKU-9", None, decimal.Decimal(q), None) for i, h, q in rows],
                                 RAW_SCHEMAS["receipt_lines"])


def test_a_day_merged_half_way_is_merged_again_when_it_is_complete(spark, scratch_dir):
    rows = [(1, 9, "1.00"), (2, 10, "1.00"), (1, 15, "2.00"), (3, 16, "3.00"), (4, 33, "4.00"), (2, 34, "5.00")]
    for n in (2, 4, 5, 6, 6):
        out = dw.merge_deliveries(spark, _receipts(spark, rows[:n]), f"{scratch_dir}/steps")
    at_once = dw.merge_deliveries(spark, _receipts(spark, rows), f"{scratch_dir}/once")
    assert sorted(map(str, out.collect())) == sorted(map(str, at_once.collect()))
    log = spark.read.parquet(f"{scratch_dir}/steps/applied").orderBy("applied_at").collect()
    assert [(r.inserted, r.updated, r.rows_applied) for r in log] == [(2, 0, 2), (1, 1, 4), (1, 0, 1), (0, 1, 2)]
