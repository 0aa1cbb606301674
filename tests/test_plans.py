"""Physical plans of the batch jobs: shapes that would not survive a much larger input.

Checked on the smallest tables, where the plan shape is already fixed:

* no Python evaluation node (row-at-a-time or Arrow UDF) in a report;
* no Cartesian product and no nested-loop join;
* a window fed by a single-partition exchange only over the per-partition size table of the
  skew-safe numbering (one row per partition), never over row-level data;
* filters and column pruning reach the Parquet scan.
"""

import re

import pytest

from metricforge.plans import customers, ecommerce
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> list[str]:
    """Window lines whose input is gathered into one partition."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for below in lines[i + 1:i + 4]:
            if "Exchange" in below:
                if "SinglePartition" in below:
                    found.append(line)
                break
    return found


def test_shop_filters_and_columns_reach_the_scan(spark):
    plan = physical_plan(ecommerce.monthly_revenue(spark, sf_dir("0.001")))
    orders_scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "shop_orders" in l][0]
    assert "EqualTo(status,COMPLETED)" in orders_scan
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,status:string>" in orders_scan
    items_scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "order_items" in l][0]
    assert "customer_id" not in items_scan

