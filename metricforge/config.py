"""Shared defaults and session-level settings."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Order status that counts as a sale in every shop report (matched exactly: case and blanks matter).
COMPLETED = "COMPLETED"

# Reference date standing for "today" in look-back reports unless a caller passes one.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session has none (a local
    session) does it fall back to a folder under the SQL warehouse directory and register it
    as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            current = f"{base}/_checkpoints"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
