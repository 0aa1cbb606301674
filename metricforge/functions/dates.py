"""Calendar helpers that never go through the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start_date(c) -> Column:
    """First day of the calendar month of a date or zone-less timestamp, as a date."""
    return F.trunc(col_(c).cast("date"), "MM")


def month_start_ts(c) -> Column:
    """First instant (00:00:00) of the calendar month, as a zone-less timestamp."""
    return month_start_date(c).cast("timestamp_ntz")


def month_index(c) -> Column:
    """Months since year 0 (year * 12 + month - 1): whole-month differences become subtraction."""
    d = col_(c)
    return F.year(d) * 12 + F.month(d) - 1


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def midnight_lit(d: dt.date) -> Column:
    """Zone-less timestamp of 00:00 on a day."""
    return F.lit(d).cast("date").cast("timestamp_ntz")


def minus_months(d: dt.date, months: int) -> dt.date:
    """Same day of month ``months`` earlier, clamped to the month's last day (29 Feb -> 28 Feb)."""
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))
