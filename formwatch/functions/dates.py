"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(d: str | Column) -> Column:
    """Midnight UTC on the first day of the month of a date, as a timestamp."""
    d = F.col(d) if isinstance(d, str) else d
    first = F.trunc(d, "month")
    return F.timestamp_micros(F.unix_date(first).cast("bigint") * F.lit(MICROS_PER_DAY))
