"""Time-zone and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's local time zone.
PROJECT_TIME_ZONE = "Europe/Berlin"


def utc_to_local(c: str | Column, tz: str = PROJECT_TIME_ZONE) -> Column:
    """Convert a zone-less UTC wall time to the wall time of ``tz`` (IANA rules)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` (zone-less timestamps), as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("interval second").cast("decimal(18,6)").cast("double")


def start_of_hour(c: str) -> Column:
    """The hour that a zone-less timestamp lies in, whatever the session's time zone."""
    date = [F.year(c), F.month(c), F.dayofmonth(c)]
    return F.make_timestamp_ntz(*date, F.hour(c), F.lit(0), F.lit(0))
