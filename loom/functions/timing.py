"""Time arithmetic on instants that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def is_late(event_time: Column, arrival_time: Column, limit_micros: int = MICROS_PER_DAY) -> Column:
    """True when the row arrived strictly more than ``limit_micros`` after its event."""
    return event_time.isNotNull() & (micros_between(event_time, arrival_time) > F.lit(limit_micros))
