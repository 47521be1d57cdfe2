"""Zone-less time handling.

All times are wall-clock ``timestamp_ntz`` values. Feed dates carry a ``Z`` or
a UTC offset that the loader always discarded, so parsing keeps the first 19
characters and never converts zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (``T`` or a space in the middle) from the first
    19 characters; null when unreadable. Offsets and fractions are dropped."""
    head = F.substring(text, 1, 19)
    shape_ok = head.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")
    return F.when(shape_ok, F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz"))


_DAY_MICROS = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less wall-clock time.

    Computed from the calendar day and the time of day, so no session time
    zone (and no daylight-saving shift) enters the arithmetic."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)  # with the fraction, as decimal(8,6)
    return (days * F.lit(_DAY_MICROS) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def micros_between(start: Column, end: Column) -> Column:
    """Exact wall-clock microseconds from ``start`` to ``end`` as a long."""
    return epoch_micros(end) - epoch_micros(start)


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text or a naive datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def midnight(ts: Column) -> Column:
    """Midnight of the calendar day of a zone-less timestamp."""
    return F.to_date(ts).cast("timestamp_ntz")
