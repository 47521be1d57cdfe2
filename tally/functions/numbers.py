"""Numeric rules carried over from the dashboard's arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_to_long(x: Column) -> Column:
    """Truncates a double toward zero into a 64-bit integer; null when the value
    is null, NaN or out of range (ANSI casts would throw)."""
    return x.try_cast("bigint")


def round_half_up(x: Column) -> Column:
    """Java's ``Math.round``: halves go up, so -2.5 gives -2."""
    return F.floor(x + F.lit(0.5))


def grouped_integer(x: Column) -> Column:
    """Truncated toward zero and written with a comma every three digits."""
    return F.format_number(trunc_to_long(x), 0)


def single_precision(x: Column, decimals: int = 9) -> Column:
    """The stored precision of the relational table: rounded half-even to
    ``decimals`` places, then the nearest 32-bit float."""
    return F.bround(x, decimals).cast("float")
