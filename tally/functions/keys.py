"""How places are matched.

Stored names drift in case and pick up trailing spaces, while the relational
store they came from compared strings ignoring case and trailing spaces.
Accents and leading spaces still count. Every operator that groups or joins on
a place name uses :func:`place_key`, an explicit normalised column, instead of a
collation, so that the key hash-partitions and broadcasts like any string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_key(col: Column | str) -> Column:
    """Lower-cased name with trailing spaces removed; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.lower(c))


def same_place(left: Column, right: Column) -> Column:
    """True when two names denote the same place; nulls never match."""
    return place_key(left) == place_key(right)


def strip_apostrophes(col: Column | str) -> Column:
    """Deletes every ASCII apostrophe, as the loader did before storing text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "'", "")
