"""Small hand-built tables for golden cases. All place names, codes and
counts here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tally.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    """'MM-DD' or 'MM-DD HH:MM[:SS]' in 2020 as a naive datetime."""
    parts = text.split(" ")
    month, day = (int(x) for x in parts[0].split("-"))
    h = m = s = 0
    if len(parts) > 1:
        hms = [int(x) for x in parts[1].split(":")]
        h, m = hms[0], hms[1]
        s = hms[2] if len(hms) > 2 else 0
    return dt.datetime(2020, month, day, h, m, s)


ALPHA = ["10/0", "12/0", "15/1", "15/1", "21/1", "20/2", "28/2", "35/4", "45/4", "59/7"]
ALPHA_DAYS = ["05-24", "05-25", "05-26", "05-27", "05-28", "05-29", "05-30", "05-31", "06-01", "06-02"]
READINGS = (
    [("Alpha", d, v) for d, v in zip(ALPHA_DAYS, ALPHA)]
    + [("Bravo", "05-28", "100/5"), ("Bravo", "05-29", "110/5"), ("Bravo", "06-02", "150/9")]
    + [("Cote dOr", "05-30", "7/0"), ("Cote dOr", "05-31", "9/0")]
    + [("Delta", "06-02", "3/0"), ("Echo", "05-25", "4/1")]
    + [("Orphan", "06-01", "1/0"), ("Orphan", "06-02", "2/0")]
)
PLACES = [("Alpha", "alpha", "AA"), ("Bravo", "bravo", "BB"), ("Cote dOr", "cote-dor", "CC"),
          ("Delta", "delta", "DD"), ("Echo", "echo", "EE"), ("Foxtrot", "foxtrot", "FF")]


def cumulative(spark, rows=READINGS, first_id: int = 1):
    data = []
    for i, (country, day, value) in enumerate(rows):
        c, d = (int(x) for x in value.split("/"))
        data.append((first_id + i, country, c, d, ts(day)))
    return spark.createDataFrame(data, SCHEMAS["cumulative"])


def countries(spark, places=PLACES):
    data = [(i + 1, n, s, c, None, None) for i, (n, s, c) in enumerate(places)]
    return spark.createDataFrame(data, SCHEMAS["countries"])
