"""Small tables with results worked out by hand."""

import datetime as dt

from tally.operators import lookup, series
from tally.sources.tables import SCHEMAS


def day(n, hour=0):
    return dt.datetime(2021, 5, n, hour)


def readings(spark):
    """Made-up readings: two spellings of Alpha, one reading of Bravo, one without
    a place on the newest day and one of Alpha without a date."""
    return spark.createDataFrame([
        (1, "Alpha", 10, 1, day(1)), (2, "ALPHA ", 12, 1, day(2)), (3, "Bravo", 5, 0, day(2, 6)),
        (4, None, 7, 0, day(4)), (5, "Alpha", 13, 1, None), (6, "Alpha", 15, 2, day(3))], SCHEMAS["cumulative"])


def found(df):
    return sorted(map(tuple, df.collect()))


def test_history_length(spark):
    assert found(series.with_min_history(readings(spark), 2).select("id")) == [(1,), (2,), (6,)]
    assert found(series.with_min_history(readings(spark), 4).select("id")) == []


def test_newest_readings(spark):
    assert found(series.last_seen(readings(spark))) == [("alpha", day(3), 3), ("bravo", day(2, 6), 1)]
    # The newest day of the table is the 4th, although that reading has no place.
    assert found(series.lagging_entities(readings(spark))) == [("alpha", day(3), 1), ("bravo", day(2, 6), 2)]


def test_reports_per_day(spark):
    d = [day(n).date() for n in range(1, 5)]
    assert found(series.reporting_per_day(readings(spark))) == [(d[0], 1, 1), (d[1], 2, 2), (d[2], 1, 1), (d[3], 0, 1)]


def test_facts_of_listed_places(spark):
    # Made-up list that names Alpha twice and one place without a name.
    feed = spark.createDataFrame([("alpha",), ("Alpha",), (None,), ("Delta",)], "name string")
    assert found(lookup.restrict_to_feed(readings(spark), feed).select("id")) == [(1,), (2,), (5,), (6,)]
