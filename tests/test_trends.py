"""Daily calendar, doubling times, forecast and former names, on made-up readings."""

import datetime as dt
import random

import numpy as np

from tally.operators import lookup, trends
from tally.plans import trends as jobs
from tally.sources.tables import SCHEMAS


def at(day, hour=0):
    return dt.datetime(2021, 5, day, hour)


def facts(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], SCHEMAS["cumulative"])


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_calendar_draws_lines_between_readings(spark):
    rows = facts(spark, [
        ("Alpha", 10, None, at(1, 12)), ("ALPHA ", 14, 2, at(3, 12)), ("Alpha", 9, 5, at(4)), ("Alpha", 8, None, at(4)),
        ("Alpha", 8, 6, at(5, 6)), ("Bravo", 1, 1, at(1, 1)), ("Bravo", 2, 1, at(1, 23)), (None, 1, 1, at(2))])
    day = [at(n).date() for n in range(6) if n]
    assert found(trends.calendar_series(rows)) == [
        ("alpha", day[1], 11.0, None), ("alpha", day[2], 13.0, None), ("alpha", day[3], 8.0, 5.0),
        ("alpha", day[4], 8.0, 5.8)]


def test_last_at_most():
    rng = random.Random(4)
    for n in (1, 2, 7, 64, 65):
        values = np.array([rng.randrange(20) for _ in range(n)])
        start, most = np.array([rng.randrange(-1, n) for _ in range(50)]), np.array([rng.randrange(-1, 20) for _ in range(50)])
        want = [max((j for j in range(s + 1) if values[j] <= m), default=-1) for s, m in zip(start, most)]
        assert [max(int(x), -1) for x in trends.last_at_most(values, start, most)] == want


def test_doubling_looks_back_to_the_last_half(spark):
    rows = facts(spark, [("Alpha", 0, 0, at(1)), ("Alpha", 5, 0, at(2)), ("alpha", 11, 0, at(3, 12)), ("Alpha", 5, 0, at(4)),
                         ("Alpha", None, 0, at(5)), ("Alpha", 10, 0, at(6)), ("Alpha", 20, 0, at(6)), ("Bravo", 90, 0, at(6))])
    assert found(trends.doubling_times(rows)) == [
        (3, "alpha", at(3, 12), 11, at(2), 1.5), (6, "Alpha", at(6), 10, at(4), 2.0), (7, "Alpha", at(6), 20, at(6), 0.0)]


def test_doubling_times_do_not_depend_on_chunks(spark):
    rng, counts = random.Random(8), [3]
    while len(counts) < 400:  # rises slowly, with corrections and a long level stretch
        counts.append(counts[-1] if 150 < len(counts) < 250 else max(1, counts[-1] + rng.choice([0, 1, 2, 5, -3])))
    rows = facts(spark, [("Alpha", c, 0, at(1) + dt.timedelta(hours=7 * i)) for i, c in enumerate(counts)])
    want = {}
    for i, c in enumerate(counts):
        half = max((j for j in range(i) if 2 * counts[j] <= c), default=None)
        if half is not None:
            want[i + 1] = 7 * (i - half) / 24
    got = {r.id: r.days for r in trends.doubling_times(rows, max_rows=15).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_forecast_uses_earlier_readings_only(spark):
    rows = [("Alpha", 100 + 10 * n, 0, at(n)) for n in range(1, 21)] + [("Bravo", 7, 0, at(19)), ("Bravo", 3, 0, at(20))]
    now = found(trends.forecast_confirmed(facts(spark, rows), "2021-05-21"))
    later = facts(spark, rows + [("Alpha", 9999, 0, at(21)), ("Delta", 1, 0, at(22))])
    assert now == found(trends.forecast_confirmed(later, "2021-05-21")) and len(now) == 56
    assert now[0] == ("alpha", at(21).date(), 308.0) and now[-1][0::2] == ("bravo", 3.0)


def test_forecast_beats_the_last_count(spark, tables):
    stored = spark.read.parquet(tables("sf0.1") + "/cumulative.parquet").toPandas().dropna(subset=["country", "date", "confirmed"])
    stored["series"] = stored["country"].str.lower().str.rstrip(" ")
    stored = stored.sort_values(["date", "id"])
    for cut in ("2021-03-01", "2022-06-01", jobs.FORECAST_FROM):
        expected = jobs.forecast_confirmed(spark, tables("sf0.1"), cut).toPandas()
        last = stored[stored["date"] < cut].groupby("series")["confirmed"].last().rename("last")
        real = stored.assign(day=stored["date"].dt.date).groupby(["series", "day"])["confirmed"].last().rename("real")
        both = expected.merge(real.reset_index(), on=["series", "day"]).merge(last.reset_index(), on="series")
        assert both["series"].nunique() > 100
        assert (both["confirmed"] - both["real"]).abs().sum() < 0.6 * (both["last"] - both["real"]).abs().sum()


def test_former_names(spark):
    rows = facts(spark, [("Oldland", 1, 0, at(1)), ("OLDLAND ", 5, 0, at(2, 9)), ("Oldland", 9, None, at(3)),
                         ("Nowhere", 77, 7, at(1)), ("Newland", 5, 0, at(2)), (None, 5, 0, at(2))])
    places = spark.createDataFrame([(1, "newland", "newland", "NL", None, None)], SCHEMAS["countries"])
    points = spark.createDataFrame([("NL", at(1).date(), 1, 0), ("NL", at(2).date(), 5, 0), ("NL", at(2).date(), 5, 0),
                                    ("AA", at(1).date(), 1, 0), (None, at(1).date(), 1, 0), ("AA", at(3).date(), 9, 0)],
                                   "code string, day date, confirmed long, deaths long")
    assert found(lookup.match_former_names(rows, places, points)) == [("nowhere", 1, None, 0), ("oldland", 3, "NL", 2)]
