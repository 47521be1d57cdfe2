"""Golden cases: small hand-built inputs with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.operators import estimates, ingest, lookup, series, snapshot
from tally.sources.tables import SCHEMAS
from tests.builders import countries, cumulative, ts


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_build_daily_rows_not_days(spark):
    daily = series.build_daily(cumulative(spark)).orderBy("country", "date")
    got = {(r.country, r.date): (r.confirmed, r.deaths, round(r.confirmed7dave, 6), round(r.deaths7dave, 6))
           for r in daily.collect()}
    assert got[("Alpha", ts("05-25"))] == (2, 0, 2.0, 0.0)
    assert got[("Alpha", ts("05-29"))] == (-1, 1, 2.0, 0.4)
    assert got[("Alpha", ts("05-31"))] == (7, 2, 3.571429, 0.571429)
    assert got[("Alpha", ts("06-02"))] == (14, 3, 6.285714, 0.857143)
    assert got[("Bravo", ts("05-29"))] == (10, 0, 10.0, 0.0)
    assert got[("Bravo", ts("06-02"))] == (40, 4, 25.0, 2.0)
    assert got[("Cote dOr", ts("05-31"))] == (2, 0, 2.0, 0.0)
    assert got[("Orphan", ts("06-02"))] == (1, 0, 1.0, 0.0)
    assert len(got) == 13


def test_build_daily_chunked_equals_plain(spark):
    plain = series.build_daily(cumulative(spark))
    chunked = series.build_daily(cumulative(spark), max_rows=3)
    assert sorted(plain.collect()) == sorted(chunked.collect())


def test_single_precision_mean(spark):
    df = spark.createDataFrame([(1_000_000 / 7,)], "m double")
    from tally.functions.numbers import single_precision
    assert df.select(single_precision(F.col("m")).alias("f")).first().f == pytest.approx(142857.140625, abs=0)


def _snap(spark, mode):
    return snapshot.recent_snapshot(cumulative(spark), countries(spark), mode=mode)


def test_snapshot_entity_mode(spark):
    got = rows(_snap(spark, "entity"), "country", "latestconfirmed", "yesterdayconfirmed", "latestdeaths",
               "yesterdaydeaths", "latestdate", "secondlatestdate")
    assert got == [("Alpha", 59, 45, 7, 4, ts("06-02"), ts("06-01")),
                   ("Bravo", 150, 110, 9, 5, ts("06-02"), ts("05-29")),
                   ("Cote dOr", 9, 7, 0, 0, ts("05-31"), ts("05-30"))]


def test_snapshot_global_mode_pairs_lagging_rows_with_themselves(spark):
    got = rows(_snap(spark, "global"), "country", "latestconfirmed", "yesterdayconfirmed", "secondlatestdate")
    assert got == [("Alpha", 59, 45, ts("06-01")), ("Bravo", 150, 110, ts("05-29")),
                   ("Cote dOr", 9, 9, ts("05-31")), ("Echo", 4, 4, ts("05-25"))]


@pytest.mark.parametrize("mode,world", [("entity", (218, 16, 162, 9, 246.0, 19.5)),
                                        ("global", (222, 17, 168, 10, 249.0, 20.5))])
def test_total_row_and_nowcast(spark, mode, world):
    entries = snapshot.with_total_row(_snap(spark, mode))
    est = {r.country: (r.confirmed_now, r.deaths_now)
           for r in estimates.nowcast(entries, "2020-06-02 12:00:00").collect()}
    w = [r for r in entries.collect() if r.country == "World"][0]
    assert (w.latestconfirmed, w.latestdeaths, w.yesterdayconfirmed, w.yesterdaydeaths) == world[:4]
    assert (w.latestdate, w.secondlatestdate) == (ts("06-02"), ts("06-01"))
    assert est["World"] == world[4:]
    assert est["Alpha"] == (66.0, 8.5)
    assert est["Bravo"] == (155.0, 9.5)
    if mode == "entity":
        assert est["Cote dOr"] == (14.0, 0.0)
    else:
        assert est["Cote dOr"] == (None, None)


def test_empty_snapshot_has_no_total_row(spark):
    empty = spark.createDataFrame([], SCHEMAS["cumulative"])
    assert snapshot.with_total_row(snapshot.recent_snapshot(empty, countries(spark))).count() == 0


def test_new_entities_one_row_per_clean_slug(spark):
    feed = spark.createDataFrame([(1, "Alpha", "alpha", "AA"), (1, "Bravo", "bravo", "BB"),
                                  (1, "Alpha", "alpha", "AA"), (1, "It's", "it's", "I'T")],
                                 "fetch_id bigint, name string, slug string, code string")
    feed = ingest.clean_entities(feed.withColumnRenamed("name", "country").withColumnRenamed("code", "iso2"))
    stored = countries(spark, [("Bravo", "bravo", "BB")])
    got = sorted(rows(ingest.new_entities(feed, stored), "slug", "name", "code"))
    assert got == [("alpha", "Alpha", "AA"), ("its", "Its", "IT")]


def _payloads(spark, docs):
    return spark.createDataFrame([(i + 1, code, dt.datetime(2020, 6, 3), status, body)
                                  for i, (code, status, body) in enumerate(docs)], SCHEMAS["series_payloads"])


def _point(date, c, d):
    return '{"Country":"x","Date":"%s","Confirmed":%s,"Deaths":%s}' % (date, c, d)


def test_new_observations_first_write_wins(spark):
    # A made-up landed document.
    body = "[" + ",".join([_point("2020-06-02T18:00:00Z", 99, 9), _point("2020-06-03T00:00:00Z", 60, 7),
                           _point("2020-06-03T00:00:00Z", 61, 7)]) + "]"
    feed = spark.createDataFrame([(1, "Alpha", "alpha", "AA")], "fetch_id bigint, name string, slug string, code string")
    new = ingest.new_observations(feed, _payloads(spark, [("AA", 200, body)]), cumulative(spark))
    assert rows(new, "country", "confirmed", "deaths", "date") == [("Alpha", 60, 7, ts("06-03"))]


def test_rejects_and_offsets(spark):
    # Made-up landed documents, several deliberately corrupted.
    docs = [("AA", 200, "[]"), ("AA", 404, '{"message":"Not Found"}'), ("AA", 200, "<html>"),
            ("AA", 200, '{"message":"x"}'), ("AA", 200, None), ("AA", 200, '[{"Date":"2020-06-01'),
            ("AA", 200, "[" + ",".join([_point("2020-06-01T23:30:00-02:00", 1, 0), _point("date", 1, 0),
                                        _point("2020-06-01 10:00:00", "null", 0),
                                        _point("2020-06-01T10:00:00Z", '"n/a"', 0),
                                        _point("2020-06-01T10:00:00.000Z", '"12"', "-3"),
                                        _point("2020-02-30T00:00:00Z", 1, 1)]) + "]")]
    rej = sorted(rows(ingest.reject_rows(_payloads(spark, docs)), "fetch_id", "position", "reason"),
                 key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert rej == [(2, None, "status"), (3, None, "not_json"), (4, None, "not_json"), (5, None, "not_json"),
                   (6, None, "not_json"), (7, 1, "bad_date"), (7, 2, "bad_count"), (7, 3, "bad_count"),
                   (7, 5, "bad_date")]
    points = ingest.clean_observations(ingest.parse_payloads(_payloads(spark, docs)))
    first = points.where((F.col("fetch_id") == 7) & (F.col("position") == 0)).first()
    assert (first.date, first.day) == (dt.datetime(2020, 6, 1, 23, 30), dt.date(2020, 6, 1))
    quoted = points.where((F.col("fetch_id") == 7) & (F.col("position") == 4)).first()
    assert (quoted.confirmed, quoted.deaths, quoted.reject_reason) == (12, -3, None)


def test_each_array_element_is_judged_on_its_own(spark):
    """Made-up documents, some of them damaged on purpose."""
    good = '{"Country":"A","Confirmed":%s,"Deaths":%s,"Date":"2020-01-01T00:00:00Z"}'
    bodies = ["[" + good % ("12", "1") + ", 5, null]", "[" + good % ("1.50", "-0") + "]", "[" + good % ("1", "2") + "] more",
              "[{'Date':'2020-01-01'}]", "[]", None, '{"Date":"2020-01-01"}', "[1],[2]"]
    docs = spark.createDataFrame([(i, "AA", 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id long, code string, status int, body string")
    parsed = ingest.classify_payloads(docs).orderBy("fetch_id", "position")
    assert rows(parsed.where("fetch_id < 2"), "fetch_id", "position", "confirmed_text", "deaths_text", "reason") == [
        (0, 0, "12", "1", None), (0, 1, None, None, "bad_date"), (0, 2, None, None, "bad_date"),
        (1, 0, "1.50", "-0", "bad_count")]
    assert rows(parsed.where("fetch_id > 1"), "fetch_id", "position", "reason") == [
        (i, None, "not_json") for i in (2, 3, 5, 6, 7)]


def test_select_and_search_ignore_case(spark):
    dim = countries(spark)
    assert rows(lookup.select_entity(dim, "code", "aa "), "name") == [("Alpha",)]
    assert rows(lookup.search_entities(dim, "%RAV%"), "name") == [("Bravo",)]
    assert rows(lookup.search_entities(dim, "_lph_"), "name") == [("Alpha",)]


def test_peaks_and_normalisation(spark):
    daily = spark.createDataFrame(
        [(1, "P", 0, 0, 2.0, -2.0, ts("06-01")), (2, "P", 0, 0, -1.0, -1.0, ts("06-02")),
         (3, "P", 0, 0, 4.0, None, ts("06-03"))], SCHEMAS["daily"])
    peaks = series.series_peaks(daily).first()
    assert (peaks.peak_confirmed7dave, peaks.peak_deaths7dave) == (4.0, 0.0)
    indexed = daily.withColumn("series", F.lit("p")).withColumn(
        "daily_index", (F.col("reading_id") - 1).cast("bigint"))
    norm = series.normalize_series(indexed).orderBy("measure", "reading_id")
    assert rows(norm, "measure", "x", "y") == [("confirmed", 0.0, 0.5), ("confirmed", 0.5, -0.25),
                                               ("confirmed", 1.0, 1.0)]


def test_detect_changes_priority(spark):
    data = [("P", "06-01", "1/0"), ("P", "06-02", "1/0"), ("P", "06-03", "2/1"), ("P", "06-04", "2/2"),
            ("P", "06-05", "1/2")]
    got = rows(series.detect_changes(cumulative(spark, data)).orderBy("date"), "id", "changed")
    assert got == [(3, "confirmed"), (4, "deaths"), (5, "confirmed")]


def test_most_recent_breaks_ties_by_country(spark):
    got = rows(lookup.most_recent(cumulative(spark), 3), "rank", "country", "date")
    assert got == [(1, "Alpha", ts("06-02")), (2, "Bravo", ts("06-02")), (3, "Delta", ts("06-02"))]


def test_watchlist_and_cyclic_page(spark):
    snap = _snap(spark, "entity")
    codes = spark.createDataFrame([(1, "BB"), (2, "ZZ"), (3, "AA")], SCHEMAS["watchlist"])
    assert rows(lookup.watchlist(snap, codes), "position", "country") == [(1, "Bravo"), (3, "Alpha")]
    page = rows(lookup.cyclic_page(snap, start=2, size=4).orderBy("slot"), "country")
    assert page == [("Cote dOr",), ("Alpha",), ("Bravo",), ("Cote dOr",)]


def test_outcome_split(spark):
    est = spark.createDataFrame([("A", "AA", 66.0, 8.5, 50.0)],
                                "country string, iso string, confirmed_now double, deaths_now double, rec double")
    assert estimates.outcome_split(est, "rec").first().active_now == 16.0
    assert estimates.outcome_split(est).first().active_now == 0.0


def test_project_stock_and_shares(spark):
    t1, t2 = dt.datetime(2020, 6, 2, 20, 24, 25), dt.datetime(2020, 6, 2, 20, 50, 10)
    anchors = spark.createDataFrame([("World", t1, 59031352, 24782775, t2, 59038216, 24785657, 7788691955),
                                     ("Same", t2, 1, 1, t2, 2, 2, 100)], SCHEMAS["population_anchors"])
    got = [rows(estimates.project_stock(anchors, at).where("country = 'World'"), "population")[0][0]
           for at in (t2, t2 + dt.timedelta(seconds=1545), t2 + dt.timedelta(days=1))]
    assert got == [7788691955, 7788695937, 7788914638]
    assert rows(estimates.project_stock(anchors, t2).where("country = 'Same'"), "population") == [(None,)]
    values = spark.createDataFrame([(380000.0, 6300000.0)], "deaths_now double, recovered_now double")
    pop = spark.createDataFrame([(7788691955,)], "population bigint")
    share = estimates.population_share(values, pop).first()
    assert (share.recovered_cells, round(share.deaths_cells, 6), share.people_per_cell) == (10, 0.642848, 591172)


def test_format_report(spark):
    est = spark.createDataFrame([("A", "AA", 1234567.9, -1234.5, ts("06-02 20:24:25"))],
                                "country string, iso string, confirmed_now double, deaths_now double, "
                                "latestdate timestamp_ntz")
    r = estimates.format_report(est).first()
    assert (r.code, r.confirmed, r.deaths, r.latest) == ("aa", "1,234,567", "-1,234", "02/06/2020 20:24:25")


def test_names_match_ignoring_case_and_trailing_spaces(spark):
    data = [("Alpha", "06-01", "1/0"), ("ALPHA ", "06-02", "3/0"), (" alpha", "06-03", "9/0")]
    daily = series.build_daily(cumulative(spark, data))
    assert rows(daily, "country", "confirmed") == [("ALPHA ", 2)]
    codes = lookup.attach_codes(cumulative(spark, data), countries(spark))
    assert sorted(rows(codes, "country", "code")) == [("ALPHA ", "AA"), ("Alpha", "AA")]


def test_wall_clock_parsing_ignores_the_session_time_zone(spark):
    from tally.functions.timeutil import micros_between, parse_wall_clock
    df = spark.createDataFrame([("2020-03-08T02:30:00Z", "2020-03-08 03:30:00")], "a string, b string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(parse_wall_clock(F.col("a")).alias("a"), parse_wall_clock(F.col("b")).alias("b")) \
              .select("a", micros_between(F.col("a"), F.col("b")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.a == dt.datetime(2020, 3, 8, 2, 30) and r.d == 3_600_000_000
