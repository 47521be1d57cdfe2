"""Rows that are easily lost or miscounted, with hand-worked results."""

import datetime as dt

from tally.operators import ingest, lookup, series

D = dt.datetime
FACTS = "id long, country string, confirmed long, deaths long, date timestamp_ntz"


def test_days_without_a_place_name_count(spark):
    facts = spark.createDataFrame([(1, "A", 1, 0, D(2020, 1, 1)), (2, None, 1, 0, D(2020, 1, 1)),
                                   (3, None, 2, 0, D(2020, 1, 3)), (4, "B", 2, 0, None)], FACTS)
    assert sorted(map(tuple, series.reporting_per_day(facts).collect())) == [
        (dt.date(2020, 1, 1), 1, 2), (dt.date(2020, 1, 3), 0, 1)]
    assert [(r[0], r[2]) for r in series.lagging_entities(facts).collect()] == [("a", 2)]


def test_a_fetch_with_two_times_is_one_fetch(spark):
    feed = spark.createDataFrame([(1, D(2020, 1, 1)), (2, D(2020, 1, 2)), (2, D(2020, 1, 3))],
                                 "fetch_id long, fetched_at timestamp_ntz")
    assert sorted((r.fetch_id, r._rank) for r in ingest.fetches(feed).collect()) == [(1, 2), (2, 1)]


def test_a_final_line_break_is_part_of_the_text(spark):
    names = spark.createDataFrame([("Newport",), ("Newport\n",)], "name string")
    assert names.where(names.name.rlike(lookup.like_regex("%port"))).count() == 1
    points = spark.createDataFrame([(1, 0, "2020-01-01T00:00:00Z", "12\n", "3")],
                                   "fetch_id long, position int, date_text string, confirmed_text string, deaths_text string")
    assert ingest.clean_observations(points).first().reject_reason == "bad_count"


def test_stored_days_without_a_name_hide_nothing(spark):
    facts = spark.createDataFrame([(1, None, 1, 0, D(2020, 1, 1)), (2, "A ", 1, 0, D(2020, 1, 1))], FACTS)
    assert [r._k for r in ingest.named_days(facts).collect()] == ["a"]


def test_text_that_holds_a_point_is_not_a_point(spark):
    """Made-up documents whose elements are text, some of it with escapes, beside real points."""
    point = '{"Date":"2020-01-01T00:00:00Z","Confirmed":1,"Deaths":0,"City":"a, \\"{b"}'
    text = point.replace("\\", "").replace('"a, "{b"', '""').replace('"', '\\"')
    bodies = [f'["{text}", {point}]', f'[{point},"  {text}"]', f'["\\u007b{text[1:]}"]', f'["\\n{text}", 3, [], null]']
    landed = spark.createDataFrame([(i, "AA", 200, b) for i, b in enumerate(bodies)],
                                   "fetch_id long, code string, status int, body string")
    found = {(r.fetch_id, r.position): r.reason for r in ingest.classify_payloads(landed).collect()}
    assert found == {(0, 0): "bad_date", (0, 1): None, (1, 0): None, (1, 1): "bad_date", (2, 0): "bad_date",
                     **{(3, i): "bad_date" for i in range(4)}}
