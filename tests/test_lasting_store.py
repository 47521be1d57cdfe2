"""Queries read what earlier loads wrote to the folder that the session names."""

import datetime as dt
import json

import pytest

from tally.plans import ingest, lookup
from tally.plans.sql import register_sql
from tally.sources.store import CONF_STORE, TableStore, new_work_dir, read_table
from tally.sources.tables import SCHEMAS


@pytest.fixture
def small_tables(spark):
    """Made-up tables: place A with one stored day, place B not stored yet, and
    a fetched history of each."""
    folder = new_work_dir(spark, "test-tables")
    day = dt.datetime(2021, 5, 1)

    def history(*counts):
        return json.dumps([{"Date": f"2021-05-0{i}T00:00:00Z", "Confirmed": c, "Deaths": 0}
                           for i, c in enumerate(counts, 1)])
    data = {"countries": [(1, "A", "a", "AA", None, None)],
            "cumulative": [(1, "A", 10, 0, day)],
            "country_feed": [(1, day, "A", "a", "AA"), (1, day, "B", "b", "BB")],
            "series_payloads": [(1, "AA", day, 200, history(99, 14)), (2, "BB", day, 200, history(1, 2, 4))]}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    spark.conf.set(CONF_STORE, new_work_dir(spark, "test-lasting"))
    yield folder
    spark.conf.unset(CONF_STORE)


def test_load_query_load_again(spark, small_tables):
    def load():
        return {(r.metric, r.country): r.n for r in ingest.refresh(spark, small_tables).collect()}

    assert load() == {("places_fetched", None): 2, ("places_added", None): 1, ("rows_added_total", None): 4,
                      ("rows_added", "A"): 1, ("rows_added", "B"): 3}
    a = [(r.country, r.confirmed) for r in lookup.daily_for_code(spark, small_tables, "AA").collect()]
    b = [(r.country, r.confirmed) for r in lookup.daily_for_code(spark, small_tables, "BB").collect()]
    assert (a, b) == ([("A", 4)], [("B", 1), ("B", 2)])
    assert [r.confirmed for r in lookup.ordered_history(spark, small_tables).orderBy("pos").collect()] == [10, 14, 1, 2, 4]

    assert load() == {("places_fetched", None): 2, ("places_added", None): 0, ("rows_added_total", None): 0}
    register_sql(spark, small_tables)
    assert spark.sql("SELECT confirmed FROM getdailyforcountry('bb')").count() == 2
    assert spark.sql("SELECT * FROM cumulative").count() == 5


class Stopped(Exception):
    pass


def test_load_stopped_after_any_write_can_be_run_again(spark, small_tables, monkeypatch):
    """Whichever write or publication a load stops after, running it again leaves the same tables."""
    columns = {"countries": ["name", "slug", "code"], "cumulative": ["country", "date", "confirmed", "deaths"],
               "daily": ["country", "date", "confirmed", "deaths", "confirmed7dave"], "rejects": ["fetch_id", "reason"]}

    def stored():
        assert read_table(spark, small_tables, "cumulative").groupBy("id").count().where("count > 1").isEmpty()
        return {name: sorted(map(tuple, read_table(spark, small_tables, name).select(*cols).collect()))
                for name, cols in columns.items()}

    ingest.refresh(spark, small_tables)
    expected = stored()
    publish = TableStore.publish
    steps = stops = 0

    def stopping(store, changes):
        """Stops with everything written and nothing visible, or right after it became visible."""
        nonlocal steps
        for action in (lambda: None, lambda: publish(store, changes)):
            action()
            steps += 1
            if steps == stops:
                raise Stopped

    finished = False
    while not finished:
        spark.conf.set(CONF_STORE, new_work_dir(spark, "test-stopped"))
        steps, stops = 0, stops + 1
        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "publish", stopping)
            try:
                ingest.refresh(spark, small_tables)
                finished = True
            except Stopped:
                pass
        ingest.refresh(spark, small_tables)
        assert stored() == expected, f"stopped at step {stops}"
    assert stops > 5


def test_a_second_load_parses_nothing_and_leaves_the_store_as_it_is(spark, small_tables, monkeypatch):
    ingest.refresh(spark, small_tables)
    store = TableStore(spark, spark.conf.get(CONF_STORE), small_tables)
    before = store._state()
    with monkeypatch.context() as patch:
        patch.setattr(ingest.ops, "classify_payloads", lambda *_: pytest.fail("parsed a document again"))
        ingest.refresh(spark, small_tables)
    assert store._state() == before
    assert [tuple(r) for r in store.read("loaded_documents").orderBy("fetch_id").collect()] == [(1, 1, 1, 0), (2, 1, 3, 0)]


def test_revised_counts_are_corrected_once(spark, small_tables):
    """The fetched history gives 99 for A's first day, where 10 is stored."""
    ingest.refresh(spark, small_tables)
    day = dt.datetime(2021, 5, 1)
    assert [tuple(r) for r in ingest.apply_revisions(spark, small_tables).collect()] == [(1, "A", day, 10, 0, 99, 0)]
    stored = read_table(spark, small_tables, "cumulative").orderBy("country", "date").collect()
    assert [(r.country, r.confirmed) for r in stored] == [("A", 99), ("A", 14), ("B", 1), ("B", 2), ("B", 4)]
    assert sorted((r.country, r.confirmed) for r in read_table(spark, small_tables, "daily").collect()) == [
        ("A", -85), ("B", 1), ("B", 2)]
    store = TableStore(spark, spark.conf.get(CONF_STORE), small_tables)
    before = store._state()
    assert ingest.apply_revisions(spark, small_tables).collect() == [] and store._state() == before


def test_buckets_may_change_between_builds(spark, small_tables):
    whole = sorted(map(tuple, ingest.rebuild_daily(spark, small_tables).drop("reading_id").collect()))
    spark.conf.unset(CONF_STORE)
    for buckets in (1, 3, 200):
        rows = ingest.daily_by_bucket(spark, small_tables, buckets).collect()
        assert sorted((r.country, r.confirmed) for r in rows) == [("A", 4), ("B", 1), ("B", 2)]
        assert len({(r.country, r.bucket) for r in rows}) == 2
    assert whole == []  # one stored reading gives no increment yet
