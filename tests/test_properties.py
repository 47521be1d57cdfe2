"""Properties that hold whatever the data: splitting busy places, input
order and partitioning, telescoping increments, idempotent reloads and
streaming equal to batch."""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators import sequence, series
from tally.plans import ingest as ingest_jobs
from tally.sources.store import TableStore, new_work_dir, read_table
from tally.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck, rows


def test_busy_places_split_into_chunks_give_identical_results(spark, tables):
    cum = read_table(spark, tables("sf0.01"), "cumulative")
    for op in (series.build_daily, series.daily_deltas, series.detect_changes):
        plain = op(cum)
        chunked = op(cum, max_rows=97)
        assert rows(plain.toPandas()) == rows(chunked.toPandas()), op.__name__


def test_input_order_and_partitioning_do_not_matter(spark, tables):
    cum = read_table(spark, tables("sf0.001"), "cumulative")
    shuffled = cum.repartition(5, F.rand(7)).orderBy(F.rand(3))
    assert rows(series.build_daily(cum).toPandas()) == rows(series.build_daily(shuffled).toPandas())


readings = st.lists(st.tuples(st.sampled_from(["Alpha", "alpha ", "Bravo"]),
                              st.integers(0, 40), st.integers(0, 23),
                              st.integers(-5, 10_000), st.integers(-5, 500)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings)
def test_increments_telescope_and_match_brute_force(spark, data):
    # Made-up readings: names, day offsets, hours and counts drawn at random.
    base = dt.datetime(2020, 3, 1)
    rows_in = [(i + 1, c, conf, dth, base + dt.timedelta(days=d, hours=h))
               for i, (c, d, h, conf, dth) in enumerate(data)]
    df = spark.createDataFrame(rows_in, SCHEMAS["cumulative"])
    got = {r.reading_id: r for r in series.build_daily(df, max_rows=3).collect()}
    by_place = {}
    for r in sorted(rows_in, key=lambda r: (r[4], r[0])):
        by_place.setdefault(r[1].lower().rstrip(" "), []).append(r)
    expected = {}
    for seq in by_place.values():
        deltas = []
        for prev, cur in zip(seq, seq[1:]):
            deltas.append((cur[0], cur[2] - prev[2], cur[3] - prev[3]))
            window = deltas[-7:]
            expected[cur[0]] = (deltas[-1][1], deltas[-1][2],
                                sum(d[1] for d in window) / len(window), sum(d[2] for d in window) / len(window))
        if len(seq) > 1:
            assert sum(d[1] for d in deltas) == seq[-1][2] - seq[0][2]
    assert set(got) == set(expected)
    for k, (c, d, cm, dm) in expected.items():
        r = got[k]
        assert (r.confirmed, r.deaths) == (c, d)
        assert abs(r.confirmed7dave - cm) < 1e-9 and abs(r.deaths7dave - dm) < 1e-9


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_second_refresh_adds_nothing(spark, tables, sf):
    d = tables(sf)
    store = TableStore(spark, new_work_dir(spark, "test-refresh"), base_dir=d)
    feed, payloads = read_table(spark, d, "country_feed"), read_table(spark, d, "series_payloads")
    first = {(r.metric, r.country): r.n for r in ingest_jobs.refresh_store(store, feed, payloads).collect()}
    before = store.read("cumulative").count()
    second = {(r.metric, r.country): r.n for r in ingest_jobs.refresh_store(store, feed, payloads).collect()}
    assert second == {("places_fetched", None): first[("places_fetched", None)],
                      ("places_added", None): 0, ("rows_added_total", None): 0}
    assert store.read("cumulative").count() == before
    ids = store.read("cumulative").select("id")
    assert ids.distinct().count() == ids.count()


def _land(df, folder, parts):
    """Writes ``df`` as ``parts`` files in ``order`` order, one write each."""
    lo, hi = df.agg(F.min("_o"), F.max("_o")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where((F.col("_o") >= lo + i * step) & (F.col("_o") < lo + (i + 1) * step)).drop("_o") \
          .coalesce(1).write.mode("append").parquet(folder)


def test_global_positions_with_busy_groups_split(spark, tables):
    from tally.plans import lookup
    d = tables("sf0.01")
    spark.conf.set(sequence.CONF_MAX_ROWS, "50")
    try:
        for job in (lookup.ordered_history, ingest_jobs.assign_ids):
            sql = getattr(lookup if job is lookup.ordered_history else ingest_jobs, job.__name__.upper() + "_SQL")
            assert_same(job(spark, d), duck(d, sql))
    finally:
        spark.conf.unset(sequence.CONF_MAX_ROWS)


positions_input = st.lists(st.tuples(st.sampled_from([None, "a", "b", "B", "c"]), st.integers(0, 30)),
                           min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(positions_input, st.booleans())
def test_row_positions_match_sorting(spark, data, nulls_first):
    # Made-up rows: a group name (or none), a time and a unique id.
    rows_in = [(g, t, i) for i, (g, t) in enumerate(data)]
    df = spark.createDataFrame(rows_in, "g string, t long, id long").repartition(3)
    group = F.col("g").asc_nulls_first() if nulls_first else F.col("g").asc_nulls_last()
    got = {r.id: r.pos for r in sequence.with_row_position(df, group, "t", "id").collect()}
    null_rank = (lambda g: 0 if g is None else 1) if nulls_first else (lambda g: 1 if g is None else 0)
    ordered = sorted(rows_in, key=lambda r: (null_rank(r[0]), r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(ordered)}


def test_chunks_are_even_whatever_the_dates(spark):
    # Made-up readings of one busy place: one dated 1900, a third without a date,
    # a third at one moment, the rest a minute apart.
    start = dt.datetime(2021, 5, 1)
    dates = ([dt.datetime(1900, 1, 1)] + [None] * 1000 + [start] * 1000
             + [start + dt.timedelta(minutes=i) for i in range(1, 1000)])
    df = spark.createDataFrame([("A", i, d) for i, d in enumerate(dates)],
                               "country string, id long, date timestamp_ntz").repartition(4)
    chunks = sequence.even_chunks(df, ["country", "date", "id"], 30)
    sizes = [r["count"] for r in chunks.groupBy(sequence.CHUNK).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 200

    out = sequence.sequence_windows(df, "country", ["date", "id"], 2, max_rows=100, compute=lambda frame, w:
                                    frame.withColumn("before", F.lag("id", 2).over(w)))
    ids = sorted(range(3000), key=lambda i: (dates[i] or dt.datetime.min, i))
    got = {r.id: (r[sequence.POSITION], r.before) for r in out.collect()}
    assert got == {i: (n, ids[n - 2] if n > 1 else None) for n, i in enumerate(ids)}


def test_array_pieces_concatenate_to_whole_arrays(spark, tables):
    cum = read_table(spark, tables("sf0.001"), "cumulative")
    daily = series.build_daily(cum, keep_series=True, max_rows=200)
    whole = {r.series: (list(r.confirmed7dave), list(r.deaths7dave))
             for r in series.series_arrays(daily.drop("series", "daily_index")).collect()}
    pieces = {}
    for r in series.series_array_pieces(daily, piece_rows=50).orderBy("series", "piece").collect():
        c, d = pieces.setdefault(r.series, ([], []))
        c.extend(r.confirmed7dave)
        d.extend(r.deaths7dave)
        assert len(r.confirmed7dave) <= 50
    assert pieces == whole


def test_tick_alerts_are_found_without_moving_every_estimate(spark, tables):
    from tally.plans import estimates
    alerts = estimates.change_alerts_at_ticks(spark, tables("sf0.001"))
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    after_pairing = plan.partition("NestedLoopJoin")
    assert after_pairing[1] and "Exchange" not in after_pairing[0] and "Window" not in after_pairing[0]
    assert_same(alerts, duck(tables("sf0.001"), estimates.CHANGE_ALERTS_AT_TICKS_SQL))
