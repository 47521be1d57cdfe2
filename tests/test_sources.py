"""Sources and sinks: feed fetching, JSON feeds, the layered store, tables."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tally.operators import ingest
from tally.sources import feeds
from tally.sources.store import TableStore, new_work_dir, read_table
from tally.sources.tables import SCHEMAS, append_rows, create_tables, replace_table, scan_table


def test_fetch_series_feed_keeps_bodies_and_errors(spark):
    landing = tempfile.mkdtemp(prefix="tally-feed-")
    # Made-up series document for one made-up code.
    with open(os.path.join(landing, "AA.json"), "w") as f:
        json.dump([{"Date": "2020-06-01T00:00:00Z", "Confirmed": 1, "Deaths": 0}], f)
    entities = spark.createDataFrame([("Alpha", "AA"), ("Bravo", "BB"), ("Alpha", "AA")], "name string, code string")
    got = feeds.fetch_series_feed(entities, "file://" + landing + "/{code}.json", partitions=2)
    by_code = {r.code: r for r in got.collect()}
    assert set(by_code) == {"AA", "BB"}
    assert by_code["AA"].error is None and by_code["AA"].status == 200
    assert json.loads(by_code["AA"].body)[0]["Confirmed"] == 1
    assert by_code["BB"].body is None and by_code["BB"].error
    landed = feeds.as_landed(got)
    points = ingest.parse_payloads(landed)
    assert points.count() == 1


def test_fetched_documents_are_numbered_by_code_without_moving(spark):
    # Made-up answers; each body names the task that fetched it.
    fetched = (spark.range(0, 40, 1, 4).withColumn("code", F.format_string("%02d", F.col("id") * 7 % 20))
               .select("code", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"),
                       F.spark_partition_id().cast("string").alias("body")))
    landed = feeds.as_landed(fetched, 5).withColumn("task", F.spark_partition_id().cast("string")).collect()
    assert sorted(r.fetch_id for r in landed) == list(range(5, 45))
    assert [r.code for r in sorted(landed)] == sorted(r.code for r in landed)
    assert all(r.body == r.task for r in landed)


def test_entity_feed_json(spark):
    landing = tempfile.mkdtemp(prefix="tally-entities-")
    # Made-up entity list.
    with open(os.path.join(landing, "countries.json"), "w") as f:
        json.dump([{"Country": "Cote d'Or", "Slug": "cote-d'or", "ISO2": "CC", "Extra": 1}], f)
    df = ingest.read_entity_feed_json(spark, landing)
    assert [tuple(r) for r in df.collect()] == [("Cote d'Or", "cote-d'or", "CC")]


def test_store_ignores_incomplete_writes_and_replays(spark):
    store = TableStore(spark, new_work_dir(spark, "test-store"))
    rows = spark.createDataFrame([(1, "A", 1, 0, None)], SCHEMAS["cumulative"])
    assert store.append(rows, "cumulative", "b1") is True
    assert store.append(rows, "cumulative", "b1") is False  # a replayed label adds nothing
    # A write that never committed: files present, no commit marker.
    rows.write.parquet(f"{store.root}/cumulative/batch=b2@crashed")
    os.remove(f"{store.root}/cumulative/batch=b2@crashed/_SUCCESS".replace("file:", ""))
    assert store.read("cumulative").count() == 1
    assert not store.has_batch("cumulative", "b2")
    assert store.append(rows, "cumulative", "b2") is True  # a new attempt beside the crashed one
    assert store.read("cumulative").count() == 2
    daily = spark.createDataFrame([(1, "A", 1, 0, 1.0, 0.0, None)], SCHEMAS["daily"])
    store.replace(daily, "daily")
    store.replace(daily.union(daily), "daily")
    assert store.read("daily").count() == 2


def test_catalog_tables_defaults_append_and_replace(spark):
    db = "tally_test_db"
    create_tables(spark, db, location=tempfile.mkdtemp(prefix="tally-db-"))
    spark.sql(f"INSERT INTO {db}.countries (id, code) VALUES (1, 'AA')")
    row = spark.table(f"{db}.countries").first()
    assert (row.name, row.slug, row.code) == ("0", "0", "AA")
    facts = spark.createDataFrame([(1, "A", 1, 0, None), (2, "A", 3, 0, None)], SCHEMAS["cumulative"])
    append_rows(facts, f"{db}.cumulative")
    append_rows(facts, f"{db}.cumulative")
    assert scan_table(spark, None, None, table=f"{db}.cumulative").count() == 4
    replace_table(facts.limit(1), f"{db}.cumulative")
    assert spark.table(f"{db}.cumulative").count() == 1
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_landed_documents_are_decoded_a_few_at_a_time(spark, tables):
    size, own = "spark.sql.parquet.columnarReaderBatchSize", spark.newSession()
    read_table(own, tables("sf0.001"), "series_payloads")
    assert int(own.conf.get(size)) * 200_000 < 32 << 20  # bytes in a batch of documents of 200 kB
    own.conf.set(size, "7")
    read_table(own, tables("sf0.001"), "series_payloads")
    assert own.conf.get(size) == "7"
