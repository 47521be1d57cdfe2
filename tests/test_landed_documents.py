"""How landed documents are read: bodies leave the tasks that read them, which hold whole pages, before anything else is done."""

import re

from pyspark.sql import functions as F

from tally.operators import ingest
from tests import builders


def landed(spark):
    """Made-up documents, some landed twice, in as many parts as there are cores."""
    ids = spark.range(0, 64, 1, spark.sparkContext.defaultParallelism)
    day = F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("fetch_id") % 7).cast("int")), "yyyy-MM-dd")
    body = F.format_string('[{"Date":"%sT00:00:00Z","Confirmed":%d,"Deaths":0}]', day, F.col("fetch_id"))
    return (ids.select((F.col("id") % 50).alias("fetch_id"), F.lit("AA").alias("code"), F.lit(200).alias("status"))
            .withColumn("body", body))


def around_parsing(df) -> tuple[list[str], list[str]]:
    """Steps of the plan that move, sort or gather rows: those before documents are cut into points, and those after."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].splitlines()
    at = next(i for i, line in enumerate(plan) if "Generate posexplode" in line)
    depth = re.search(r"\w", plan[at]).start()
    below = []
    for line in plan[at + 1:]:
        if re.search(r"\w", line).start() <= depth:
            break
        below.append(line)

    def heavy(lines):
        return [m[0] for line in lines if (m := re.search(r"Exchange|\w*Aggregate|\w*Join|Sort\b", line))]
    return heavy(below), heavy(reversed(plan[:at]))


def test_copies_are_sought_after_parsed_rows_have_moved(spark):
    rows = ingest.classify_payloads(landed(spark))
    before, after = around_parsing(rows)
    assert before == ["Exchange"] and after == ["HashAggregate", "HashAggregate"]
    assert rows.count() == rows.select("fetch_id").distinct().count() == 50


def test_documents_read_by_one_task_are_parsed_by_many(spark):
    cores = spark.sparkContext.defaultParallelism
    read = landed(spark).repartition(cores, F.lit(1))  # like a file whose rows all go to one of its tasks
    tasks = ingest.spread_for_parsing(read).select("fetch_id", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 50  # copies of a document meet
    assert tasks.select("task").distinct().count() > cores // 2


def test_parsing_tasks_follow_the_documents_but_bodies_are_never_sorted(spark):
    def tasks(documents):
        return ingest.spread_for_parsing(landed(spark), documents).rdd.getNumPartitions()

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert tasks(None) == int(partitions)
    assert tasks(100 * ingest.DOCUMENTS_PER_TASK) == 100
    assert tasks(10_000 * ingest.DOCUMENTS_PER_TASK) == 200  # Spark sorts the rows that it moves to more tasks
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        assert tasks(None) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_places_are_matched_without_moving_documents(spark):
    feed = spark.createDataFrame([("Alpha", "AA"), ("Bravo", "BB")], "name string, code string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more places than a broadcast takes
    try:
        new = ingest.new_observations(feed, landed(spark), builders.cumulative(spark))
        before, after = around_parsing(new)
        assert before == ["Exchange"] and after[:2] == ["HashAggregate", "HashAggregate"]
        found = sorted((r.fetch_id, r.country, r.day.day) for r in new.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == [(i, "Alpha", i + 1) for i in range(7)]
