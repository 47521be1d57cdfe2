"""Snapshot jobs over the stored tables, each with its DuckDB statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import snapshot as ops
from tally.plans.series import _READINGS_SQL
from tally.sources.store import read_table

_RANKED_SQL = _READINGS_SQL + """,
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY series ORDER BY date DESC) AS dr FROM readings),
cutoff AS (SELECT max(date) AS cut FROM cumulative),
ranked_global AS (
  SELECT r.*, dense_rank() OVER (PARTITION BY series ORDER BY date DESC) AS drg
  FROM readings r, cutoff WHERE r.date < cutoff.cut),
dim AS (SELECT rtrim(lower(name), ' ') AS series, code FROM countries WHERE name IS NOT NULL)"""

_SNAPSHOT_SELECT = """
SELECT l.country, dim.code AS iso, l.confirmed AS latestconfirmed, p.confirmed AS yesterdayconfirmed,
       l.deaths AS latestdeaths, p.deaths AS yesterdaydeaths, l.date AS latestdate,
       p.date AS secondlatestdate
FROM (SELECT * FROM ranked WHERE dr = 1) l
JOIN {previous} p USING (series)
JOIN dim USING (series)"""

_ENTITY_SNAPSHOT_SQL = _RANKED_SQL + ",\nsnapshot AS (" + _SNAPSHOT_SELECT.format(
    previous="(SELECT * FROM ranked WHERE dr = 2)") + ")"


def _cum(spark, d):
    return read_table(spark, d, "cumulative")


def _dim(spark, d):
    return read_table(spark, d, "countries")


def latest_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's reading or readings at its newest date."""
    return ops.latest_per_entity(_cum(spark, tables_dir))


LATEST_PER_ENTITY_SQL = "WITH " + _RANKED_SQL + """
SELECT id, country, confirmed, deaths, date FROM ranked WHERE dr = 1"""


def previous_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's readings at the newest date before its own latest date."""
    return ops.previous_per_entity(_cum(spark, tables_dir))


PREVIOUS_PER_ENTITY_SQL = "WITH " + _RANKED_SQL + """
SELECT id, country, confirmed, deaths, date FROM ranked WHERE dr = 2"""


def previous_per_entity_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's readings at its newest date before the table's newest date."""
    return ops.previous_per_entity_global(_cum(spark, tables_dir))


PREVIOUS_PER_ENTITY_GLOBAL_SQL = "WITH " + _RANKED_SQL + """
SELECT id, country, confirmed, deaths, date FROM ranked_global WHERE drg = 1"""


def before_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows strictly older than the newest date of the whole table."""
    return ops.before_latest(_cum(spark, tables_dir))


BEFORE_LATEST_SQL = """
SELECT id, country, confirmed, deaths, date FROM cumulative
WHERE date < (SELECT max(date) FROM cumulative)"""


def pair_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's latest and previous readings on one row."""
    return ops.snapshot_pairs(_cum(spark, tables_dir)).select(
        "country", "latest_id", "previous_id", "latestconfirmed", "yesterdayconfirmed",
        "latestdeaths", "yesterdaydeaths", "latestdate", "secondlatestdate")


PAIR_SNAPSHOTS_SQL = "WITH " + _RANKED_SQL + """
SELECT l.country, l.id AS latest_id, p.id AS previous_id, l.confirmed AS latestconfirmed,
       p.confirmed AS yesterdayconfirmed, l.deaths AS latestdeaths, p.deaths AS yesterdaydeaths,
       l.date AS latestdate, p.date AS secondlatestdate
FROM (SELECT * FROM ranked WHERE dr = 1) l JOIN (SELECT * FROM ranked WHERE dr = 2) p USING (series)"""


def get_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place, latest and previous readings with the place code."""
    return ops.recent_snapshot(_cum(spark, tables_dir), _dim(spark, tables_dir), mode="entity")


GET_RECENT_SQL = "WITH " + _ENTITY_SNAPSHOT_SQL + "\nSELECT * FROM snapshot"


def get_recent_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with "previous" cut at the table's newest date."""
    return ops.recent_snapshot(_cum(spark, tables_dir), _dim(spark, tables_dir), mode="global")


GET_RECENT_AS_WRITTEN_SQL = "WITH " + _RANKED_SQL + _SNAPSHOT_SELECT.format(
    previous="(SELECT * FROM ranked_global WHERE drg = 1)")


def entity_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity-mode snapshot without its final sort, for reuse."""
    return ops.recent_snapshot(_cum(spark, tables_dir), _dim(spark, tables_dir), ordered=False)


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row totalling the snapshot, with dates of its first entry."""
    return ops.grand_total(entity_snapshot(spark, tables_dir))


_GRAND_TOTAL_SQL = """
total AS (
  SELECT count(*) AS entities,
         CAST(sum(latestconfirmed) AS BIGINT) AS latestconfirmed,
         CAST(sum(yesterdayconfirmed) AS BIGINT) AS yesterdayconfirmed,
         CAST(sum(latestdeaths) AS BIGINT) AS latestdeaths,
         CAST(sum(yesterdaydeaths) AS BIGINT) AS yesterdaydeaths,
         arg_min(latestdate, (lower(country), country, latestdate)) AS latestdate,
         arg_min(secondlatestdate, (lower(country), country, latestdate)) AS secondlatestdate
  FROM snapshot HAVING count(*) > 0)"""

GRAND_TOTAL_SQL = "WITH " + _ENTITY_SNAPSHOT_SQL + "," + _GRAND_TOTAL_SQL + "\nSELECT * FROM total"


def with_total_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot plus its World total row."""
    return ops.with_total_row(entity_snapshot(spark, tables_dir))


_WITH_TOTAL_SQL = _ENTITY_SNAPSHOT_SQL + "," + _GRAND_TOTAL_SQL + """,
entries AS (
  SELECT * FROM snapshot
  UNION ALL
  SELECT 'World', 'XX', latestconfirmed, yesterdayconfirmed, latestdeaths, yesterdaydeaths,
         latestdate, secondlatestdate FROM total)"""

WITH_TOTAL_ROW_SQL = "WITH " + _WITH_TOTAL_SQL + "\nSELECT * FROM entries"
