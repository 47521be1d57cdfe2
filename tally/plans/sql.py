"""SQL surface: the stored tables, ``daily`` and the snapshot as temporary
views, and the per-code daily series as a SQL table function, so that the
original procedures and manual queries run as plain Spark SQL:

    SELECT * FROM getrecent
    SELECT * FROM getdailyforcountry('AL')
    SELECT id, country, confirmed, deaths, date FROM cumulative ORDER BY date DESC LIMIT 20
    SELECT * FROM countries WHERE name ILIKE '%kore%'
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tally.operators.series import build_daily
from tally.operators.snapshot import recent_snapshot
from tally.sources.store import read_table, stored_daily

TABLES = ["countries", "country_feed", "cumulative", "series_payloads", "population_anchors", "watchlist", "ticks"]

GET_DAILY_FOR_COUNTRY = """
CREATE OR REPLACE TEMPORARY FUNCTION getdailyforcountry(countrycode STRING)
RETURNS TABLE (country STRING, code STRING, confirmed BIGINT, deaths BIGINT,
               confirmed7dave DOUBLE, deaths7dave DOUBLE, date TIMESTAMP_NTZ)
RETURN
  SELECT d.country, c.code, d.confirmed, d.deaths, d.confirmed7dave, d.deaths7dave, d.date
  FROM daily d JOIN countries c ON rtrim(lower(c.name)) = rtrim(lower(d.country))
  WHERE rtrim(lower(c.code)) = rtrim(lower(countrycode))
  ORDER BY d.date, d.reading_id"""


def register_sql(spark: SparkSession, tables_dir: str) -> list[str]:
    """Registers the views and the table function; returns the view names."""
    views = []
    for name in TABLES:
        try:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            views.append(name)
        except Exception as e:  # a folder without some of the landed tables
            if "PATH_NOT_FOUND" not in str(e):
                raise
    cumulative = spark.table("cumulative")
    daily = stored_daily(spark, tables_dir)
    (build_daily(cumulative) if daily is None else daily).createOrReplaceTempView("daily")
    recent_snapshot(cumulative, spark.table("countries"), mode="entity").createOrReplaceTempView("getrecent")
    recent_snapshot(cumulative, spark.table("countries"), mode="global").createOrReplaceTempView(
        "getrecent_as_written")
    spark.sql(GET_DAILY_FOR_COUNTRY)
    return views + ["daily", "getrecent", "getrecent_as_written"]
