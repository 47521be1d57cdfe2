"""Look-up and ordering jobs over the stored tables, with DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.keys import place_key, strip_apostrophes
from tally.operators import lookup as ops
from tally.operators.ingest import current_fetch
from tally.operators import series as series_ops
from tally.plans.series import _DAILY_SQL
from tally.plans.snapshot import _ENTITY_SNAPSHOT_SQL, entity_snapshot
from tally.sources.store import read_table, stored_daily


def _cum(spark, d):
    return read_table(spark, d, "cumulative")


def _dim(spark, d):
    return read_table(spark, d, "countries")


def select_entity(spark: SparkSession, tables_dir: str, code: str = "vh ") -> DataFrame:
    """Stored places whose code matches, ignoring case and trailing spaces."""
    return ops.select_entity(_dim(spark, tables_dir), "code", code)


SELECT_ENTITY_SQL = """
SELECT * FROM countries WHERE rtrim(lower(code), ' ') = rtrim(lower('vh '), ' ')"""


def search_countries(spark: SparkSession, tables_dir: str, pattern: str = "%port%") -> DataFrame:
    """Stored places whose name matches a LIKE pattern, case ignored."""
    return ops.search_entities(_dim(spark, tables_dir), pattern)


SEARCH_COUNTRIES_SQL = """
SELECT * FROM countries WHERE name ILIKE '%port%'"""


def attach_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact with the code of every dimension row of its place."""
    return ops.attach_codes(_cum(spark, tables_dir), _dim(spark, tables_dir))


ATTACH_CODES_SQL = """
SELECT f.id, c.id AS country_id, f.country, c.code, f.confirmed, f.deaths, f.date
FROM cumulative f JOIN countries c ON rtrim(lower(f.country), ' ') = rtrim(lower(c.name), ' ')"""


def current_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest entity-feed fetch (latest fetched_at, then fetch_id)."""
    return current_fetch(read_table(spark, tables_dir, "country_feed"))


_CURRENT_FEED_SQL = """
current_feed AS (
  SELECT * FROM country_feed WHERE fetch_id = (
    SELECT fetch_id FROM country_feed ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)),
clean_feed AS (
  SELECT fetch_id, replace(country, '''', '') AS name, replace(slug, '''', '') AS slug,
         replace(iso2, '''', '') AS code
  FROM current_feed)"""


def restrict_to_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of places present in the current entity feed."""
    feed = current_feed(spark, tables_dir).select(strip_apostrophes("country").alias("name"))
    return ops.restrict_to_feed(_cum(spark, tables_dir), feed)


RESTRICT_TO_FEED_SQL = "WITH " + _CURRENT_FEED_SQL + """
SELECT * FROM cumulative
WHERE rtrim(lower(country), ' ') IN (SELECT rtrim(lower(name), ' ') FROM clean_feed WHERE name IS NOT NULL)"""


def watchlist_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows for the ordered watchlist; unknown codes left out."""
    return ops.watchlist(entity_snapshot(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


WATCHLIST_LOOKUP_SQL = "WITH " + _ENTITY_SNAPSHOT_SQL + """
SELECT w.position, s.* FROM watchlist w JOIN snapshot s ON s.iso = w.code"""


def cyclic_page(spark: SparkSession, tables_dir: str, start: int = 2, size: int = 14) -> DataFrame:
    """A wrapping page of name-ordered snapshot entries."""
    return ops.cyclic_page(entity_snapshot(spark, tables_dir), start=start, size=size)


CYCLIC_PAGE_SQL = "WITH " + _ENTITY_SNAPSHOT_SQL + """,
e AS (SELECT country, iso, row_number() OVER (ORDER BY lower(country), country, iso NULLS LAST) - 1 AS idx
      FROM snapshot),
n AS (SELECT count(*) AS n FROM e)
SELECT CAST(s.slot AS INTEGER) AS slot, e.country, e.iso
FROM range(14) s(slot), n, e WHERE n.n > 0 AND e.idx = (2 + s.slot) % n.n"""


def newest_facts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k newest cumulative rows."""
    return ops.most_recent(_cum(spark, tables_dir), k)


NEWEST_FACTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC, country ASC NULLS LAST, id) AS INTEGER) AS rank,
       id, country, confirmed, deaths, date
FROM cumulative WHERE date IS NOT NULL
ORDER BY date DESC, country ASC NULLS LAST, id LIMIT 20"""


def ordered_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cumulative rows in place and date order with their position."""
    return ops.ordered_history(_cum(spark, tables_dir))


ORDERED_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY rtrim(lower(country), ' ') ASC NULLS FIRST, date ASC NULLS FIRST, id) AS pos,
       id, country, confirmed, deaths, date FROM cumulative"""


def country_history(spark: SparkSession, tables_dir: str, name: str = "Varnholm") -> DataFrame:
    """One place's full stored history in date order."""
    return ops.entity_history(_cum(spark, tables_dir), name)


COUNTRY_HISTORY_SQL = """
SELECT id, country, confirmed, deaths, date FROM cumulative
WHERE rtrim(lower(country), ' ') = rtrim(lower('Varnholm'), ' ')
ORDER BY date NULLS FIRST, id"""


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose name matches no stored place, per exact spelling."""
    return ops.orphan_facts(_cum(spark, tables_dir), _dim(spark, tables_dir))


ORPHAN_FACTS_SQL = """
SELECT country, count(*) AS readings, min(date) AS first_date, max(date) AS last_date
FROM cumulative f
WHERE f.country IS NULL OR NOT EXISTS (
  SELECT 1 FROM countries c WHERE rtrim(lower(c.name), ' ') = rtrim(lower(f.country), ' '))
GROUP BY country"""


def duplicate_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slugs stored more than once in the place dimension."""
    return ops.duplicate_countries(_dim(spark, tables_dir))


DUPLICATE_COUNTRIES_SQL = """
SELECT slug, count(*) AS copies, list(id ORDER BY id) AS ids
FROM countries WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) >= 2"""


def daily_for_code(spark: SparkSession, tables_dir: str, code: str = "VH") -> DataFrame:
    """Daily increments and means of the places carrying a code, by date.

    They come from the stored ``daily`` where a load has left one. Otherwise
    only the matching places' series are derived: the windows run per place,
    so restricting whole places first gives the same rows as deriving every
    place and filtering afterwards."""
    dim = (_dim(spark, tables_dir)
           .where(F.col("name").isNotNull() & (place_key("code") == place_key(F.lit(code))))
           .select(place_key("name").alias("series"), F.col("code")))
    daily = stored_daily(spark, tables_dir)
    if daily is None:
        facts = _cum(spark, tables_dir).withColumn("series", place_key("country"))
        daily = series_ops.build_daily(facts.join(dim, "series", "left_semi").drop("series"))
    out = daily.withColumn("series", place_key("country")).join(dim, "series")
    return out.select("country", "code", "confirmed", "deaths", "confirmed7dave", "deaths7dave",
                      "date", "reading_id").orderBy("date", "reading_id")


DAILY_FOR_CODE_SQL = "WITH " + _DAILY_SQL + """
SELECT d.country, c.code, d.confirmed, d.deaths, d.confirmed7dave, d.deaths7dave, d.date, d.reading_id
FROM daily d JOIN countries c ON rtrim(lower(c.name), ' ') = d.series
WHERE d.rn > 1 AND rtrim(lower(c.code), ' ') = rtrim(lower('VH'), ' ')
ORDER BY d.date, d.reading_id"""
