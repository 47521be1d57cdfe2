"""Estimate jobs: nowcasts, population shares, display cards and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import estimates as ops
from tally.operators import snapshot as snap_ops
from tally.operators.lookup import watchlist
from tally.plans.series import _DAILY_SQL, _READINGS_SQL
from tally.plans.snapshot import _WITH_TOTAL_SQL, entity_snapshot
from tally.operators.series import build_daily
from tally.plans.ingest import _NEW_POINTS_SQL, refresh_store, take_over
from tally.sources.store import TableStore, new_work_dir, read_table, stored_daily

AS_OF = ops.DEFAULT_AS_OF
_AS_OF_SQL = f"TIMESTAMP '{AS_OF}'"


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot entries plus the World row."""
    return snap_ops.with_total_row(entity_snapshot(spark, tables_dir))


def _line_sql(t: str, y0: str, y1: str) -> str:
    return (f"CAST({y0} AS DOUBLE) + (CAST(date_diff('microsecond', t0, {t}) AS DOUBLE) "
            f"/ nullif(CAST(date_diff('microsecond', t0, t1) AS DOUBLE), 0)) "
            f"* CAST({y1} - {y0} AS DOUBLE)")


_ANCHORED_SQL = _WITH_TOTAL_SQL + """,
anchored AS (SELECT *, CAST(CAST(secondlatestdate AS DATE) AS TIMESTAMP) AS t0,
                     CAST(CAST(latestdate AS DATE) AS TIMESTAMP) AS t1 FROM entries),
nowcast AS (
  SELECT country, iso, """ + _line_sql(_AS_OF_SQL, "yesterdayconfirmed", "latestconfirmed") + """ AS confirmed_now,
         """ + _line_sql(_AS_OF_SQL, "yesterdaydeaths", "latestdeaths") + """ AS deaths_now,
         latestdate
  FROM anchored)"""


def nowcast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every entry's counters estimated at ``as_of``."""
    return ops.nowcast(entries(spark, tables_dir), as_of)


NOWCAST_SQL = "WITH " + _ANCHORED_SQL + "\nSELECT country, iso, confirmed_now, deaths_now FROM nowcast"


def outcome_split(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Estimated confirmed split into recovered (placeholder) and active."""
    return ops.outcome_split(nowcast(spark, tables_dir, as_of))


OUTCOME_SPLIT_SQL = "WITH " + _ANCHORED_SQL + """
SELECT country, iso, confirmed_now, confirmed_now AS recovered_now,
       confirmed_now - confirmed_now AS active_now, deaths_now FROM nowcast"""


def project_stock(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each place's population projected to ``as_of``."""
    return ops.project_stock(read_table(spark, tables_dir, "population_anchors"), as_of)


_PROJECT_SQL = f"""
projected AS (
  SELECT country, CAST(stock2 + floor(CAST(births2 - births1 AS DOUBLE) * f + 0.5)
                             - floor(CAST(deaths2 - deaths1 AS DOUBLE) * f + 0.5) AS BIGINT) AS population
  FROM (SELECT *, CAST(date_diff('microsecond', t2, {_AS_OF_SQL}) AS DOUBLE)
                  / nullif(CAST(date_diff('microsecond', t1, t2) AS DOUBLE), 0) AS f
        FROM population_anchors))"""

PROJECT_STOCK_SQL = "WITH " + _PROJECT_SQL + "\nSELECT * FROM projected"


def _cells_sql(v: str) -> str:
    return (f"CASE WHEN population >= 1000000 THEN 13175 * CAST({v} AS DOUBLE) / "
            f"CAST(population // 1000000 AS DOUBLE) / 1000000.0 "
            f"ELSE 13175 * CAST({v} AS DOUBLE) / CAST(population AS DOUBLE) END")


def population_share(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """World deaths and recovered at ``as_of`` as cells of the world grid."""
    pop = ops.project_stock(read_table(spark, tables_dir, "population_anchors")
                            .where(F.col("country") == "World"), as_of).select("population")
    world = snap_ops.grand_total(entity_snapshot(spark, tables_dir)).select(
        F.lit("World").alias("country"), F.lit("XX").alias("iso"), "*")
    values = ops.outcome_split(ops.nowcast(world, as_of)).select("deaths_now", "recovered_now")
    return ops.population_share(values, pop)


POPULATION_SHARE_SQL = "WITH " + _ANCHORED_SQL + "," + _PROJECT_SQL + """,
v AS (SELECT deaths_now, confirmed_now AS recovered_now FROM nowcast WHERE country = 'World' AND iso = 'XX'),
p AS (SELECT population FROM projected WHERE country = 'World')
SELECT population, """ + _cells_sql("deaths_now") + """ AS deaths_cells,
       CAST(trunc(""" + _cells_sql("recovered_now") + """) AS BIGINT) AS recovered_cells,
       population // 13175 AS people_per_cell
FROM p, v"""


def entity_population_share(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per place, estimated deaths and recovered as cells of its population."""
    split = ops.outcome_split(nowcast(spark, tables_dir, as_of))
    return ops.entity_population_share(read_table(spark, tables_dir, "population_anchors"), split, as_of)


ENTITY_POPULATION_SHARE_SQL = "WITH " + _ANCHORED_SQL + "," + _PROJECT_SQL + """
SELECT p.country, p.population, """ + _cells_sql("n.deaths_now") + """ AS deaths_cells,
       CAST(trunc(""" + _cells_sql("n.confirmed_now") + """) AS BIGINT) AS recovered_cells,
       p.population // 13175 AS people_per_cell
FROM projected p JOIN nowcast n ON rtrim(lower(p.country), ' ') = rtrim(lower(n.country), ' ')"""


def format_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Display text for every entry's estimates at ``as_of``."""
    est = ops.nowcast(entries(spark, tables_dir), as_of, keep=["country", "iso", "latestdate"])
    return ops.format_report(est)


FORMAT_REPORT_SQL = "WITH " + _ANCHORED_SQL + """
SELECT country, lower(iso) AS code,
       format('{:,}', CAST(trunc(confirmed_now) AS BIGINT)) AS confirmed,
       format('{:,}', CAST(trunc(deaths_now) AS BIGINT)) AS deaths,
       strftime(latestdate, '%d/%m/%Y %H:%M:%S') AS latest
FROM nowcast"""


def nowcast_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot place estimated at every display refresh time."""
    return ops.nowcast_at_times(entity_snapshot(spark, tables_dir), read_table(spark, tables_dir, "ticks"))


NOWCAST_AT_TICKS_SQL = "WITH " + _WITH_TOTAL_SQL + """,
anchored AS (SELECT *, CAST(CAST(secondlatestdate AS DATE) AS TIMESTAMP) AS t0,
                     CAST(CAST(latestdate AS DATE) AS TIMESTAMP) AS t1 FROM snapshot)
SELECT tick_id, country, iso, """ + _line_sql("as_of", "yesterdayconfirmed", "latestconfirmed") + """ AS confirmed_now,
       """ + _line_sql("as_of", "yesterdaydeaths", "latestdeaths") + """ AS deaths_now
FROM anchored, ticks"""


def world_nowcast_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The World total estimated at every display refresh time."""
    world = snap_ops.grand_total(entity_snapshot(spark, tables_dir)).select(
        F.lit("World").alias("country"), F.lit("XX").alias("iso"), "*")
    est = ops.nowcast_at_times(world, read_table(spark, tables_dir, "ticks"), keep=["country"], with_time=True)
    return est.select("tick_id", "as_of", "confirmed_now", "deaths_now")


WORLD_NOWCAST_AT_TICKS_SQL = "WITH " + _WITH_TOTAL_SQL + """,
anchored AS (SELECT *, CAST(CAST(secondlatestdate AS DATE) AS TIMESTAMP) AS t0,
                     CAST(CAST(latestdate AS DATE) AS TIMESTAMP) AS t1 FROM total)
SELECT tick_id, as_of, """ + _line_sql("as_of", "yesterdayconfirmed", "latestconfirmed") + """ AS confirmed_now,
       """ + _line_sql("as_of", "yesterdaydeaths", "latestdeaths") + """ AS deaths_now
FROM anchored, ticks"""


def change_alerts_at_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts when an entry's whole-number estimate changes between ticks."""
    return ops.change_alerts(entries(spark, tables_dir), read_table(spark, tables_dir, "ticks"))


CHANGE_ALERTS_AT_TICKS_SQL = "WITH " + _WITH_TOTAL_SQL + """,
numbered AS (SELECT *, row_number() OVER () AS entry FROM entries),
anchored AS (SELECT *, CAST(CAST(secondlatestdate AS DATE) AS TIMESTAMP) AS t0,
                     CAST(CAST(latestdate AS DATE) AS TIMESTAMP) AS t1 FROM numbered),
est AS (
  SELECT entry, tick_id, country, iso,
         CAST(trunc(""" + _line_sql("as_of", "yesterdayconfirmed", "latestconfirmed") + """) AS BIGINT) AS confirmed_int,
         CAST(trunc(""" + _line_sql("as_of", "yesterdaydeaths", "latestdeaths") + """) AS BIGINT) AS deaths_int
  FROM anchored, ticks),
l AS (SELECT *, lag(confirmed_int) OVER w AS pc, lag(deaths_int) OVER w AS pd, row_number() OVER w AS rn
      FROM est WINDOW w AS (PARTITION BY entry ORDER BY tick_id))
SELECT tick_id, country, iso,
       CASE WHEN confirmed_int <> pc THEN 'confirmed' ELSE 'deaths' END AS changed,
       confirmed_int, deaths_int
FROM l WHERE rn > 1 AND (confirmed_int <> pc OR deaths_int <> pd)"""


def dashboard_start(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Start-up cards: entries with estimates at ``as_of`` and trend peaks."""
    daily = stored_daily(spark, tables_dir)
    if daily is None:
        daily = build_daily(read_table(spark, tables_dir, "cumulative"))
    peaks = ops.peaks_by_code(daily, read_table(spark, tables_dir, "countries"))
    return ops.dashboard_cards(entries(spark, tables_dir), peaks, as_of)


_DASHBOARD_SQL = _DAILY_SQL + """,
peaks AS (
  SELECT rtrim(lower(c.code), ' ') AS code_key, max(d.confirmed7dave) AS pc, max(d.deaths7dave) AS pd
  FROM daily d JOIN countries c ON rtrim(lower(c.name), ' ') = d.series
  WHERE d.rn > 1 AND c.code IS NOT NULL GROUP BY 1)""" + _ANCHORED_SQL.removeprefix(_READINGS_SQL) + """,
cards AS (
  SELECT n.country, n.iso, n.confirmed_now, n.deaths_now,
         greatest(0.0, coalesce(p.pc, 0.0)) AS peak_confirmed7dave,
         greatest(0.0, coalesce(p.pd, 0.0)) AS peak_deaths7dave
  FROM nowcast n LEFT JOIN peaks p ON p.code_key = rtrim(lower(n.iso), ' '))"""

DASHBOARD_START_SQL = "WITH " + _DASHBOARD_SQL + "\nSELECT * FROM cards"


def watchlist_cards(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cards for the ordered watchlist codes, in list order."""
    cards = dashboard_start(spark, tables_dir, as_of)
    return watchlist(cards, read_table(spark, tables_dir, "watchlist"))


WATCHLIST_CARDS_SQL = "WITH " + _DASHBOARD_SQL + """
SELECT w.position, c.* FROM watchlist w JOIN cards c ON c.iso = w.code ORDER BY w.position"""


def case_fatality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per confirmed case at every entry's latest reading."""
    return ops.case_fatality(entries(spark, tables_dir))


CASE_FATALITY_SQL = "WITH " + _WITH_TOTAL_SQL + """
SELECT country, iso, latestconfirmed, latestdeaths,
       CASE WHEN latestconfirmed > 0 THEN CAST(latestdeaths AS DOUBLE) / CAST(latestconfirmed AS DOUBLE) END
         AS fatality
FROM entries"""


def nowcast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the display's estimates of past readings would have missed, per place."""
    return ops.nowcast_backtest(read_table(spark, tables_dir, "cumulative"))


def _miss_sql(m: str) -> str:
    return f"""CASE WHEN d1 <> d2 THEN abs({m}2 + (CAST(date_diff('microsecond', d2, date) AS DOUBLE)
         / CAST(date_diff('microsecond', d2, d1) AS DOUBLE)) * ({m}1 - {m}2) - {m}) END"""


NOWCAST_BACKTEST_SQL = "WITH " + _READINGS_SQL + """,
before AS (
  SELECT series, date, confirmed, deaths, row_number() OVER w AS rn,
         lag(confirmed) OVER w AS confirmed1, lag(confirmed, 2) OVER w AS confirmed2,
         lag(deaths) OVER w AS deaths1, lag(deaths, 2) OVER w AS deaths2,
         CAST(CAST(lag(date) OVER w AS DATE) AS TIMESTAMP) AS d1,
         CAST(CAST(lag(date, 2) OVER w AS DATE) AS TIMESTAMP) AS d2
  FROM readings WINDOW w AS (PARTITION BY series ORDER BY date, id)),
missed AS (SELECT series, """ + _miss_sql("confirmed") + " AS c, " + _miss_sql("deaths") + """ AS d FROM before WHERE rn > 2)
SELECT series, count(c) AS confirmed_estimates, avg(c) AS confirmed_error, count(d) AS deaths_estimates,
       avg(d) AS deaths_error
FROM missed GROUP BY series HAVING count(c) + count(d) > 0"""


def incidence_ranking(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Places ranked by new confirmed cases per 100,000 people over the last seven days."""
    return ops.incidence_ranking(read_table(spark, tables_dir, "cumulative"),
                                 read_table(spark, tables_dir, "population_anchors"), as_of)


INCIDENCE_RANKING_SQL = "WITH " + _DAILY_SQL + f""",
recent AS (
  SELECT series, CAST(sum(confirmed) AS BIGINT) AS cases FROM daily
  WHERE rn > 1 AND confirmed IS NOT NULL AND date <= {_AS_OF_SQL} AND date > {_AS_OF_SQL} - INTERVAL 7 DAY
  GROUP BY series),
rates AS (
  SELECT a.country, a.stock2 AS population, r.cases,
         CAST(100000 * r.cases AS DOUBLE) / CAST(a.stock2 AS DOUBLE) AS per_100k
  FROM population_anchors a JOIN recent r ON r.series = rtrim(lower(a.country), ' ') WHERE a.stock2 > 0)
SELECT rank() OVER (ORDER BY per_100k DESC) AS rank, * FROM rates"""


def stored_dashboard(spark: SparkSession, store_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Start-up cards from the tables that a lasting store holds, and from nothing else."""
    store = TableStore(spark, store_dir)
    countries = store.read("countries")
    cards = snap_ops.with_total_row(snap_ops.recent_snapshot(store.read("cumulative"), countries, ordered=False))
    return ops.dashboard_cards(cards, ops.peaks_by_code(store.read("daily"), countries), as_of)


def dashboard_after_refresh(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Loads what has landed into a store of its own, then opens that store afresh for the start-up cards."""
    folder = new_work_dir(spark, "dashboard")
    store = TableStore(spark, folder, base_dir=tables_dir)
    refresh_store(store, read_table(spark, tables_dir, "country_feed"), read_table(spark, tables_dir, "series_payloads"))
    take_over(store)
    return stored_dashboard(spark, folder, as_of)


DASHBOARD_AFTER_REFRESH_SQL = "WITH " + _NEW_POINTS_SQL + """,
all_places AS (
  SELECT name, slug, code FROM countries UNION ALL
  (SELECT name, slug, code FROM clean_feed
   WHERE slug IS NOT NULL AND slug NOT IN (SELECT slug FROM countries WHERE slug IS NOT NULL)
   QUALIFY row_number() OVER (PARTITION BY slug ORDER BY name ASC NULLS LAST, code ASC NULLS LAST) = 1)),
all_facts AS (SELECT id, country, confirmed, deaths, date FROM cumulative UNION ALL SELECT * FROM appended),
""" + _DASHBOARD_SQL.replace("FROM cumulative", "FROM all_facts").replace("JOIN countries", "JOIN all_places").replace(
    "FROM countries", "FROM all_places").replace(
    "WHERE d.rn > 1", "WHERE d.rn > 1 AND d.series IN (SELECT rtrim(lower(name), ' ') FROM clean_feed WHERE name IS NOT NULL)") + """
SELECT * FROM cards"""
