"""Series jobs: each reads the stored tables in ``tables_dir`` and returns a
DataFrame. Beside each job is the DuckDB SQL that states the same result over
the same tables; the tests compare the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import series as ops
from tally.sources.store import read_table

# Shared DuckDB fragment: readings of a series with their key and order.
_READINGS_SQL = """
readings AS (
  SELECT id, country, confirmed, deaths, date, rtrim(lower(country), ' ') AS series
  FROM cumulative WHERE date IS NOT NULL AND country IS NOT NULL)"""

_DAILY_SQL = _READINGS_SQL + """,
deltas AS (
  SELECT id AS reading_id, country, date, series,
         confirmed - lag(confirmed) OVER w AS confirmed,
         deaths - lag(deaths) OVER w AS deaths,
         row_number() OVER w AS rn
  FROM readings WINDOW w AS (PARTITION BY series ORDER BY date, id)),
daily AS (
  SELECT reading_id, country, confirmed, deaths,
         avg(confirmed) OVER w7 AS confirmed7dave, avg(deaths) OVER w7 AS deaths7dave,
         date, series, rn
  FROM deltas WINDOW w7 AS (PARTITION BY series ORDER BY date, reading_id
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))"""


def cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cumulative")


def build_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily increments and trailing 7-row means for every series."""
    return ops.build_daily(cumulative(spark, tables_dir))


BUILD_DAILY_SQL = "WITH " + _DAILY_SQL + """
SELECT reading_id, country, confirmed, deaths, confirmed7dave, deaths7dave, date
FROM daily WHERE rn > 1"""


def build_daily_single_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``daily`` at the stored precision of the original relational table."""
    return ops.build_daily(cumulative(spark, tables_dir), single_precision=True)


BUILD_DAILY_SINGLE_PRECISION_SQL = "WITH " + _DAILY_SQL + """
SELECT reading_id, country, confirmed, deaths,
       CAST(round_even(confirmed7dave, 9) AS FLOAT) AS confirmed7dave,
       CAST(round_even(deaths7dave, 9) AS FLOAT) AS deaths7dave, date
FROM daily WHERE rn > 1"""


def daily_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's increase over the previous reading of its series."""
    return ops.daily_deltas(cumulative(spark, tables_dir))


DAILY_DELTAS_SQL = "WITH " + _DAILY_SQL + """
SELECT reading_id, country, date, confirmed, deaths FROM daily WHERE rn > 1"""


def rolling_mean(spark: SparkSession, tables_dir: str, rows: int = 7) -> DataFrame:
    """Trailing means of each series' increments over ``rows`` rows."""
    return ops.rolling_mean(ops.daily_deltas(cumulative(spark, tables_dir)), rows=rows)


ROLLING_MEAN_SQL = "WITH " + _DAILY_SQL + """,
dd AS (SELECT * FROM deltas WHERE rn > 1)
SELECT reading_id,
       avg(confirmed) OVER w AS confirmed_mean, avg(deaths) OVER w AS deaths_mean
FROM dd WINDOW w AS (PARTITION BY series ORDER BY date, reading_id
                     ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose counts differ from the previous reading of the series."""
    return ops.detect_changes(cumulative(spark, tables_dir))


DETECT_CHANGES_SQL = "WITH " + _READINGS_SQL + """,
r AS (SELECT * FROM readings WHERE confirmed IS NOT NULL AND deaths IS NOT NULL),
l AS (SELECT *, lag(confirmed) OVER w AS pc, lag(deaths) OVER w AS pd,
             row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY series ORDER BY date, id))
SELECT id, country, date,
       CASE WHEN confirmed <> pc THEN 'confirmed' ELSE 'deaths' END AS changed,
       confirmed, deaths
FROM l WHERE rn > 1 AND (confirmed <> pc OR deaths <> pd)"""


def with_min_history(spark: SparkSession, tables_dir: str, min_rows: int = 2) -> DataFrame:
    """Readings of series with at least ``min_rows`` rows."""
    return ops.with_min_history(cumulative(spark, tables_dir), min_rows=min_rows)


WITH_MIN_HISTORY_SQL = "WITH " + _READINGS_SQL + """
SELECT id, country, confirmed, deaths, date FROM readings
WHERE series IN (SELECT series FROM readings GROUP BY series HAVING count(*) >= 2)"""


def series_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the peak of each 7-row mean, floored at zero."""
    return ops.series_peaks(ops.build_daily(cumulative(spark, tables_dir)))


SERIES_PEAKS_SQL = "WITH " + _DAILY_SQL + """
SELECT series,
       greatest(0.0, coalesce(max(confirmed7dave), 0.0)) AS peak_confirmed7dave,
       greatest(0.0, coalesce(max(deaths7dave), 0.0)) AS peak_deaths7dave
FROM daily WHERE rn > 1 GROUP BY series"""


def series_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the date-ordered lists of its 7-row means."""
    return ops.series_arrays(ops.build_daily(cumulative(spark, tables_dir)))


SERIES_ARRAYS_SQL = "WITH " + _DAILY_SQL + """
SELECT series,
       list(confirmed7dave ORDER BY date, reading_id) AS confirmed7dave,
       list(deaths7dave ORDER BY date, reading_id) AS deaths7dave
FROM daily WHERE rn > 1 GROUP BY series"""


def normalize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' means scaled to a unit box by row index and peak."""
    return ops.normalize_series(ops.build_daily(cumulative(spark, tables_dir), keep_series=True))


NORMALIZE_SERIES_SQL = "WITH " + _DAILY_SQL + """,
d AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date, reading_id) - 1 AS i,
             count(*) OVER (PARTITION BY series) AS n,
             greatest(0.0, coalesce(max(confirmed7dave) OVER (PARTITION BY series), 0.0)) AS pc,
             greatest(0.0, coalesce(max(deaths7dave) OVER (PARTITION BY series), 0.0)) AS pd
      FROM daily WHERE rn > 1)
SELECT series, 'confirmed' AS measure, reading_id, i / (n - 1) AS x, confirmed7dave / pc AS y
FROM d WHERE n >= 2 AND pc > 0
UNION ALL
SELECT series, 'deaths', reading_id, i / (n - 1), deaths7dave / pd
FROM d WHERE n >= 2 AND pd > 0"""


def negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows where a cumulative count went down."""
    return ops.negative_corrections(ops.build_daily(cumulative(spark, tables_dir)))


NEGATIVE_CORRECTIONS_SQL = "WITH " + _DAILY_SQL + """
SELECT reading_id, country, date, confirmed, deaths FROM daily
WHERE rn > 1 AND (confirmed < 0 OR deaths < 0)"""


def world_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global daily increments per calendar day."""
    return ops.world_daily(ops.build_daily(cumulative(spark, tables_dir)))


WORLD_DAILY_SQL = "WITH " + _DAILY_SQL + """
SELECT CAST(date AS DATE) AS day, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS rows
FROM daily WHERE rn > 1 GROUP BY 1"""


def last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest reading date and reading count per series."""
    return ops.last_seen(cumulative(spark, tables_dir))


LAST_SEEN_SQL = "WITH " + _READINGS_SQL + """
SELECT series, max(date) AS last_date, count(*) AS readings FROM readings GROUP BY series"""


def lagging_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose newest reading is on a day before the table's newest day."""
    return ops.lagging_entities(cumulative(spark, tables_dir))


LAGGING_ENTITIES_SQL = "WITH " + _READINGS_SQL + """,
s AS (SELECT series, max(date) AS last_date FROM readings GROUP BY series),
m AS (SELECT max(CAST(date AS DATE)) AS newest FROM cumulative)
SELECT series, last_date, CAST(date_diff('day', CAST(last_date AS DATE), newest) AS INTEGER) AS days_behind
FROM s, m WHERE CAST(last_date AS DATE) < newest"""


def duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(series, day) pairs stored more than once."""
    return ops.duplicate_days(cumulative(spark, tables_dir))


DUPLICATE_DAYS_SQL = "WITH " + _READINGS_SQL + """
SELECT series, CAST(date AS DATE) AS day, count(*) AS readings,
       arg_min(id, (date, id)) AS first_id, arg_max(id, (date, id)) AS last_id
FROM readings GROUP BY 1, 2 HAVING count(*) >= 2"""


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing calendar days between readings of a place."""
    return ops.series_gaps(cumulative(spark, tables_dir))


SERIES_GAPS_SQL = "WITH " + _READINGS_SQL + """,
d AS (SELECT DISTINCT series, CAST(date AS DATE) AS day FROM readings),
l AS (SELECT series, day, lag(day) OVER (PARTITION BY series ORDER BY day) AS prev FROM d)
SELECT series, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date_diff('day', prev, day) - 1 AS INTEGER) AS gap_days
FROM l WHERE date_diff('day', prev, day) > 1"""


def reporting_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places reporting and readings stored per calendar day."""
    return ops.reporting_per_day(cumulative(spark, tables_dir))


REPORTING_PER_DAY_SQL = """
SELECT CAST(date AS DATE) AS day, count(DISTINCT rtrim(lower(country), ' ')) AS places, count(*) AS readings
FROM cumulative WHERE date IS NOT NULL GROUP BY 1"""


def build_daily_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``build_daily`` with the series key and 0-based index kept, for reuse."""
    return ops.build_daily(cumulative(spark, tables_dir), keep_series=True)


__all__ = [name for name in dir() if not name.startswith("_") and name != "F"]


def weekly_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed daily increments per place and calendar week."""
    return ops.weekly_increments(ops.build_daily(cumulative(spark, tables_dir)))


WEEKLY_INCREMENTS_SQL = "WITH " + _DAILY_SQL + """
SELECT series, CAST(date_trunc('week', date) AS DATE) AS week, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, count(*) AS rows
FROM daily WHERE rn > 1 GROUP BY 1, 2"""


def peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each place's 7-row means peaked."""
    return ops.peak_days(ops.build_daily(cumulative(spark, tables_dir)))


PEAK_DAYS_SQL = "WITH " + _DAILY_SQL + """,
d AS (SELECT * FROM daily WHERE rn > 1),
c AS (SELECT series, date AS peak_confirmed_date, confirmed7dave AS peak_confirmed7dave FROM d
      WHERE confirmed7dave IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series ORDER BY confirmed7dave DESC, date, reading_id) = 1),
m AS (SELECT series, date AS peak_deaths_date, deaths7dave AS peak_deaths7dave FROM d
      WHERE deaths7dave IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series ORDER BY deaths7dave DESC, date, reading_id) = 1),
s AS (SELECT DISTINCT series FROM d)
SELECT s.series, c.peak_confirmed_date, c.peak_confirmed7dave, m.peak_deaths_date, m.peak_deaths7dave
FROM s LEFT JOIN c USING (series) LEFT JOIN m USING (series)"""
