"""Trend jobs: functions of ``(spark, tables_dir)``, each with the DuckDB SQL of
the same result where there is one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import trends as ops
from tally.plans.series import _READINGS_SQL
from tally.sources.store import read_table

FORECAST_FROM = "2023-02-09"


def calendar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place's counts at each midnight, so that places can be compared day by day."""
    return ops.calendar_series(read_table(spark, tables_dir, "cumulative"))


CALENDAR_SERIES_SQL = "WITH " + _READINGS_SQL + """,
c AS (SELECT series, date, arg_max(confirmed, id) AS n FROM readings WHERE confirmed IS NOT NULL GROUP BY 1, 2),
d AS (SELECT series, date, arg_max(deaths, id) AS n FROM readings WHERE deaths IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT series, min(date) AS first, max(date) AS last FROM readings GROUP BY 1),
days AS (SELECT series, first, unnest(generate_series(date_trunc('day', first)::TIMESTAMP, last, INTERVAL 1 DAY)) AS m
         FROM spans),
near AS (
  SELECT s.series, s.m, c0.n AS c0, c0.date AS c0t, c1.n AS c1, c1.date AS c1t,
         d0.n AS d0, d0.date AS d0t, d1.n AS d1, d1.date AS d1t
  FROM (SELECT * FROM days WHERE m >= first) s
  ASOF LEFT JOIN c c0 ON s.series = c0.series AND s.m >= c0.date
  ASOF LEFT JOIN c c1 ON s.series = c1.series AND s.m <= c1.date
  ASOF LEFT JOIN d d0 ON s.series = d0.series AND s.m >= d0.date
  ASOF LEFT JOIN d d1 ON s.series = d1.series AND s.m <= d1.date)
SELECT series, CAST(m AS DATE) AS day,
       CASE WHEN c0t = m THEN c0 ELSE c0 + (c1 - c0) * (epoch_us(m) - epoch_us(c0t)) / (epoch_us(c1t) - epoch_us(c0t)) END
         AS confirmed,
       CASE WHEN d0t = m THEN d0 ELSE d0 + (d1 - d0) * (epoch_us(m) - epoch_us(d0t)) / (epoch_us(d1t) - epoch_us(d0t)) END
         AS deaths
FROM near"""


def doubling_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each place's confirmed count took to double, at each reading."""
    return ops.doubling_times(read_table(spark, tables_dir, "cumulative"))


DOUBLING_TIMES_SQL = "WITH " + _READINGS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date, id, confirmed) AS n
      FROM readings WHERE confirmed > 0),
halves AS (SELECT r.series, r.n, max(e.n) AS half
           FROM r JOIN r e ON e.series = r.series AND e.n < r.n AND 2 * e.confirmed <= r.confirmed GROUP BY 1, 2)
SELECT r.id, r.country, r.date, r.confirmed, e.date AS since,
       (epoch_us(r.date) - epoch_us(e.date)) / 86400000000 AS days
FROM halves h JOIN r ON r.series = h.series AND r.n = h.n JOIN r e ON e.series = h.series AND e.n = h.half"""


def forecast_confirmed(spark: SparkSession, tables_dir: str, cut: str = FORECAST_FROM) -> DataFrame:
    """Each place's expected confirmed count for the 28 days from ``cut`` on."""
    return ops.forecast_confirmed(read_table(spark, tables_dir, "cumulative"), cut)
