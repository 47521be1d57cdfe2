"""Estimates for a moment in time: nowcasts, outcome split, projected
population, population shares, the export report and tick alerts.

A nowcast is the straight line through a place's two latest readings,
anchored at midnight of each reading's day and evaluated at ``as_of``:
``y0 + (t - t0) / (t1 - t0) * (y1 - y0)``, unclamped, with exact microsecond
differences. Equal anchors give null instead of a division by zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tally.functions.keys import place_key
from tally.functions.numbers import grouped_integer, round_half_up, trunc_to_long
from tally.functions.timeutil import micros_between, midnight, ntz_literal
from tally.operators.sequence import POSITION, sequence_windows, with_row_position
from tally.operators.series import MEASURES, SERIES, daily_deltas, readings

# Cells of the population grid (155 columns by 85 rows) and people per million.
GRID_CELLS = 13175
MILLION = 1_000_000
ENTRY_COLUMNS = ["country", "iso"]
DEFAULT_AS_OF = "2023-03-09 12:00:00"


def as_of_column(as_of: str | dt.datetime | Column) -> Column:
    return as_of if isinstance(as_of, Column) else ntz_literal(as_of)


def line_at(t: Column, t0: Column, t1: Column, y0: Column, y1: Column) -> Column:
    """The line through (t0, y0) and (t1, y1) at t; null when t0 = t1."""
    span = micros_between(t0, t1).cast("double")
    frac = F.try_divide(micros_between(t0, t).cast("double"), F.when(span != 0, span))
    return y0.cast("double") + frac * (y1 - y0).cast("double")


def _anchors(entries: DataFrame):
    return midnight(F.col("secondlatestdate")), midnight(F.col("latestdate"))


def nowcast(entries: DataFrame, as_of: str | dt.datetime | Column = DEFAULT_AS_OF,
            keep: list[str] | None = None) -> DataFrame:
    """Each snapshot entry's counters estimated at ``as_of``."""
    t = as_of_column(as_of)
    t0, t1 = _anchors(entries)
    return entries.select(
        *(keep or ENTRY_COLUMNS),
        line_at(t, t0, t1, F.col("yesterdayconfirmed"), F.col("latestconfirmed")).alias("confirmed_now"),
        line_at(t, t0, t1, F.col("yesterdaydeaths"), F.col("latestdeaths")).alias("deaths_now"))


def nowcast_at_times(entries: DataFrame, times: DataFrame, keep: list[str] | None = None,
                     with_time: bool = False) -> DataFrame:
    """Every entry at every ``(tick_id, as_of)`` row of ``times``.

    The times are a display's refresh clock: a fixed, counted list that is
    broadcast to the entries. ``keep`` names columns of either."""
    t0, t1 = _anchors(entries)
    pairs = entries.crossJoin(times)
    t = F.col("as_of")
    return pairs.select(
        "tick_id", *(["as_of"] if with_time else []), *(keep or ENTRY_COLUMNS),
        line_at(t, t0, t1, F.col("yesterdayconfirmed"), F.col("latestconfirmed")).alias("confirmed_now"),
        line_at(t, t0, t1, F.col("yesterdaydeaths"), F.col("latestdeaths")).alias("deaths_now"))


def change_alerts(entries: DataFrame, times: DataFrame) -> DataFrame:
    """Alerts of a ticking display: per entry, ticks in ``tick_id`` order;
    a row when either whole-number estimate differs from the previous tick.

    Each tick carries the time of the one before it, so an entry's two estimates
    are computed and compared in one row, and only the alerts are kept."""
    previous = F.lag("as_of").over(Window.orderBy("tick_id"))  # the counted list of times, not the entries
    steps = times.select("tick_id", "as_of", previous.alias("_before")).where(F.col("_before").isNotNull())
    # Every entry becomes as many rows as there are ticks, so the few entries are spread first.
    entries = entries.repartition(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    est = nowcast_at_times(entries, steps, keep=[*entries.columns, "_before"])
    est = est.withColumnsRenamed({"confirmed_now": "_confirmed", "deaths_now": "_deaths"})
    both = nowcast(est, F.col("_before"), keep=["tick_id", *ENTRY_COLUMNS, "_confirmed", "_deaths"])
    whole = F.struct(*[trunc_to_long(F.col(c)).alias(name) for c, name in
                       (("_confirmed", "confirmed_int"), ("_deaths", "deaths_int"),
                        ("confirmed_now", "_pc"), ("deaths_now", "_pd"))])
    # As a list of one or no element, each estimate is computed once, not again for every comparison.
    alerts = F.filter(F.array(whole), lambda v: (v["confirmed_int"] != v["_pc"]) | (v["deaths_int"] != v["_pd"]))
    out = both.select("tick_id", *ENTRY_COLUMNS, F.inline(alerts)).withColumn(
        "changed", F.when(F.col("confirmed_int") != F.col("_pc"), F.lit("confirmed")).otherwise(F.lit("deaths")))
    return out.select("tick_id", "country", "iso", "changed", "confirmed_int", "deaths_int")


def outcome_split(estimates: DataFrame, recovered: str | None = None) -> DataFrame:
    """Recovered and active counts. Without a recovered column the stored
    tables hold no recovered count and the placeholder ``recovered =
    confirmed`` applies, so active is 0."""
    rec = F.col(recovered) if recovered else F.col("confirmed_now")
    return estimates.select(
        "country", "iso", "confirmed_now", rec.cast("double").alias("recovered_now"),
        (F.col("confirmed_now") - rec).cast("double").alias("active_now"), "deaths_now")


def project_stock(anchors: DataFrame, as_of: str | dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Population at ``as_of`` from two readings of birth and death counters:
    ``stock2 + round(dbirths * f) - round(ddeaths * f)`` with
    ``f = (as_of - t2) / (t2 - t1)``; halves round up, births and deaths
    separately. Null when an input is null or ``t1 = t2``."""
    t = as_of_column(as_of)
    span = micros_between(F.col("t1"), F.col("t2")).cast("double")
    f = F.try_divide(micros_between(F.col("t2"), t).cast("double"), F.when(span != 0, span))
    births = round_half_up((F.col("births2") - F.col("births1")).cast("double") * f)
    deaths = round_half_up((F.col("deaths2") - F.col("deaths1")).cast("double") * f)
    pop = (F.col("stock2") + births - deaths).cast("bigint")
    return anchors.select("country", pop.alias("population"))


def grid_cells(value: Column, population: Column) -> Column:
    """``value`` as cells of the population grid: cells * v / (pop div 1e6)
    / 1e6, or cells * v / pop below one million people."""
    v = value.cast("double")
    millions = trunc_to_long(population / F.lit(MILLION))
    big = F.try_divide(F.lit(GRID_CELLS) * v, millions.cast("double")) / F.lit(float(MILLION))
    small = F.try_divide(F.lit(GRID_CELLS) * v, population.cast("double"))
    return F.when(population >= MILLION, big).otherwise(small)


def population_share(values: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths and recovered as grid cells of a population. ``values`` and
    ``population`` are each one row (World)."""
    joined = population.crossJoin(values)  # one row each
    return joined.select(
        F.col("population"),
        grid_cells(F.col("deaths_now"), F.col("population")).alias("deaths_cells"),
        trunc_to_long(grid_cells(F.col("recovered_now"), F.col("population"))).alias("recovered_cells"),
        trunc_to_long(F.col("population") / F.lit(GRID_CELLS)).alias("people_per_cell"))


def entity_population_share(anchors: DataFrame, split: DataFrame,
                            as_of: str | dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Per place: its estimated deaths and recovered as cells of its own
    projected population. Anchors pair with every estimate of the same place."""
    pops = project_stock(anchors, as_of).withColumn("_k", place_key("country"))
    est = split.where(F.col("country").isNotNull()).select(
        place_key("country").alias("_k"), "deaths_now", "recovered_now")
    joined = pops.join(est, "_k")
    return joined.select(
        "country", "population",
        grid_cells(F.col("deaths_now"), F.col("population")).alias("deaths_cells"),
        trunc_to_long(grid_cells(F.col("recovered_now"), F.col("population"))).alias("recovered_cells"),
        trunc_to_long(F.col("population") / F.lit(GRID_CELLS)).alias("people_per_cell"))


def format_report(estimates: DataFrame) -> DataFrame:
    """Display text: comma-grouped truncated counts, lower-case codes and
    day-first times. ``estimates`` carries ``latestdate``."""
    return estimates.select(
        "country", F.lower("iso").alias("code"),
        grouped_integer(F.col("confirmed_now")).alias("confirmed"),
        grouped_integer(F.col("deaths_now")).alias("deaths"),
        F.date_format("latestdate", "dd/MM/yyyy HH:mm:ss").alias("latest"))


def peaks_by_code(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Greatest 7-row means of the daily rows reachable from each code (by
    the places that carry it), keyed by the normalised code ``_code``."""
    dim = (countries.where(F.col("name").isNotNull() & F.col("code").isNotNull())
           .select(place_key("name").alias("_k"), place_key("code").alias("_code")))
    rows = (daily.groupBy(place_key("country").alias("_k"))  # one row per place before the join
            .agg(F.max("confirmed7dave").alias("confirmed7dave"), F.max("deaths7dave").alias("deaths7dave")))
    return (rows.join(dim, "_k").groupBy("_code")
            .agg(F.max("confirmed7dave").alias("_pc"), F.max("deaths7dave").alias("_pd")))


def dashboard_cards(entries: DataFrame, peaks: DataFrame,
                    as_of: str | dt.datetime | Column = DEFAULT_AS_OF) -> DataFrame:
    """Start-up cards: estimates at ``as_of`` and trend peaks floored at 0."""
    est = nowcast(entries, as_of).withColumn("_code", place_key("iso"))
    out = est.join(peaks, "_code", "left")  # both sides have one row per entry or code

    def floor0(c: str) -> Column:
        return F.greatest(F.lit(0.0), F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out.select("country", "iso", "confirmed_now", "deaths_now",
                      floor0("_pc").alias("peak_confirmed7dave"), floor0("_pd").alias("peak_deaths7dave"))


def case_fatality(entries: DataFrame) -> DataFrame:
    """Deaths per confirmed case at each entry's latest reading; null when
    there are no confirmed cases."""
    return entries.select(
        "country", "iso", "latestconfirmed", "latestdeaths",
        F.try_divide(F.col("latestdeaths").cast("double"),
                     F.when(F.col("latestconfirmed") > 0, F.col("latestconfirmed").cast("double")))
        .alias("fatality"))


def nowcast_backtest(cumulative: DataFrame, max_rows: int | None = None) -> DataFrame:
    """How far nowcasts of past readings missed, per series.

    Each reading from the third on is estimated by the line through the two before
    it, as a display would have done at its date. Returns the number of estimates
    and their mean absolute error per measure. An estimate is left out when a count
    is null or when the two earlier readings fall on one day."""
    base = readings(cumulative).select(SERIES, "id", "date", *MEASURES)

    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        return frame.withColumns({f"_{c}{n}": F.lag(c, n).over(w) for c in ("date", *MEASURES) for n in (1, 2)})

    rows = sequence_windows(base, SERIES, ["date", "id"], 2, compute, max_rows=max_rows).where(F.col(POSITION) >= 2)

    def miss(m: str) -> Column:
        estimate = line_at(F.col("date"), midnight(F.col("_date2")), midnight(F.col("_date1")), F.col(f"_{m}2"), F.col(f"_{m}1"))
        return F.abs(estimate - F.col(m))

    out = rows.groupBy(SERIES).agg(*[f(miss(m)).alias(f"{m}_{name}") for m in MEASURES
                                     for f, name in ((F.count, "estimates"), (F.avg, "error"))])
    return out.where("confirmed_estimates + deaths_estimates > 0")


def incidence_ranking(cumulative: DataFrame, anchors: DataFrame, as_of: str | dt.datetime | Column = DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    """Places by new confirmed cases per 100,000 people over the last ``days`` days; equal rates share a rank.

    Rows are numbered in order of their rate over all tasks, and a rank is the
    first number of its rate, so no task needs to see all places."""
    until = as_of_column(as_of)
    recent = (daily_deltas(cumulative).where(F.col("confirmed").isNotNull() & (F.col("date") <= until)
                                             & (F.col("date") > until - F.expr(f"interval {days} days")))
              .groupBy(place_key("country").alias("_k")).agg(F.sum("confirmed").cast("bigint").alias("cases")))
    rates = (anchors.where("stock2 > 0").select("country", F.col("stock2").alias("population"), place_key("country").alias("_k"))
             .join(recent, "_k").withColumn("per_100k", 100000 * F.col("cases") / F.col("population")))
    placed = with_row_position(rates.select("country", "population", "cases", "per_100k"), F.desc("per_100k"), "country",
                               name="_at").checkpoint()
    ranks = placed.groupBy("per_100k").agg(F.min("_at").alias("rank"))
    return placed.join(ranks, "per_100k").select("rank", "country", "population", "cases", "per_100k")
