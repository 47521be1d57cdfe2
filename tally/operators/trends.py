"""How a place's counts move over time: a common daily calendar, doubling times
and a forecast.

Series are as in :mod:`tally.operators.series`: readings of one place, ordered by
date and then id.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.timeutil import epoch_micros, micros_between, midnight, ntz_literal
from tally.operators.sequence import CHUNK, bounded_chunks
from tally.operators.series import MEASURES, SERIES, readings

DAY_MICROS = 86_400_000_000
FORECAST_DAYS = 28
# The forecast follows the mean daily rise of the last two whole weeks, so that
# days on which fewer cases are reported even out, and expects four fifths of it.
TREND_DAYS = 14
DAMPING = 0.8

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def calendar_series(cumulative: DataFrame) -> DataFrame:
    """Every place's counts at each midnight from its first to its last reading.

    A reading at midnight gives its own count. Other values lie on the straight
    line between the nearest readings before and after; they are null where one
    of the two is missing. Null counts are passed over, and of readings at the
    same time the one with the largest id counts.

    Only the first and last reading of a day matter to its midnights, so each
    place is first reduced to one row per day, however often it reports."""
    def day_end(m: str, first: bool) -> Column:
        at, sign = epoch_micros(F.col("date")), -1 if first else 1
        # Negated ids and counts make the smallest entry the one with the largest id.
        entry = F.when(F.col(m).isNotNull(), F.struct(at.alias("at"), (sign * F.col("id")).alias("id"),
                                                      (sign * F.col(m)).alias("n")))
        end = F.min(entry) if first else F.max(entry)
        return F.when(end.isNotNull(), F.struct(end["at"].alias("at"), (sign * end["n"]).alias("n")))

    rows = readings(cumulative)
    days = rows.groupBy(SERIES, F.to_date("date").alias("day")).agg(
        F.min("date").alias("_start"), *[day_end(m, first).alias(f"_{end}_{m}") for m in MEASURES
                                         for end, first in (("first", True), ("last", False))])
    spans = days.groupBy(SERIES).agg(F.min("day").alias("_from"), F.max("day").alias("_to"), F.min("_start").alias("_start"))
    calendar = spans.select(SERIES, F.explode(F.sequence("_from", "_to")).alias("day"),
                            (F.col("_start") > midnight(F.col("_start"))).alias("_late"), "_from")

    forward = Window.partitionBy(SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy(SERIES).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    near = calendar.join(days.drop("_start"), [SERIES, "day"], "left").withColumns(
        {f"_before_{m}": F.last(f"_last_{m}", ignorenulls=True).over(forward) for m in MEASURES}).withColumns(
        {f"_after_{m}": F.last(f"_first_{m}", ignorenulls=True).over(backward) for m in MEASURES})

    def value(m: str) -> Column:
        now = F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long") * DAY_MICROS
        before, after = F.col(f"_before_{m}"), F.col(f"_after_{m}")
        share = (now - before["at"]) / (after["at"] - before["at"])
        return F.when(after["at"] == now, after["n"].cast("double")).otherwise(
            before["n"] + (after["n"] - before["n"]) * share)

    # A first reading after midnight leaves that day's midnight outside the span.
    return near.where(~F.col("_late") | (F.col("day") > F.col("_from"))).select(
        SERIES, "day", *[value(m).alias(m) for m in MEASURES])


def last_at_most(values: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each i the last position up to ``start[i]`` whose value is at most
    ``most[i]``, or a negative number.

    Steps back over blocks of halving length whose least value is too high."""
    lows = [values]
    while 1 << (len(lows) - 1) < len(values):
        n, low = 1 << (len(lows) - 1), lows[-1].copy()
        low[n:] = np.minimum(low[n:], lows[-1][:-n])
        lows.append(low)
    at = start.copy()
    for level in reversed(range(len(lows))):
        at[(at >= 0) & (lows[level][np.maximum(at, 0)] > most)] -= 1 << level
    return at


def _since(rows: pa.Table, at: np.ndarray) -> pa.ChunkedArray:
    return rows["date"].take(pa.array(at, mask=at < 0))


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(c, "ascending") for c in ("date", "id", "confirmed")])


def _doubled_within(rows: pa.Table) -> pa.Table:
    """Each reading of a chunk with the date of its half, if that lies in the chunk."""
    rows = _in_order(rows)
    counts = rows["confirmed"].to_numpy()
    return rows.append_column("since", _since(rows, last_at_most(counts, np.arange(len(counts)) - 1, counts // 2)))


def _doubled_since(rows: pa.Table, asked: pa.Table) -> pa.Table:
    """The date of the last reading of a chunk at or below each count that later chunks ask for."""
    rows, half = _in_order(rows), asked["half"].to_numpy()
    if not len(half):
        return asked.append_column("since", pa.array([], pa.timestamp("us")))
    found = last_at_most(rows["confirmed"].to_numpy(), np.full(len(half), rows.num_rows - 1), half)
    return asked.append_column("since", _since(rows, found))


def doubling_times(cumulative: DataFrame, max_rows: int | None = None) -> DataFrame:
    """For each reading with a positive count, when its place last stood at half
    of it or less, and the days since. Readings without such an earlier one are
    left out.

    How far back that lies has no bound, so the readings are cut into chunks of
    about ``max_rows`` of the whole order. A chunk answers for its own readings
    first. For the others, the least count of each earlier chunk tells which one
    holds the answer, and only the different counts are asked for there."""
    rows = (readings(cumulative).where(F.col("confirmed") > 0)
            .select(SERIES, "id", "country", "date", "confirmed"))
    rows = bounded_chunks(rows, [SERIES, "date", "id"], max_rows)
    columns = f"{SERIES} string, id long, country string, date timestamp_ntz, confirmed long, {CHUNK} int"
    own = rows.groupBy(SERIES, CHUNK).applyInArrow(_doubled_within, columns + ", since timestamp_ntz").checkpoint()

    lows = rows.groupBy(SERIES, CHUNK).agg(F.min("confirmed").alias("low"))
    lows = (lows.groupBy(SERIES).agg(F.collect_list(F.struct(F.col(CHUNK).alias("chunk"), "low")).alias("lows"))
            .where(F.size("lows") > 1))  # one entry per chunk of a place
    half = F.floor(F.col("confirmed") / 2)
    holder = F.array_max(F.transform(F.filter("lows", lambda x: (x["chunk"] < F.col(CHUNK)) & (x["low"] <= F.col("half"))),
                                     lambda x: x["chunk"]))
    open_ = (own.where(F.col("since").isNull()).drop("since").withColumn("half", half).join(lows, SERIES)
             .withColumn("holder", holder).drop("lows", CHUNK).where(F.col("holder").isNotNull()))
    asked = open_.select(SERIES, F.col("holder").alias(CHUNK), "half").distinct()
    told = (rows.groupBy(SERIES, CHUNK).cogroup(asked.groupBy(SERIES, CHUNK))
            .applyInArrow(_doubled_since, f"{SERIES} string, {CHUNK} int, half long, since timestamp_ntz")
            .withColumnRenamed(CHUNK, "holder"))
    found = own.where(F.col("since").isNotNull()).unionByName(
        open_.join(told, [SERIES, "holder", "half"]), allowMissingColumns=True)
    return found.select("id", "country", "date", "confirmed", "since",
                        (micros_between(F.col("since"), F.col("date")) / DAY_MICROS).alias("days"))


def forecast_confirmed(cumulative: DataFrame, cut: str | dt.date, days: int = FORECAST_DAYS) -> DataFrame:
    """Each place's expected count at the end of each of ``days`` days from ``cut`` on.

    Only readings before ``cut`` are used. The last count goes on rising by
    :data:`DAMPING` times the mean daily rise of the last :data:`TREND_DAYS` days;
    places without a reading before those stay at their last count. Falling
    counts are corrections, not a trend, and are not continued."""
    start = dt.date.fromisoformat(str(cut))

    def last_before(day: dt.date) -> Column:
        return F.max(F.when(F.col("date") < ntz_literal(f"{day} 00:00:00"), F.struct("date", "id", "confirmed")))["confirmed"]

    counts = (readings(cumulative).where(F.col("confirmed").isNotNull() & (F.col("date") < ntz_literal(f"{start} 00:00:00")))
              .groupBy(SERIES).agg(last_before(start).alias("last"),
                                   last_before(start - dt.timedelta(TREND_DAYS)).alias("earlier")))
    rise = F.greatest(F.lit(0.0), (F.col("last") - F.coalesce("earlier", "last")) * DAMPING / TREND_DAYS)
    ahead = counts.select(SERIES, "last", rise.alias("rise"), F.explode(F.sequence(F.lit(1), F.lit(days))).alias("n"))
    return ahead.select(SERIES, F.date_add(F.lit(start), F.col("n") - 1).alias("day"),
                        (F.col("last") + F.col("rise") * F.col("n")).alias("confirmed"))
