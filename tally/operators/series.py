"""Per-place series: increments, trailing means, trends and quality checks.

A *series* is the readings of one place: rows with a non-null date whose
names match under :func:`tally.functions.keys.place_key`, ordered by date and
then id. Increments and means count rows, not days: gaps are not filled,
same-day readings are separate rows and downward corrections stay negative.
Ordered look-backs run through :func:`tally.operators.sequence.sequence_windows`
so that a busy place never lands in a single task; everything else is a
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tally.functions.keys import place_key
from tally.functions.numbers import single_precision as to_single
from tally.operators.sequence import POSITION, sequence_windows

SERIES = "series"
MEASURES = ("confirmed", "deaths")


def readings(cumulative: DataFrame) -> DataFrame:
    """Rows that belong to a series, with the ``series`` key added."""
    return (cumulative.where(F.col("date").isNotNull() & F.col("country").isNotNull())
            .withColumn(SERIES, place_key("country")))


def _increments_and_means(rows: int, measures=MEASURES, mean_names=None):
    mean_names = mean_names or [f"{m}7dave" for m in measures]

    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        frame = frame.withColumns({f"_d_{m}": F.col(m) - F.lag(m).over(w) for m in measures})
        trailing = w.rowsBetween(-(rows - 1), 0)
        return frame.withColumns({name: F.avg(f"_d_{m}").over(trailing)
                                  for m, name in zip(measures, mean_names)})
    return compute


def build_daily(cumulative: DataFrame, rows: int = 7, single_precision: bool = False,
                max_rows: int | None = None, keep_series: bool = False) -> DataFrame:
    """The ``daily`` table: each reading after the first of its series gives
    its increments over the previous reading and the trailing ``rows``-row
    means of the non-null increments (early rows average fewer).

    With ``single_precision`` the means are stored as the relational table
    did: rounded half-even to 9 decimals, then 32-bit floats.
    """
    base = readings(cumulative).select(SERIES, "id", "country", "date", *MEASURES)
    out = sequence_windows(base, SERIES, ["date", "id"], rows, _increments_and_means(rows),
                           max_rows=max_rows)
    out = out.where(F.col(POSITION) >= 1)
    means = {f"{m}7dave": F.col(f"{m}7dave") for m in MEASURES}
    if single_precision:
        means = {k: to_single(v) for k, v in means.items()}
    cols = [F.col("id").alias("reading_id"), "country",
            F.col("_d_confirmed").alias("confirmed"), F.col("_d_deaths").alias("deaths"),
            means["confirmed7dave"].alias("confirmed7dave"), means["deaths7dave"].alias("deaths7dave"),
            "date"]
    if keep_series:
        cols += [SERIES, (F.col(POSITION) - 1).alias("daily_index")]
    return out.select(*cols)


def daily_deltas(cumulative: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Each reading's increase over the previous reading of its series."""
    base = readings(cumulative).select(SERIES, "id", "country", "date", *MEASURES)

    def compute(frame, w):
        return frame.withColumns({f"_d_{m}": F.col(m) - F.lag(m).over(w) for m in MEASURES})

    out = sequence_windows(base, SERIES, ["date", "id"], 1, compute, max_rows=max_rows)
    return out.where(F.col(POSITION) >= 1).select(
        F.col("id").alias("reading_id"), "country", "date",
        F.col("_d_confirmed").alias("confirmed"), F.col("_d_deaths").alias("deaths"))


def rolling_mean(deltas: DataFrame, rows: int = 7, max_rows: int | None = None) -> DataFrame:
    """Trailing mean of each series' increments over ``rows`` rows.

    ``deltas`` has ``reading_id, country, date, confirmed, deaths`` as
    :func:`daily_deltas` returns them."""
    base = deltas.withColumn(SERIES, place_key("country"))

    def compute(frame, w):
        trailing = w.rowsBetween(-(rows - 1), 0)
        return frame.withColumns({f"{m}_mean": F.avg(m).over(trailing) for m in MEASURES})

    out = sequence_windows(base, SERIES, ["date", "reading_id"], rows - 1, compute, max_rows=max_rows)
    return out.select("reading_id", "confirmed_mean", "deaths_mean")


def detect_changes(cumulative: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Readings whose confirmed or deaths differ from the previous reading of
    the series; ``changed`` names the first measure that differs."""
    base = (readings(cumulative).where(F.col("confirmed").isNotNull() & F.col("deaths").isNotNull())
            .select(SERIES, "id", "country", "date", *MEASURES))

    def compute(frame, w):
        return frame.withColumns({f"_p_{m}": F.lag(m).over(w) for m in MEASURES})

    out = sequence_windows(base, SERIES, ["date", "id"], 1, compute, max_rows=max_rows)
    changed = (F.when(F.col("confirmed") != F.col("_p_confirmed"), F.lit("confirmed"))
                .when(F.col("deaths") != F.col("_p_deaths"), F.lit("deaths")))
    return (out.where(F.col(POSITION) >= 1).withColumn("changed", changed)
            .where(F.col("changed").isNotNull())
            .select("id", "country", "date", "changed", "confirmed", "deaths"))


def with_min_history(cumulative: DataFrame, min_rows: int = 2) -> DataFrame:
    """Readings of series holding at least ``min_rows`` rows."""
    rows = readings(cumulative)
    keep = rows.groupBy(SERIES).count().where(F.col("count") >= min_rows).select(SERIES)
    return rows.join(keep, SERIES, "left_semi").drop(SERIES)


def series_peaks(daily: DataFrame) -> DataFrame:
    """Per series, the greatest of each mean, floored at zero."""
    return (daily.withColumn(SERIES, place_key("country")).groupBy(SERIES)
            .agg(*[F.greatest(F.lit(0.0), F.coalesce(F.max(f"{m}7dave").cast("double"), F.lit(0.0)))
                   .alias(f"peak_{m}7dave") for m in MEASURES]))


def series_arrays(daily: DataFrame) -> DataFrame:
    """Per series, its means as arrays in date order (then reading id).

    The output row holds a whole series by design (it feeds a trend drawing),
    so its size is that of one place's daily rows; for places too large for
    one row use :func:`series_array_pieces`."""
    ordered = F.array_sort(F.collect_list(F.struct("date", "reading_id", "confirmed7dave", "deaths7dave")))
    return (daily.withColumn(SERIES, place_key("country")).groupBy(SERIES)
            .agg(ordered.alias("_v"))
            .select(SERIES,
                    F.col("_v.confirmed7dave").cast("array<double>").alias("confirmed7dave"),
                    F.col("_v.deaths7dave").cast("array<double>").alias("deaths7dave")))


def series_array_pieces(daily_indexed: DataFrame, piece_rows: int = 100_000) -> DataFrame:
    """The trend arrays cut into consecutive pieces of at most ``piece_rows``
    elements: one row per (series, piece), ``piece`` counting from 0. Each
    group holds one piece, so no task collects a whole busy place.

    ``daily_indexed`` is :func:`build_daily` with ``keep_series=True``."""
    piece = F.floor(F.col("daily_index") / F.lit(piece_rows)).cast("long")
    ordered = F.array_sort(F.collect_list(F.struct("daily_index", "confirmed7dave", "deaths7dave")))
    return (daily_indexed.groupBy(SERIES, piece.alias("piece")).agg(ordered.alias("_v"))
            .select(SERIES, "piece",
                    F.col("_v.confirmed7dave").cast("array<double>").alias("confirmed7dave"),
                    F.col("_v.deaths7dave").cast("array<double>").alias("deaths7dave")))


def normalize_series(daily_indexed: DataFrame) -> DataFrame:
    """Scales each series' means into a unit box: x is the row index over
    (n - 1), y the mean over the series' peak (floored at 0). Series with fewer
    than two rows or a zero peak give no rows for that measure.

    ``daily_indexed`` is :func:`build_daily` with ``keep_series=True``."""
    stats = daily_indexed.groupBy(SERIES).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.greatest(F.lit(0.0), F.coalesce(F.max(f"{m}7dave"), F.lit(0.0))).alias(f"_peak_{m}")
          for m in MEASURES])
    stats = stats.where(F.col("_n") >= 2)
    rows = daily_indexed.join(stats, SERIES)
    per_measure = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}7dave").alias("_v"), F.col(f"_peak_{m}").alias("_peak"))
        for m in MEASURES])).alias("_m")
    out = rows.select(SERIES, "reading_id", "daily_index", "_n", per_measure).where(F.col("_m._peak") > 0)
    return out.select(SERIES, F.col("_m.measure").alias("measure"), "reading_id",
                      (F.col("daily_index") / (F.col("_n") - 1)).cast("double").alias("x"),
                      (F.col("_m._v") / F.col("_m._peak")).alias("y"))


def negative_corrections(daily: DataFrame) -> DataFrame:
    """Daily rows where a cumulative count went down."""
    return (daily.where((F.col("confirmed") < 0) | (F.col("deaths") < 0))
            .select("reading_id", "country", "date", "confirmed", "deaths"))


def world_daily(daily: DataFrame) -> DataFrame:
    """Per calendar day, the sum over places of the increments dated that day."""
    return (daily.groupBy(F.to_date("date").alias("day"))
            .agg(F.sum("confirmed").cast("bigint").alias("confirmed"),
                 F.sum("deaths").cast("bigint").alias("deaths"),
                 F.count(F.lit(1)).alias("rows")))


def last_seen(cumulative: DataFrame) -> DataFrame:
    """Newest reading date and reading count per series."""
    return (readings(cumulative).groupBy(SERIES)
            .agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("readings")))


def lagging_entities(cumulative: DataFrame) -> DataFrame:
    """Series whose newest reading falls on a day before the table's newest day."""
    seen = readings(cumulative).groupBy(SERIES).agg(F.max("date").alias("last_date"))
    newest = cumulative.agg(F.max(F.to_date("date")).alias("_newest_day"))
    return (seen.crossJoin(F.broadcast(newest))  # one row
            .withColumn("days_behind", F.datediff("_newest_day", F.to_date("last_date")))
            .where(F.col("days_behind") > 0)
            .select(SERIES, "last_date", F.col("days_behind").cast("int")))


def duplicate_days(cumulative: DataFrame) -> DataFrame:
    """(series, calendar day) pairs holding two or more readings."""
    first = F.min(F.struct("date", "id")).getField("id")
    last = F.max(F.struct("date", "id")).getField("id")
    return (readings(cumulative).groupBy(SERIES, F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), first.alias("first_id"), last.alias("last_id"))
            .where(F.col("readings") >= 2))


def series_gaps(cumulative: DataFrame) -> DataFrame:
    """Runs of missing calendar days between consecutive reporting days.

    Works on distinct (series, day) pairs, so a window partition holds at most
    one row per calendar day of a place, however many readings it has."""
    days = readings(cumulative).select(SERIES, F.to_date("date").alias("day")).distinct()
    w = Window.partitionBy(SERIES).orderBy("day")
    return (days.withColumn("_prev", F.lag("day").over(w))
            .withColumn("gap_days", F.datediff("day", "_prev") - 1)
            .where(F.col("gap_days") > 0)
            .select(SERIES, F.date_add("_prev", 1).alias("gap_start"), F.col("gap_days").cast("int")))


def reporting_per_day(cumulative: DataFrame) -> DataFrame:
    """Per calendar day: distinct places reporting and readings stored,
    readings without a place name included."""
    return (cumulative.where(F.col("date").isNotNull()).groupBy(F.to_date("date").alias("day"))
            .agg(F.countDistinct(place_key("country")).alias("places"), F.count(F.lit(1)).alias("readings")))


def weekly_increments(daily: DataFrame) -> DataFrame:
    """Per series and calendar week (weeks start on Monday): the summed
    increments and the number of daily rows, the usual weekly report."""
    week = F.to_date(F.date_trunc("week", F.col("date")))
    return (daily.withColumn(SERIES, place_key("country")).groupBy(SERIES, week.alias("week"))
            .agg(F.sum("confirmed").cast("bigint").alias("confirmed"),
                 F.sum("deaths").cast("bigint").alias("deaths"),
                 F.count(F.lit(1)).alias("rows")))


def peak_days(daily: DataFrame) -> DataFrame:
    """Per series, when each 7-row mean peaked: the greatest non-null mean and
    its date (ties: the earliest date, then the lowest reading id). One
    partial aggregate over the daily rows."""
    def first_peak(m: str):
        mean = F.col(f"{m}7dave")
        return F.min(F.when(mean.isNotNull(), F.struct((-mean).alias("_neg"), F.col("date"), F.col("reading_id"))))
    out = (daily.withColumn(SERIES, place_key("country")).groupBy(SERIES)
           .agg(*[first_peak(m).alias(f"_p_{m}") for m in MEASURES]))
    return out.select(SERIES, *[c for m in MEASURES for c in (
        F.col(f"_p_{m}.date").alias(f"peak_{m}_date"), (-F.col(f"_p_{m}._neg")).alias(f"peak_{m}7dave"))])
