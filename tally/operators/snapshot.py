"""Latest-versus-previous snapshots and the World total.

Each place's newest readings and the readings at the date before them are
picked with ``dense_rank() <= k`` over the place's readings by date
descending. Spark rewrites that filter into a group limit that runs before the
shuffle, so even a place with billions of readings sends only its top rows
across the network.

Two cut-offs for "previous" exist: the place's own latest date (``entity``, the
intent of the stored procedure) and the table-wide newest date (``global``,
what the procedure's uncorrelated subquery actually computes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.keys import place_key
from tally.operators.series import SERIES, readings

FACT_COLUMNS = ["id", "country", "confirmed", "deaths", "date"]
SNAPSHOT_COLUMNS = ["country", "iso", "latestconfirmed", "yesterdayconfirmed", "latestdeaths",
                    "yesterdaydeaths", "latestdate", "secondlatestdate"]


def newest_date(cumulative: DataFrame) -> DataFrame:
    """One row, ``_cutoff``: the greatest non-null date of the whole table."""
    return cumulative.agg(F.max("date").alias("_cutoff"))


def _top_dates(rows: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy(SERIES).orderBy(F.col("date").desc())
    return rows.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= k)


def latest_per_entity(cumulative: DataFrame, keep_series: bool = False) -> DataFrame:
    """Each series' rows at its greatest date (ties all kept)."""
    out = _top_dates(readings(cumulative), 1)
    return out.select(*FACT_COLUMNS, *([SERIES] if keep_series else []))


def previous_per_entity(cumulative: DataFrame, keep_series: bool = False) -> DataFrame:
    """Each series' rows at the greatest date before its own greatest date."""
    out = _top_dates(readings(cumulative), 2).where(F.col("_dr") == 2)
    return out.select(*FACT_COLUMNS, *([SERIES] if keep_series else []))


def before_latest(cumulative: DataFrame) -> DataFrame:
    """Rows strictly older than the table's newest date; null dates drop."""
    cut = newest_date(cumulative)
    return (cumulative.crossJoin(F.broadcast(cut))  # a single row
            .where(F.col("date") < F.col("_cutoff")).select(*cumulative.columns))


def previous_per_entity_global(cumulative: DataFrame, keep_series: bool = False) -> DataFrame:
    """Each series' rows at its greatest date before the table's newest date."""
    cut = newest_date(cumulative)
    rows = (readings(cumulative).crossJoin(F.broadcast(cut))  # a single row
            .where(F.col("date") < F.col("_cutoff")))
    out = _top_dates(rows, 1)
    return out.select(*FACT_COLUMNS, *([SERIES] if keep_series else []))


def pair_snapshots(latest: DataFrame, previous: DataFrame) -> DataFrame:
    """Every latest row of a series beside every previous row of the same
    series; series lacking either drop. Both inputs carry ``series``."""
    l = latest.select(SERIES, F.col("id").alias("latest_id"), "country",
                      F.col("confirmed").alias("latestconfirmed"), F.col("deaths").alias("latestdeaths"),
                      F.col("date").alias("latestdate"))
    p = previous.select(SERIES, F.col("id").alias("previous_id"),
                        F.col("confirmed").alias("yesterdayconfirmed"),
                        F.col("deaths").alias("yesterdaydeaths"),
                        F.col("date").alias("secondlatestdate"))
    return l.join(p, SERIES)


def snapshot_pairs(cumulative: DataFrame, mode: str = "entity") -> DataFrame:
    """Latest and previous readings per series, paired (see module notes)."""
    if mode == "entity":
        return _pairs_in_one_pass(_top_dates(readings(cumulative), 2))
    latest = latest_per_entity(cumulative, keep_series=True)
    if mode == "global":
        previous = previous_per_entity_global(cumulative, keep_series=True)
    else:
        raise ValueError(f"mode must be 'entity' or 'global', not {mode!r}")
    return pair_snapshots(latest, previous)


def _pairs_in_one_pass(top: DataFrame) -> DataFrame:
    """Pairs each place's latest rows with its previous rows from one rank
    filter: after the filter a place keeps only the rows at its two newest
    dates, already grouped by place, so collecting them needs no further
    shuffle and the facts are read once."""
    row = F.struct("id", "country", "confirmed", "deaths", "date")
    grouped = top.groupBy(SERIES).agg(F.max("date").alias("_top"), F.collect_list(row).alias("_rows"))
    latest = F.filter("_rows", lambda r: r["date"] == F.col("_top"))
    previous = F.filter("_rows", lambda r: r["date"] < F.col("_top"))
    pairs = (grouped.select(SERIES, F.explode(latest).alias("_l"), "_rows", "_top")
             .select(SERIES, "_l", F.explode(previous).alias("_p")))
    return pairs.select(
        SERIES, F.col("_l.id").alias("latest_id"), F.col("_l.country").alias("country"),
        F.col("_l.confirmed").alias("latestconfirmed"), F.col("_l.deaths").alias("latestdeaths"),
        F.col("_l.date").alias("latestdate"), F.col("_p.id").alias("previous_id"),
        F.col("_p.confirmed").alias("yesterdayconfirmed"), F.col("_p.deaths").alias("yesterdaydeaths"),
        F.col("_p.date").alias("secondlatestdate"))


def attach_dimension(pairs: DataFrame, countries: DataFrame) -> DataFrame:
    """Adds ``iso`` from every dimension row whose name matches the series."""
    dim = (countries.where(F.col("name").isNotNull())
           .select(place_key("name").alias(SERIES), F.col("code").alias("iso")))
    return pairs.join(dim, SERIES)


def recent_snapshot(cumulative: DataFrame, countries: DataFrame, mode: str = "entity",
                    ordered: bool = True) -> DataFrame:
    """The snapshot: per place its latest and previous readings with its
    code, sorted by country ignoring case."""
    out = attach_dimension(snapshot_pairs(cumulative, mode), countries).select(*SNAPSHOT_COLUMNS)
    return out.orderBy(F.lower("country"), "country") if ordered else out


def grand_total(snapshot: DataFrame) -> DataFrame:
    """One row summing the four counts (64-bit) and counting entries. The
    dates are borrowed from the first entry by country (case ignored), not
    combined. No entries give no row."""
    first = F.min_by(F.struct("latestdate", "secondlatestdate"),
                     F.struct(F.lower("country"), F.col("country"), F.col("latestdate")))
    return (snapshot.agg(F.count(F.lit(1)).alias("entities"),
                         *[F.sum(c).cast("bigint").alias(c) for c in
                           ("latestconfirmed", "yesterdayconfirmed", "latestdeaths", "yesterdaydeaths")],
                         first.alias("_first"))
            .where(F.col("entities") > 0)
            .select("entities", "latestconfirmed", "yesterdayconfirmed", "latestdeaths", "yesterdaydeaths",
                    F.col("_first.latestdate").alias("latestdate"),
                    F.col("_first.secondlatestdate").alias("secondlatestdate")))


def with_total_row(snapshot: DataFrame, name: str = "World", code: str = "XX") -> DataFrame:
    """The snapshot plus one total row that later steps treat as a place."""
    total = grand_total(snapshot).select(F.lit(name).alias("country"), F.lit(code).alias("iso"),
                                         *SNAPSHOT_COLUMNS[2:])
    return snapshot.select(*SNAPSHOT_COLUMNS).unionByName(total)
