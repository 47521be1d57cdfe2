"""Look-ups, orderings and dimension checks.

Facts link to the place dimension by name. The dimension is small next to
the facts; adaptive execution measures it and broadcasts it while it is small.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.keys import place_key
from tally.operators.sequence import with_row_position
from tally.operators.series import SERIES

FACT_COLUMNS = ["id", "country", "confirmed", "deaths", "date"]


def like_regex(pattern: str) -> str:
    """A SQL LIKE pattern as an anchored regular expression: ``%`` is any run
    of characters, ``_`` exactly one, and there is no escape character."""
    parts = [".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern]
    return "(?s)^" + "".join(parts) + r"\z"


def select_entity(df: DataFrame, column: str, value: str, columns: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case and trailing
    spaces; nulls never match."""
    out = df.where(place_key(column) == place_key(F.lit(value)))
    return out.select(*columns) if columns else out


def search_entities(countries: DataFrame, pattern: str, column: str = "name") -> DataFrame:
    """Rows whose ``column`` matches a LIKE pattern, case ignored."""
    return countries.where(F.lower(F.col(column)).rlike(like_regex(pattern.lower())))


def attach_codes(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Each fact beside every dimension row of the same place; unmatched
    facts drop and duplicated dimension rows repeat the fact."""
    dim = (countries.where(F.col("name").isNotNull())
           .select(place_key("name").alias(SERIES), F.col("id").alias("country_id"), "code"))
    rows = facts.where(F.col("country").isNotNull()).withColumn(SERIES, place_key("country"))
    return rows.join(dim, SERIES).select(
        "id", "country_id", "country", "code", "confirmed", "deaths", "date")


def restrict_to_feed(facts: DataFrame, feed: DataFrame, feed_name: str = "name") -> DataFrame:
    """Facts of places named in the (cleaned) feed; each fact at most once."""
    names = feed.where(F.col(feed_name).isNotNull()).select(place_key(feed_name).alias(SERIES)).distinct()
    rows = facts.withColumn(SERIES, place_key("country"))
    return rows.join(names, SERIES, "left_semi").drop(SERIES)


def watchlist(snapshot: DataFrame, codes: DataFrame, code_column: str = "iso") -> DataFrame:
    """Snapshot rows for an ordered list of ``(position, code)``; codes are
    matched exactly and unknown codes are left out. Sorted by position."""
    cols = [c for c in snapshot.columns]
    joined = snapshot.join(codes.withColumnRenamed("code", code_column), code_column)
    return joined.select("position", *cols).orderBy("position")


def cyclic_page(snapshot: DataFrame, start: int = 2, size: int = 14) -> DataFrame:
    """A ticker page: ``size`` slots showing the name-ordered entries from
    index ``start`` on, wrapping around; entries repeat when there are fewer
    than ``size``. No entries give no rows."""
    entries = snapshot.select("country", "iso")
    entries = with_row_position(entries, F.lower("country"), "country", F.col("iso").asc_nulls_last(), name="_idx")
    n = entries.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    spark = snapshot.sparkSession
    slots = spark.range(size).select(F.col("id").cast("int").alias("slot")).crossJoin(F.broadcast(n))  # one row
    slots = slots.withColumn("_idx", (F.pmod(F.lit(start) + F.col("slot"), F.col("_n")) + 1).cast("bigint"))
    return slots.join(entries, "_idx").select("slot", "country", "iso")


def most_recent(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest rows: date descending, then country (binary, nulls
    last), then id. Planned as a top-k per task followed by a final top-k."""
    order = [F.col("date").desc(), F.col("country").asc_nulls_last(), F.col("id").asc()]
    top = facts.where(F.col("date").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *FACT_COLUMNS)


def ordered_history(facts: DataFrame) -> DataFrame:
    """All rows sorted by place key (nulls first), date (nulls first) and id,
    with their 1-based position ``pos``."""
    return with_row_position(facts, place_key("country"), "date", "id").select("pos", *FACT_COLUMNS)


def entity_history(facts: DataFrame, name: str) -> DataFrame:
    """One place's rows (null counts and dates included) by date, nulls
    first, then id."""
    return (select_entity(facts, "country", name)
            .orderBy(F.col("date").asc_nulls_first(), F.col("id").asc()).select(*FACT_COLUMNS))


def orphan_facts(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Facts whose name matches no dimension name, grouped by exact spelling
    (null is one spelling)."""
    names = countries.where(F.col("name").isNotNull()).select(place_key("name").alias(SERIES)).distinct()
    rows = facts.withColumn(SERIES, place_key("country"))
    orphans = rows.join(names, SERIES, "left_anti")
    return orphans.groupBy("country").agg(F.count(F.lit(1)).alias("readings"),
                                          F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def duplicate_countries(countries: DataFrame) -> DataFrame:
    """Slugs (compared exactly) held by two or more dimension rows."""
    return (countries.where(F.col("slug").isNotNull()).groupBy("slug")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("copies") >= 2))


def match_former_names(facts: DataFrame, countries: DataFrame, points: DataFrame) -> DataFrame:
    """For each series that no stored place names, the code whose landed history
    agrees with it on the most days.

    A renamed place loses its earlier readings in every join by name; its history
    still gives it away. A reading and a point agree when day, confirmed and deaths
    are equal. ``points`` has ``code, day, confirmed, deaths``. ``matched_days``
    close to ``days`` shows a former name; a few days agree by chance while
    counts are small."""
    names = countries.where(F.col("name").isNotNull()).select(place_key("name").alias(SERIES))
    key = ["day", "confirmed", "deaths"]
    orphans = (facts.where(F.col("country").isNotNull() & F.col("date").isNotNull())
               .select(place_key("country").alias(SERIES), F.to_date("date").alias("day"), "confirmed", "deaths")
               .distinct().join(names, SERIES, "left_anti"))
    agreed = (orphans.join(points.where(F.col("code").isNotNull()).select("code", *key).distinct(), key)
              .select(SERIES, "code", "day").distinct().groupBy(SERIES, "code").agg(F.count("*").alias("n")))
    # The least pair of negated days and code: most days first, then the smallest code.
    best = agreed.groupBy(SERIES).agg(F.min(F.struct((-F.col("n")).alias("n"), "code")).alias("best"))
    return (orphans.groupBy(SERIES).agg(F.countDistinct("day").alias("days")).join(best, SERIES, "left")
            .select(SERIES, "days", F.col("best.code").alias("code"),
                    F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("matched_days")))
