"""The incremental load: entity feed, landed series documents, rejects,
unseen days and new ids.

The rules follow the original loader:

* Feed text is cleaned only by deleting ASCII apostrophes (this changes the
  join keys, on purpose).
* A place is new when its cleaned slug is not stored; slugs compare exactly.
* A landed point is stored only when its place has no stored reading on the
  same calendar day: stored days are never revised (first write wins), and
  within a load the first point by (fetch_id, position) wins.
* Documents and points that cannot be used go to a rejects output with a
  reason instead of aborting the load.

Every step is a join or a partial aggregate keyed by (place, day), so a busy
place spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.keys import place_key, strip_apostrophes
from tally.functions.timeutil import parse_wall_clock
from tally.operators.sequence import with_row_position

# Fields of a landed series element that the load reads, kept as raw text.
POINT_FIELDS = ("Date", "Confirmed", "Deaths")


def point_schema(fields: tuple[str, ...]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def bare_number(fields: tuple[str, ...]) -> str:
    """Pattern of a JSON number as the value of one of ``fields``."""
    return (rf'("(?:{"|".join(fields)})"\s*:\s*)'
            r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')


# The opening quote of a text element that reads like an object.
OBJECT_IN_TEXT = r'([\[,]\s*")(?=(?: |\\[nrt]|\\u00(?:09|0[aAdD]|20))*(?:\{|\\u007[bB]))'
# Fields of a landed entity-feed element.
ENTITY_SCHEMA = T.StructType([
    T.StructField("Country", T.StringType()),
    T.StructField("Slug", T.StringType()),
    T.StructField("ISO2", T.StringType()),
])
INTEGER_TEXT = r"^-?[0-9]+\z"


# -- entity feed ------------------------------------------------------------

def fetches(feed: DataFrame) -> DataFrame:
    """One row per landed feed list, newest first as ``_rank`` (1 = current)."""
    lists = feed.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    w = Window.orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())  # one row per fetch
    return lists.withColumn("_rank", F.row_number().over(w))


def current_fetch(feed: DataFrame, rank: int = 1) -> DataFrame:
    """Rows of the newest landed list (``rank=2``: the one before)."""
    pick = fetches(feed).where(F.col("_rank") == rank).select("fetch_id")
    return feed.join(F.broadcast(pick), "fetch_id", "left_semi")  # a single fetch id


def clean_entities(feed: DataFrame) -> DataFrame:
    """Feed rows in dimension form: apostrophes deleted, fields renamed."""
    return feed.select("fetch_id", strip_apostrophes("country").alias("name"),
                       strip_apostrophes("slug").alias("slug"), strip_apostrophes("iso2").alias("code"))


def read_entity_feed_json(spark, path: str) -> DataFrame:
    """Landed entity-feed JSON documents (arrays of Country, Slug, ISO2), one
    row per element, renamed to the feed table's columns."""
    raw = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path, wholetext=True)
    items = raw.select(F.explode(F.from_json("value", T.ArrayType(ENTITY_SCHEMA))).alias("e"))
    return items.select(F.col("e.Country").alias("country"), F.col("e.Slug").alias("slug"),
                        F.col("e.ISO2").alias("iso2"))


def feed_changes(feed: DataFrame) -> DataFrame:
    """Cleaned slugs added to or dropped from the feed between its two
    newest lists."""
    def slugs(rank):
        return (current_fetch(feed, rank).select(strip_apostrophes("slug").alias("slug"))
                .where(F.col("slug").isNotNull()).distinct())
    cur, prev = slugs(1), slugs(2)
    added = cur.join(prev, "slug", "left_anti").withColumn("change", F.lit("added"))
    dropped = prev.join(cur, "slug", "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped)


def _first_by_name_code(clean: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the feed row with the smallest (name, code), nulls last."""
    pick = F.min(F.struct(F.col("name").isNull(), F.col("name"), F.col("code").isNull(), F.col("code"),
                          F.col("slug")))
    return clean.groupBy(key).agg(pick.alias("_p")).select(
        F.col(key), F.col("_p.name").alias("name"), F.col("_p.code").alias("code"),
        *([] if key == "slug" else [F.col("_p.slug").alias("slug")]))


def new_entities(clean_feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned feed places whose slug is not stored yet, one row per slug."""
    rows = clean_feed.where(F.col("slug").isNotNull())
    stored = countries.where(F.col("slug").isNotNull()).select("slug").distinct()
    new = rows.join(stored, "slug", "left_anti")
    return _first_by_name_code(new, "slug").select("slug", "name", "code")


def max_id(table: DataFrame, column: str = "id") -> DataFrame:
    """One row, ``_max_id``: the largest id, 0 for an empty table."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("_max_id"))


def sync_countries(clean_feed: DataFrame, countries: DataFrame) -> DataFrame:
    """Dimension rows to append: new places with ids continuing the table's
    numbering in binary slug order."""
    new = new_entities(clean_feed, countries)
    ranked = with_row_position(new, "slug", name="_rank")
    return ranked.crossJoin(F.broadcast(max_id(countries))).select(  # one row
        (F.col("_max_id") + F.col("_rank")).alias("id"), "name", "slug", "code",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))


# -- series documents -------------------------------------------------------

# A parsing task gathers the parsed rows of this many documents, unless there are too many documents for that.
DOCUMENTS_PER_TASK = 256


def spread_for_parsing(payloads: DataFrame, documents: int | None = None) -> DataFrame:
    """Landed documents, spread over tasks by their id; copies of one meet.

    A task that reads bodies holds whole pages of them, hundreds of megabytes, and a
    file may give all its rows to one task. Such tasks therefore only read, on half of
    the cores, and the costly parsing is shared by tasks that hold a few documents.

    More documents get more tasks, up to the number for which Spark writes moved rows
    out as they come. For more tasks than that it gathers and sorts the bodies in
    memory, next to the pages. ``documents`` may give their number if it is known."""
    spark = payloads.sparkSession
    readers = max(1, spark.sparkContext.defaultParallelism // 2)
    documents = payloads.count() if documents is None else documents
    unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-documents // DOCUMENTS_PER_TASK))
    tasks = max(1, min(tasks, unsorted))  # a fixed number: parsed rows take more room than bodies moved
    body = F.when(F.col("status") == 200, F.col("body")).alias("body")  # others are told by their status
    return payloads.coalesce(readers).select("fetch_id", "code", "status", body).repartition(tasks, "fetch_id")


def array_elements(body: Column, fields: tuple[str, ...] = POINT_FIELDS) -> Column:
    """The elements of a JSON array, each as text; null if ``body`` is not one.

    Numbers in the fields that the load reads are quoted first, which keeps
    them as they are written. Text that reads like an object gets a mark in front,
    since elements lose their type here. Parsed inside another array, a body with
    text after its end is invalid or gives more than one element."""
    quoted = F.regexp_replace(F.regexp_replace(body, bare_number(fields), '$1"$2"'), OBJECT_IN_TEXT, "$1text:")
    outer = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<array<string>>",
                        {"allowSingleQuotes": "false"})
    return F.get(F.get(F.filter(F.array(outer), lambda o: F.size(o) == 1), F.lit(0)), F.lit(0))


def classify_payloads(payloads: DataFrame, more: tuple[str, ...] = (), documents: int | None = None) -> DataFrame:
    """Every landed document, parsed once, as rows of the load's view of it.

    One row per array element of a usable document (``position`` set), with
    the raw text of Date, Confirmed and Deaths, their typed values and a
    ``reason`` when the element cannot be used; and one row with a null
    ``position`` per whole document that cannot be used (``status`` when not
    200, ``not_json`` when the body is not a JSON array). Each element is judged
    on its own: one that is not an object has no date. Empty arrays give
    nothing. Repeated landings of a document count once. ``more`` names further
    fields whose raw text is kept, such as ``Recovered`` in ``recovered_text``.
    ``documents`` is their number, which is counted if it is not given.

    Bodies move once, before they are parsed (:func:`spread_for_parsing`). Copies of a
    document are then in one task, so its parsed rows need not move again to drop them.
    """
    payloads, schema = spread_for_parsing(payloads, documents), point_schema(POINT_FIELDS + more)
    ok = F.col("status") == 200
    elements = F.when(ok & F.col("body").rlike(r"^\s*\["), array_elements(F.col("body"), POINT_FIELDS + more))
    points = F.transform(elements, lambda e: F.struct(F.lit(True).alias("usable"),
                                                      F.from_json(e, schema).alias("e")))
    # One stand-in element for a whole document, so that nothing is parsed twice to tell the two apart.
    unusable = F.array(F.struct(F.lit(False).alias("usable"), F.lit(None).cast(schema).alias("e")))
    parsed = payloads.select("fetch_id", "code", "status",
                             F.posexplode(F.coalesce(points, unusable)).alias("position", "_p"))
    doc_reason = F.when(~F.col("_p.usable"), F.when(ok, F.lit("not_json")).otherwise(F.lit("status")))
    texts = [f"{f.lower()}_text" for f in POINT_FIELDS + more]
    flat = parsed.select(
        "fetch_id", "code", F.when(F.col("_p.usable"), F.col("position")).alias("position"),
        doc_reason.alias("_doc_reason"),
        *[F.col(f"_p.e.{f}").alias(text) for f, text in zip(POINT_FIELDS + more, texts)])
    once = flat.distinct()
    typed = once.withColumns({"date": parse_wall_clock(F.col("date_text")),
                              "confirmed": _count("confirmed_text"), "deaths": _count("deaths_text")})
    point_reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
                     .when(F.col("confirmed").isNull() | F.col("deaths").isNull(), F.lit("bad_count")))
    return typed.select("fetch_id", "code", "position", "date_text", "confirmed_text", "deaths_text",
                        "date", F.to_date("date").alias("day"), "confirmed", "deaths",
                        F.coalesce(F.col("_doc_reason"), point_reason).alias("reason"),
                        *texts[len(POINT_FIELDS):])


def _count(text: str):
    c = F.col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_payloads(payloads: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """One row per element of every usable document: the raw text of its
    Date, Confirmed and Deaths (numbers as written, strings as their content)."""
    rows = classified if classified is not None else classify_payloads(payloads)
    return rows.where(F.col("position").isNotNull()).select(
        "fetch_id", "code", "position", "date_text", "confirmed_text", "deaths_text")


def clean_observations(points: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed points: wall-clock time, its calendar day, 64-bit counts and a
    ``reject_reason`` (``bad_date``, then ``bad_count``) for unusable points.
    ``points`` has the columns of :func:`parse_payloads`."""
    typed = points.select(
        *(keep or []), "fetch_id", "position",
        parse_wall_clock(F.col("date_text")).alias("date"),
        _count("confirmed_text").alias("confirmed"), _count("deaths_text").alias("deaths"))
    reason = (F.when(F.col("date").isNull(), F.lit("bad_date"))
               .when(F.col("confirmed").isNull() | F.col("deaths").isNull(), F.lit("bad_count")))
    return typed.select(*(keep or []), "fetch_id", "position", "date", F.to_date("date").alias("day"),
                        "confirmed", "deaths", reason.alias("reject_reason"))


def observations(payloads: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Typed points with their reject reason, from one parse of each document."""
    rows = classified if classified is not None else classify_payloads(payloads)
    return rows.where(F.col("position").isNotNull()).select(
        "fetch_id", "position", "date", "day", "confirmed", "deaths", F.col("reason").alias("reject_reason"))


def reject_rows(payloads: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Every unusable document or point with its reason."""
    rows = classified if classified is not None else classify_payloads(payloads)
    return rows.where(F.col("reason").isNotNull()).select("fetch_id", "code", "position", "reason")


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected rows and distinct documents per reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("fetch_id").alias("documents"))


def feed_places(clean_feed: DataFrame) -> DataFrame:
    """Code -> place name for the feed: the smallest cleaned name per code."""
    return (clean_feed.where(F.col("code").isNotNull()).groupBy("code")
            .agg(F.min("name").alias("country")))


def valid_points(clean_feed: DataFrame, payloads: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Usable points of documents requested for a current feed code, named
    after the feed's place, with the place key ``_k``. ``classified`` may hold
    :func:`classify_payloads` of ``payloads`` already staged."""
    places = feed_places(clean_feed)
    # Places are matched with points, not with documents: a join that shuffles would move and sort whole bodies.
    classified = classify_payloads(payloads) if classified is None else classified
    points = classified.where(F.col("position").isNotNull() & F.col("reason").isNull()).select(
        "fetch_id", "position", "code", "date", "day", "confirmed", "deaths")
    named = points.join(places, "code")
    return named.withColumn("_k", place_key("country"))


def stored_days(cumulative: DataFrame) -> DataFrame:
    """Distinct (place key ``_k``, ``day``) pairs already stored; rows without
    a place name give a null key."""
    return (cumulative.where(F.col("date").isNotNull())
            .select(place_key("country").alias("_k"), F.to_date("date").alias("day")).distinct())


def named_days(cumulative: DataFrame) -> DataFrame:
    """:func:`stored_days` of rows that have a place name: a null name in the
    stored facts equals no place, so it must not hide an unseen day."""
    return stored_days(cumulative).where(F.col("_k").isNotNull())


def new_observations(clean_feed: DataFrame, payloads: DataFrame, cumulative: DataFrame,
                     classified: DataFrame | None = None, seen: DataFrame | None = None) -> DataFrame:
    """Points to append: valid, for a day their place has not stored, and the
    first by (fetch_id, position) per place and day. ``seen`` may give the
    stored (``_k``, ``day``) pairs from an index instead of ``cumulative``."""
    points = valid_points(clean_feed, payloads, classified)
    seen = (named_days(cumulative) if seen is None else seen).withColumnsRenamed({"_k": "_sk", "day": "_sday"})
    # Names compare null-safely here: a load stores a point whose feed place has
    # no name under a null country, and the next load must see that day.
    same = F.col("_k").eqNullSafe(F.col("_sk")) & (F.col("day") == F.col("_sday"))
    unseen = points.join(seen, same, "left_anti")
    first = F.min(F.struct("fetch_id", "position", "country", "confirmed", "deaths", "date"))
    return (unseen.groupBy("_k", "day").agg(first.alias("_p"))
            .select("_p.fetch_id", "_p.position", "_p.country", "_p.confirmed", "_p.deaths", "_p.date", "day"))


def assign_ids(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Ids for appended readings: the stored maximum (0 when empty) plus the
    1-based rank by country (binary), date, fetch_id and position."""
    ranked = with_row_position(new, F.col("country").asc_nulls_last(), "date", "fetch_id", "position", name="_rank")
    return ranked.crossJoin(F.broadcast(max_id(existing))).select(  # one row
        (F.col("_max_id") + F.col("_rank")).alias("id"), "country", "confirmed", "deaths", "date")


def ignored_revisions(clean_feed: DataFrame, payloads: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Valid points whose day is stored with other counts than the stored
    first reading of that day; the load keeps the stored values."""
    points = valid_points(clean_feed, payloads)
    joined = points.join(first_stored(cumulative), ["_k", "day"])
    return joined.where(_differs("")).select(
        "fetch_id", "position", "country", "day",
        F.col("_s.confirmed").alias("stored_confirmed"), F.col("_s.deaths").alias("stored_deaths"),
        F.col("confirmed").alias("payload_confirmed"), F.col("deaths").alias("payload_deaths"))


def loaded_documents(documents: DataFrame, new: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per document, how many of its points were ``added`` and how many rows of it ``rejected``."""
    def counts(rows, name):
        return rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias(name))
    return (documents.join(counts(new, "added"), "fetch_id", "left").join(counts(rejects, "rejected"), "fetch_id", "left")
            .na.fill(0, ["added", "rejected"]))


def _recency() -> Column:
    return F.struct("fetched_at", "fetch_id", (-F.col("position")).alias("place"))


def _with_fetch_time(points: DataFrame, payloads: DataFrame) -> DataFrame:
    fetched = payloads.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))  # copies of one row
    return points.join(fetched, "fetch_id")


def active_cases(payloads: DataFrame) -> DataFrame:
    """Per code and calendar day the newest delivered counts, with those recovered and those still active.

    The newest point is the last fetched, then that of the larger fetch id, then the
    first in its document. Active cases are those confirmed and not recovered. Where
    that point has no usable recovered count, both are null."""
    points = classify_payloads(payloads, ("Recovered",)).where("position is not null and reason is null")
    points = _with_fetch_time(points.withColumn("recovered", _count("recovered_text")), payloads)
    newest = F.max_by(F.struct("confirmed", "deaths", "recovered"), _recency())
    return points.groupBy("code", "day").agg(newest.alias("_n")).select(
        "code", "day", "_n.*", (F.col("_n.confirmed") - F.col("_n.recovered")).alias("active"))


def repaired_countries(countries: DataFrame) -> DataFrame:
    """The place dimension with one row per place name, ignoring case and trailing spaces.

    It has the id and name of the first row by id, the first slug and the first code
    that are not null, and the first coordinates that are both there. Rows without
    a name stay as they are."""
    def first(*columns: str) -> Column:
        known = F.lit(True)
        for c in columns:
            known &= F.col(c).isNotNull()
        return F.min_by(F.struct(*columns), F.when(known, F.col("id")))

    alone = F.when(F.col("name").isNull(), F.col("id"))
    return (countries.groupBy(place_key("name").alias("_k"), alone.alias("_alone"))
            .agg(F.min("id").alias("id"), F.min_by("name", "id").alias("name"), first("slug").alias("_s"),
                 first("code").alias("_c"), first("lat", "lon").alias("_at"))
            .select("id", "name", "_s.slug", "_c.code", "_at.lat", "_at.lon"))


def first_stored(cumulative: DataFrame) -> DataFrame:
    """Per place key ``_k`` and calendar ``day``, the first stored reading ``_s`` by date and id."""
    return (cumulative.where(F.col("date").isNotNull() & F.col("country").isNotNull())
            .groupBy(place_key("country").alias("_k"), F.to_date("date").alias("day"))
            .agg(F.min(F.struct("date", "id", "country", "confirmed", "deaths")).alias("_s")))


def _differs(point: str) -> Column:
    """Whether a point's counts differ from those of the stored reading ``_s``; a stored null differs from any number."""
    return ~(F.col("_s.confirmed").eqNullSafe(F.col(f"{point}confirmed"))
             & F.col("_s.deaths").eqNullSafe(F.col(f"{point}deaths")))


def revisions(clean_feed: DataFrame, payloads: DataFrame, cumulative: DataFrame) -> DataFrame:
    """Stored readings that the newest landed point of their place and day corrects.

    The newest point is the last fetched, then that of the larger fetch id, then the
    first in its document. It corrects the first stored reading of the day."""
    points = _with_fetch_time(valid_points(clean_feed, payloads).where(F.col("_k").isNotNull()), payloads)
    newest = F.max_by(F.struct("confirmed", "deaths"), _recency())
    newest = points.groupBy("_k", "day").agg(newest.alias("_n"))
    return (newest.join(first_stored(cumulative), ["_k", "day"]).where(_differs("_n."))
            .select("_s.id", "_s.country", "_s.date", F.col("_s.confirmed").alias("old_confirmed"),
                    F.col("_s.deaths").alias("old_deaths"), "_n.confirmed", "_n.deaths"))


def ingest_report(places_fetched: DataFrame, added_places: DataFrame, added_rows: DataFrame) -> DataFrame:
    """The load report as ``(metric, country, n)`` rows: places fetched,
    places added, rows added in total (always present) and rows added per
    place (only when above 0)."""
    def total(metric, df):
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("country"), "n")
    per_place = added_rows.groupBy("country").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rows_added").alias("metric"), "country", "n")
    return (total("places_fetched", places_fetched).unionByName(total("places_added", added_places))
            .unionByName(total("rows_added_total", added_rows)).unionByName(per_place))
