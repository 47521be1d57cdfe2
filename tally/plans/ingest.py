"""Load jobs: entity feed, landed documents, rejects and the refresh.

Jobs that only read return lazy DataFrames. Jobs that write (sync, ingest,
rebuild, refresh) work on a :class:`~tally.sources.store.TableStore` layered
over the stored tables: new rows go to their own batch folders, ``daily`` to a
new version, and what a job reports is read back from what it wrote, never
recomputed from tables it has since changed.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import ingest as ops
from tally.operators.lookup import match_former_names as match_names, restrict_to_feed
from tally.operators.series import build_daily
from tally.sources import feeds
from tally.sources.store import (TableStore, appended, lasting_store, new_work_dir, read_table,
                                 rewritten)
from tally.functions.keys import place_key
from tally.sources.tables import SCHEMAS

_FEED_SQL = """
current_feed AS (
  SELECT * FROM country_feed WHERE fetch_id = (
    SELECT fetch_id FROM country_feed ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)),
clean_feed AS (
  SELECT fetch_id, replace(country, '''', '') AS name, replace(slug, '''', '') AS slug,
         replace(iso2, '''', '') AS code FROM current_feed)"""


def _feed(spark, d):
    return read_table(spark, d, "country_feed")


def current_clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_entities(ops.current_fetch(_feed(spark, tables_dir)))


def read_entity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current entity feed, rows unchanged."""
    return ops.current_fetch(_feed(spark, tables_dir)).select("fetch_id", "fetched_at", "country", "slug", "iso2")


READ_ENTITY_FEED_SQL = "WITH " + _FEED_SQL + "\nSELECT fetch_id, fetched_at, country, slug, iso2 FROM current_feed"


def clean_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed row in dimension form."""
    return ops.clean_entities(_feed(spark, tables_dir))


CLEAN_ENTITIES_SQL = """
SELECT fetch_id, replace(country, '''', '') AS name, replace(slug, '''', '') AS slug,
       replace(iso2, '''', '') AS code FROM country_feed"""


def feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places added to or dropped from the feed between its two newest lists."""
    return ops.feed_changes(_feed(spark, tables_dir))


FEED_CHANGES_SQL = """
WITH f AS (SELECT fetch_id, max(fetched_at) AS fetched_at FROM country_feed GROUP BY fetch_id),
r AS (SELECT fetch_id, row_number() OVER (ORDER BY fetched_at DESC, fetch_id DESC) AS rk FROM f),
cur AS (SELECT DISTINCT replace(slug, '''', '') AS slug FROM country_feed
        WHERE fetch_id = (SELECT fetch_id FROM r WHERE rk = 1) AND slug IS NOT NULL),
prev AS (SELECT DISTINCT replace(slug, '''', '') AS slug FROM country_feed
         WHERE fetch_id = (SELECT fetch_id FROM r WHERE rk = 2) AND slug IS NOT NULL)
SELECT slug, 'added' AS change FROM cur WHERE slug NOT IN (SELECT slug FROM prev)
UNION ALL
SELECT slug, 'dropped' FROM prev WHERE slug NOT IN (SELECT slug FROM cur)"""


def new_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current feed places whose cleaned slug is not stored."""
    return ops.new_entities(current_clean_feed(spark, tables_dir), read_table(spark, tables_dir, "countries"))


_NEW_ENTITIES_SQL = _FEED_SQL + """,
new_places AS (
  SELECT slug, name, code FROM clean_feed
  WHERE slug IS NOT NULL AND slug NOT IN (SELECT slug FROM countries WHERE slug IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY slug ORDER BY name ASC NULLS LAST, code ASC NULLS LAST) = 1)"""

NEW_ENTITIES_SQL = "WITH " + _NEW_ENTITIES_SQL + "\nSELECT slug, name, code FROM new_places"

SYNC_COUNTRIES_SQL = "WITH " + _NEW_ENTITIES_SQL + """
SELECT (SELECT coalesce(max(id), 0) FROM countries) + row_number() OVER (ORDER BY slug) AS id,
       name, slug, code, CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon
FROM new_places"""


def parse_series_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every usable landed document, as raw text."""
    return ops.parse_payloads(read_table(spark, tables_dir, "series_payloads"))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, validated series points with their reject reason."""
    return ops.observations(read_table(spark, tables_dir, "series_payloads"))


def reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable landed document or point with its reason."""
    return ops.reject_rows(read_table(spark, tables_dir, "series_payloads"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows and documents per reason."""
    return ops.reject_summary(reject_rows(spark, tables_dir))


def new_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points a load would append, with their origin and without ids."""
    return ops.new_observations(current_clean_feed(spark, tables_dir),
                                read_table(spark, tables_dir, "series_payloads"),
                                read_table(spark, tables_dir, "cumulative"))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The appended readings with their new ids."""
    cum = read_table(spark, tables_dir, "cumulative")
    return ops.assign_ids(new_observations(spark, tables_dir).checkpoint(), cum)  # parse documents once


def ignored_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed points whose stored day holds other counts."""
    return ops.ignored_revisions(current_clean_feed(spark, tables_dir),
                                 read_table(spark, tables_dir, "series_payloads"),
                                 read_table(spark, tables_dir, "cumulative"))


# -- steps that write ---------------------------------------------------------

def sync_step(store: TableStore, clean_feed: DataFrame, label: str) -> DataFrame:
    """Appends new feed places to ``countries``; returns the rows written."""
    countries = store.read("countries")
    if not store.has_batch("countries", label) and not ops.new_entities(clean_feed, countries).isEmpty():
        store.append(ops.sync_countries(clean_feed, countries), "countries", label)
    return store.read_batch("countries", label)


def seen_days(store: TableStore) -> DataFrame:
    """The store's index of stored (place key, day) pairs.

    Each load adds its own pairs to it, so later ones compare landed points with
    this small table instead of scanning every stored fact. The first use
    indexes the facts that were there before."""
    if not store.entry("stored_days")["note"]:
        days = store.write(ops.named_days(store.read("cumulative")), "stored_days")
        store.publish({"stored_days": rewritten(days, note="complete")})
    return store.read("stored_days")


# Up to this many ids of new documents are broadcast to find their bodies (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def documents_to_load(store: TableStore, clean_feed: DataFrame, payloads: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Ids and rows of the landed documents of feed places that no load has taken in yet; None without any.

    The ids are found first, so that bodies are read only where new ones lie.
    Documents of other places wait until the feed lists them."""
    codes = ops.feed_places(clean_feed).select("code")
    ids = store.stage(payloads.select("fetch_id", "code").join(codes, "code", "left_semi")
                      .join(store.read("loaded_documents").select("fetch_id"), "fetch_id", "left_anti")
                      .select("fetch_id").distinct(), "documents")
    n, first, last = ids.agg(F.count("*"), F.min("fetch_id"), F.max("fetch_id")).first()
    if not n:
        return None
    rows = payloads.where(F.col("fetch_id").between(first, last))
    return ids, rows.join(F.broadcast(ids) if n <= BROADCAST_IDS else ids, "fetch_id", "left_semi")


def ingest_step(store: TableStore, clean_feed: DataFrame, payloads: DataFrame, label: str,
                run: int | None = None) -> DataFrame:
    """Appends unseen days from new landed documents to ``cumulative``; returns
    the rows written.

    The documents are parsed once and the parsed rows staged; new readings and
    rejects are both read from there. The new readings are staged too before
    ids are assigned, so numbering them never repeats the comparison with stored
    days. Readings, their days, rejects and the index of loaded documents
    (numbered ``run``, by default one more than the loads before) become visible
    together: a load that stops and is run again neither skips nor repeats a
    document."""
    if store.has_batch("cumulative", label):
        return store.read_batch("cumulative", label)
    fresh = documents_to_load(store, clean_feed, payloads)
    if fresh is None:
        store.drop_staged()
        return store.read_parts("cumulative", [])
    documents, rows = fresh
    classified = store.stage(ops.classify_payloads(rows, documents=documents.count()), "landed_points")
    cum = store.read("cumulative")
    new = store.stage(ops.new_observations(clean_feed, payloads, cum, classified, seen=seen_days(store)), "new_points")
    rejects = ops.reject_rows(None, classified)
    run = run or store.entry("cumulative")["loads"] + 1
    index = ops.loaded_documents(documents, new, rejects).withColumn("run", F.lit(run))
    readings = store.write(ops.assign_ids(new, cum), "cumulative")
    store.publish({
        "cumulative": appended(readings, label),
        "stored_days": appended(store.write(ops.stored_days(new), "stored_days"), label),
        "rejects": appended(store.write(rejects, "rejects"), label),
        "loaded_documents": appended(store.write(index, "loaded_documents"), label)})
    store.drop_staged()
    return store.read_batch("cumulative", label)


# Loads that a stream leaves before they are merged, and parts that a bucket may have before they become one.
MERGE_LOADS = 16
BUCKET_PARTS = 4
# Buckets of places for tables that a store writes anew. A table keeps its number until it is written in full again.
PLACE_BUCKETS = 64


def place_bucket(buckets: int, key: F.Column | None = None) -> F.Column:
    """The bucket of a row: a hash of its place key."""
    return F.pmod(F.xxhash64(place_key("country") if key is None else key), F.lit(buckets)).cast("int")


def _buckets_of(places: DataFrame, buckets: int) -> set[int]:
    """The buckets that hold places (``_k``): no more numbers than there are buckets."""
    return {r[0] for r in places.select(place_bucket(buckets, F.col("_k"))).distinct().collect()}


def _feed_note(clean_feed: DataFrame) -> str:
    """Changes when the places of the feed do."""
    names = clean_feed.select(place_key("name").alias("_k")).where("_k is not null").distinct()
    return "-".join(map(str, names.agg(F.count("*"), F.bit_xor(F.xxhash64("_k"))).first()))


def _daily_change(store: TableStore, clean_feed: DataFrame, facts: DataFrame, touched: DataFrame | None,
                  loads: int, buckets: int) -> tuple[dict, list[dict]]:
    """What makes ``daily`` follow ``facts`` after the places in ``touched`` (``_k``) changed, or all of them."""
    note = [_feed_note(clean_feed), loads]
    facts = restrict_to_feed(facts, clean_feed)
    entry = store.entry("daily")
    if touched is None or not entry["buckets"] or entry["note"][0] != note[0]:
        parts = store.write(build_daily(facts), "daily", place_bucket(buckets))
        return {"daily": rewritten(parts, buckets=buckets, note=note)}, parts
    wanted = _buckets_of(touched, entry["buckets"])
    if not wanted:
        return {"daily": rewritten([], [], note=note)}, []
    fresh = build_daily(facts.join(touched, place_key("country") == F.col("_k"), "left_semi"))
    old = [p for p in entry["parts"] if p["bucket"] in wanted]
    kept = store.read_parts("daily", old).join(touched, place_key("country") == F.col("_k"), "left_anti")
    parts = store.write(kept.unionByName(fresh), "daily", place_bucket(entry["buckets"]))
    return {"daily": rewritten(parts, old, note=note)}, parts


def _places(rows: DataFrame) -> DataFrame:
    return rows.select(place_key("country").alias("_k")).where("_k is not null").distinct()


def _unbuilt_places(store: TableStore) -> DataFrame | None:
    """Places whose readings came in after ``daily`` was last built; None if they are no longer known."""
    entry, note = store.entry("cumulative"), store.entry("daily")["note"]
    if not note:
        return None
    later = [p for p in entry["parts"] if p.get("load", 0) > note[1]]
    return _places(store.read_parts("cumulative", later)) if len(later) == entry["loads"] - note[1] else None


def rebuild_step(store: TableStore, clean_feed: DataFrame, full: bool = False,
                 buckets: int = PLACE_BUCKETS) -> DataFrame:
    """Brings ``daily`` up to date with the readings of places in the feed and
    returns the rows written. Readers see the previous rows until then.

    ``daily`` is stored in buckets of places. Only the buckets of places that have
    gained readings since are rebuilt: their series are derived again and the
    other places of those buckets keep their rows. All are rebuilt with ``full``,
    the first time, and when the places of the feed have changed."""
    touched = None if full else _unbuilt_places(store)
    change, parts = _daily_change(store, clean_feed, store.read("cumulative"), touched,
                                  store.entry("cumulative")["loads"], buckets)
    if parts or store.entry("daily")["note"] != change["daily"](store.entry("daily"))["note"]:
        store.publish(change)
    return store.read_parts("daily", parts)


def merge_step(store: TableStore, corrections: DataFrame | None = None,
               clean_feed: DataFrame | None = None, buckets: int = PLACE_BUCKETS) -> None:
    """Merges the appended loads of ``cumulative`` into buckets of places and corrects readings on the way.

    ``corrections`` has ``id, country, confirmed, deaths`` of stored readings. Only
    their buckets and those with many parts are rewritten, besides what no bucket holds yet. ``daily`` follows
    in the same step, so that no reader sees one without the other."""
    entry = store.entry("cumulative")
    buckets = entry["buckets"] or buckets
    touched = _places(corrections) if corrections is not None else None
    wanted = _buckets_of(touched, buckets) if touched is not None else set()
    parts_of = Counter(p.get("bucket") for p in entry["parts"])
    old = [p for p in entry["parts"]
           if "bucket" not in p or p["bucket"] in wanted or parts_of[p["bucket"]] >= BUCKET_PARTS]
    rows = store.read_parts("cumulative", old, entry["base"])
    if corrections is not None:
        new = corrections.select("id", F.struct("confirmed", "deaths").alias("_new"))
        rows = rows.join(new, "id", "left").withColumns(
            {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in ("confirmed", "deaths")})
    parts = store.write(rows, "cumulative", place_bucket(buckets))
    changes = {"cumulative": rewritten(parts, old, base=False, buckets=buckets)}
    if touched is not None:
        waiting = _unbuilt_places(store)
        facts = store.read_parts("cumulative", [p for p in entry["parts"] if p not in old] + parts)
        touched = None if waiting is None else touched.unionByName(waiting).distinct()
        changes |= _daily_change(store, clean_feed, facts, touched, entry["loads"], buckets)[0]
        changes["revisions"] = appended(store.write(corrections, "revisions"), uuid.uuid4().hex[:12])
    store.publish(changes)


def take_over(store: TableStore) -> None:
    """Copies the rows that still lie in the base folder, so that the store needs no other folder."""
    if store.has_base("countries"):
        store.replace(store.read("countries"), "countries")
    if store.has_base("cumulative"):
        merge_step(store)


def revise_step(store: TableStore, clean_feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Corrects stored readings whose counts the feed has since revised; returns
    them with their old and new counts. A second run finds nothing to correct."""
    found = store.stage(ops.revisions(clean_feed, payloads, store.read("cumulative")), "revisions")
    if found.isEmpty():
        store.drop_staged()
        return store.read_parts("revisions", [])
    merge_step(store, found, clean_feed)
    store.drop_staged()
    return store.read_parts("revisions", store.entry("revisions")["parts"][-1:])


def refresh_store(store: TableStore, feed: DataFrame, payloads: DataFrame,
                  label: str | None = None, run: int | None = None) -> DataFrame:
    """The whole load on ``store``: sync places, append unseen days, bring
    ``daily`` up to date; returns the report of rows written. Running it again on
    the same inputs parses no document and adds nothing."""
    label = label or uuid.uuid4().hex[:12]
    current = ops.current_fetch(feed)
    clean = ops.clean_entities(current)
    added_places = sync_step(store, clean, label)
    added_rows = ingest_step(store, clean, payloads, label, run)
    rebuild_step(store, clean)
    return ops.ingest_report(current, added_places, added_rows)


def fetch_and_refresh(store: TableStore, places_url: str, series_url: str, label: str | None = None) -> DataFrame:
    """The whole run against a web service: fetches the list of places and each
    place's history, lands the answers in ``store`` and loads them; returns the report.

    ``series_url`` holds ``{code}`` where a place's code goes. A failed request
    becomes a rejected document. A run that stopped and is repeated under its
    ``label`` requests nothing again that has landed."""
    def next_id(table: str) -> int:
        return (store.read(table).agg(F.max("fetch_id")).first()[0] or 0) + 1

    label = label or uuid.uuid4().hex[:12]
    if not store.has_batch("country_feed", label):
        store.append(feeds.fetch_entity_feed(store.spark, places_url, next_id("country_feed")), "country_feed", label)
    listed = store.read_batch("country_feed", label)
    if not store.has_batch("series_payloads", label):
        fetched = feeds.fetch_series_feed(ops.clean_entities(listed), series_url)
        store.append(feeds.as_landed(fetched, next_id("series_payloads")), "series_payloads", label)
    return refresh_store(store, listed, store.read_batch("series_payloads", label), label)


def _store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """The session's lasting store or, without one, a new one for this run."""
    return lasting_store(spark, tables_dir) or TableStore(spark, new_work_dir(spark, label), base_dir=tables_dir)


def sync_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends new feed places to a store over ``tables_dir``; returns them."""
    return sync_step(_store(spark, tables_dir, "sync"), current_clean_feed(spark, tables_dir), uuid.uuid4().hex[:12])


def ingest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends unseen days to a store over ``tables_dir``; returns them."""
    return ingest_step(_store(spark, tables_dir, "ingest"), current_clean_feed(spark, tables_dir),
                       read_table(spark, tables_dir, "series_payloads"), uuid.uuid4().hex[:12])


def rebuild_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds ``daily`` for feed places in a store over ``tables_dir``."""
    return rebuild_step(_store(spark, tables_dir, "rebuild"), current_clean_feed(spark, tables_dir), full=True)


def refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole load into a store over ``tables_dir``; returns its report."""
    return refresh_store(_store(spark, tables_dir, "refresh"), _feed(spark, tables_dir),
                         read_table(spark, tables_dir, "series_payloads"))


def apply_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrects stored readings that the feed has revised, in a store over ``tables_dir``; returns them."""
    return revise_step(_store(spark, tables_dir, "revise"), current_clean_feed(spark, tables_dir),
                       read_table(spark, tables_dir, "series_payloads"))


def active_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed, recovered and active cases per place code, from the landed documents."""
    return ops.active_cases(read_table(spark, tables_dir, "series_payloads"))


def match_former_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which place each series without a stored place most likely belongs to."""
    points = ops.classify_payloads(read_table(spark, tables_dir, "series_payloads")).where("reason is null")
    return match_names(read_table(spark, tables_dir, "cumulative"),
                                     read_table(spark, tables_dir, "countries"), points)


def repair_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges places stored more than once, in a store over ``tables_dir``; returns the whole dimension."""
    store = _store(spark, tables_dir, "repair")
    places = store.read("countries")
    if not places.groupBy(place_key("name").alias("_k")).count().where("_k is not null and count > 1").isEmpty():
        store.replace(ops.repaired_countries(places), "countries")
    return store.read("countries")


def daily_by_bucket(spark: SparkSession, tables_dir: str, buckets: int = PLACE_BUCKETS) -> DataFrame:
    """``daily`` by place bucket, after a full build and a load that rebuilt only the places it added to."""
    store, clean = TableStore(spark, new_work_dir(spark, "buckets"), base_dir=tables_dir), current_clean_feed(spark, tables_dir)
    rebuild_step(store, clean, buckets=buckets)
    ingest_step(store, clean, read_table(spark, tables_dir, "series_payloads"), uuid.uuid4().hex[:12])
    rebuild_step(store, clean)
    return store.read_buckets("daily").select("bucket", "country", "confirmed", "deaths", "confirmed7dave",
                                              "deaths7dave", "date")


FIRST_CUT = "2023-03-10 00:00:00"


def refresh_new_documents(spark: SparkSession, tables_dir: str, cut: str = FIRST_CUT) -> DataFrame:
    """Loads the documents fetched before ``cut``, then those that came later; returns the index of loaded documents."""
    store = TableStore(spark, new_work_dir(spark, "refresh-new"), base_dir=tables_dir)
    landed = read_table(spark, tables_dir, "series_payloads")
    early = landed.where(F.col("fetched_at") < F.lit(cut).cast("timestamp_ntz"))
    for run, documents in enumerate([early, landed], 1):
        refresh_store(store, _feed(spark, tables_dir), documents, run=run)
    return store.read("loaded_documents")


def stored_after_refresh(store: TableStore) -> DataFrame:
    """Cumulative readings of a store, without ids."""
    return store.read("cumulative").select("country", "confirmed", "deaths", "date")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "uuid")]


# -- DuckDB statements of the same results -------------------------------------

_POINTS_SQL = """
docs AS (SELECT fetch_id, any_value(code) AS code, any_value(status) AS status, any_value(body) AS body
         FROM series_payloads GROUP BY fetch_id),
arrays AS (SELECT fetch_id, code, CAST(json_extract(body, '$[*]') AS JSON[]) AS arr FROM docs
           WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
elements AS (SELECT fetch_id, code, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position,
                    unnest(arr) AS e FROM arrays),
parsed AS (SELECT fetch_id, code, position, json_extract_string(e, '$.Date') AS date_text,
                  json_extract_string(e, '$.Confirmed') AS confirmed_text,
                  json_extract_string(e, '$.Deaths') AS deaths_text FROM elements),
typed AS (
  SELECT fetch_id, code, position,
         CASE WHEN regexp_full_match(substr(date_text, 1, 19), '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}')
              THEN TRY_CAST(replace(substr(date_text, 1, 19), 'T', ' ') AS TIMESTAMP) END AS date,
         CASE WHEN regexp_full_match(confirmed_text, '-?[0-9]+') THEN TRY_CAST(confirmed_text AS BIGINT) END
           AS confirmed,
         CASE WHEN regexp_full_match(deaths_text, '-?[0-9]+') THEN TRY_CAST(deaths_text AS BIGINT) END
           AS deaths
  FROM parsed),
checked AS (
  SELECT *, CAST(date AS DATE) AS day,
         CASE WHEN date IS NULL THEN 'bad_date'
              WHEN confirmed IS NULL OR deaths IS NULL THEN 'bad_count' END AS reject_reason
  FROM typed),
rejects AS (
  SELECT fetch_id, code, CAST(NULL AS INTEGER) AS position,
         CASE WHEN status <> 200 THEN 'status' ELSE 'not_json' END AS reason
  FROM docs WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
  UNION ALL
  SELECT fetch_id, code, position, reject_reason FROM checked WHERE reject_reason IS NOT NULL)"""

PARSE_SERIES_PAYLOADS_SQL = "WITH " + _POINTS_SQL + """
SELECT fetch_id, code, position, date_text, confirmed_text, deaths_text FROM parsed"""

CLEAN_OBSERVATIONS_SQL = "WITH " + _POINTS_SQL + """
SELECT fetch_id, position, date, day, confirmed, deaths, reject_reason FROM checked"""

REJECT_ROWS_SQL = "WITH " + _POINTS_SQL + "\nSELECT * FROM rejects"

REJECT_SUMMARY_SQL = "WITH " + _POINTS_SQL + """
SELECT reason, count(*) AS rows, count(DISTINCT fetch_id) AS documents FROM rejects GROUP BY reason"""

_NEW_POINTS_SQL = _FEED_SQL + "," + _POINTS_SQL + """,
feed_places AS (SELECT code, min(name) AS country FROM clean_feed WHERE code IS NOT NULL GROUP BY code),
valid AS (
  SELECT c.fetch_id, c.position, f.country, c.confirmed, c.deaths, c.date, c.day,
         rtrim(lower(f.country), ' ') AS k
  FROM checked c JOIN feed_places f ON f.code = c.code WHERE c.reject_reason IS NULL),
stored AS (SELECT DISTINCT rtrim(lower(country), ' ') AS k, CAST(date AS DATE) AS day FROM cumulative
           WHERE date IS NOT NULL AND country IS NOT NULL),
unseen AS (SELECT v.* FROM valid v ANTI JOIN stored s ON s.k IS NOT DISTINCT FROM v.k AND s.day = v.day),
kept AS (SELECT * FROM unseen QUALIFY row_number() OVER (PARTITION BY k, day ORDER BY fetch_id, position) = 1),
appended AS (
  SELECT (SELECT coalesce(max(id), 0) FROM cumulative)
         + row_number() OVER (ORDER BY country, date, fetch_id, position) AS id,
         country, confirmed, deaths, date FROM kept)"""

NEW_OBSERVATIONS_SQL = "WITH " + _NEW_POINTS_SQL + """
SELECT fetch_id, position, country, confirmed, deaths, date, day FROM kept"""

ASSIGN_IDS_SQL = "WITH " + _NEW_POINTS_SQL + "\nSELECT * FROM appended"

INGEST_SERIES_SQL = ASSIGN_IDS_SQL

IGNORED_REVISIONS_SQL = "WITH " + _NEW_POINTS_SQL + """,
first_stored AS (
  SELECT rtrim(lower(country), ' ') AS k, CAST(date AS DATE) AS day, confirmed AS sc, deaths AS sd
  FROM cumulative WHERE date IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rtrim(lower(country), ' '), CAST(date AS DATE) ORDER BY date, id) = 1)
SELECT v.fetch_id, v.position, v.country, v.day, s.sc AS stored_confirmed, s.sd AS stored_deaths,
       v.confirmed AS payload_confirmed, v.deaths AS payload_deaths
FROM valid v JOIN first_stored s ON s.k = v.k AND s.day = v.day
WHERE s.sc IS DISTINCT FROM v.confirmed OR s.sd IS DISTINCT FROM v.deaths"""

REBUILD_DAILY_SQL = "WITH " + _FEED_SQL + """,
feed_names AS (SELECT DISTINCT rtrim(lower(name), ' ') AS k FROM clean_feed WHERE name IS NOT NULL),
readings AS (
  SELECT id, country, confirmed, deaths, date, rtrim(lower(country), ' ') AS series
  FROM cumulative WHERE date IS NOT NULL AND country IS NOT NULL
    AND rtrim(lower(country), ' ') IN (SELECT k FROM feed_names)),
deltas AS (
  SELECT id AS reading_id, country, date, series,
         confirmed - lag(confirmed) OVER w AS confirmed, deaths - lag(deaths) OVER w AS deaths,
         row_number() OVER w AS rn
  FROM readings WINDOW w AS (PARTITION BY series ORDER BY date, id))
SELECT reading_id, country, confirmed, deaths,
       avg(confirmed) OVER w7 AS confirmed7dave, avg(deaths) OVER w7 AS deaths7dave, date
FROM deltas
WINDOW w7 AS (PARTITION BY series ORDER BY date, reading_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
QUALIFY rn > 1"""

REFRESH_SQL = "WITH " + _NEW_POINTS_SQL + """,
new_places AS (
  SELECT slug FROM clean_feed
  WHERE slug IS NOT NULL AND slug NOT IN (SELECT slug FROM countries WHERE slug IS NOT NULL)
  GROUP BY slug)
SELECT 'places_fetched' AS metric, CAST(NULL AS VARCHAR) AS country, count(*) AS n FROM current_feed
UNION ALL SELECT 'places_added', NULL, count(*) FROM new_places
UNION ALL SELECT 'rows_added_total', NULL, count(*) FROM appended
UNION ALL SELECT 'rows_added', country, count(*) FROM appended GROUP BY country"""

APPLY_REVISIONS_SQL = "WITH " + _NEW_POINTS_SQL + """,
newest AS (
  SELECT v.k, v.day, v.confirmed, v.deaths
  FROM valid v JOIN (SELECT fetch_id, max(fetched_at) AS fetched_at FROM series_payloads GROUP BY fetch_id) p USING (fetch_id)
  WHERE v.k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v.k, v.day ORDER BY p.fetched_at DESC, v.fetch_id DESC, v.position) = 1),
first_stored AS (
  SELECT *, rtrim(lower(country), ' ') AS k, CAST(date AS DATE) AS day FROM cumulative
  WHERE date IS NOT NULL AND country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rtrim(lower(country), ' '), CAST(date AS DATE) ORDER BY date, id) = 1)
SELECT s.id, s.country, s.date, s.confirmed AS old_confirmed, s.deaths AS old_deaths, n.confirmed, n.deaths
FROM newest n JOIN first_stored s ON s.k = n.k AND s.day = n.day
WHERE s.confirmed IS DISTINCT FROM n.confirmed OR s.deaths IS DISTINCT FROM n.deaths"""

REFRESH_NEW_DOCUMENTS_SQL = "WITH " + _NEW_POINTS_SQL + f""",
cut AS (SELECT fetch_id, min(fetched_at) < TIMESTAMP '{FIRST_CUT}' AS early FROM series_payloads GROUP BY fetch_id),
in_two AS (
  SELECT u.fetch_id FROM unseen u JOIN cut USING (fetch_id)
  QUALIFY row_number() OVER (PARTITION BY u.k, u.day ORDER BY NOT early, u.fetch_id, u.position) = 1)
SELECT d.fetch_id, CASE WHEN early THEN 1 ELSE 2 END AS run,
       (SELECT count(*) FROM in_two i WHERE i.fetch_id = d.fetch_id) AS added,
       (SELECT count(*) FROM rejects r WHERE r.fetch_id = d.fetch_id) AS rejected
FROM docs d JOIN cut USING (fetch_id) WHERE d.code IN (SELECT code FROM feed_places)"""


ACTIVE_CASES_SQL = "WITH " + _POINTS_SQL.replace(
    "json_extract_string(e, '$.Deaths') AS deaths_text FROM",
    "json_extract_string(e, '$.Deaths') AS deaths_text, json_extract_string(e, '$.Recovered') AS recovered_text FROM").replace(
    "  SELECT fetch_id, code, position,\n         CASE WHEN regexp_full_match(substr(date_text",
    "  SELECT fetch_id, code, position, recovered_text,\n         CASE WHEN regexp_full_match(substr(date_text") + """,
newest AS (
  SELECT c.*, CASE WHEN regexp_full_match(recovered_text, '-?[0-9]+') THEN TRY_CAST(recovered_text AS BIGINT) END AS recovered
  FROM checked c JOIN (SELECT fetch_id, max(fetched_at) AS fetched_at FROM series_payloads GROUP BY fetch_id) p USING (fetch_id)
  WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY code, day ORDER BY p.fetched_at DESC, fetch_id DESC, position) = 1)
SELECT code, day, confirmed, deaths, recovered, confirmed - recovered AS active FROM newest"""

REPAIR_COUNTRIES_SQL = """
SELECT min(id) AS id, arg_min(name, id) AS name, arg_min(slug, id) FILTER (slug IS NOT NULL) AS slug,
       arg_min(code, id) FILTER (code IS NOT NULL) AS code,
       arg_min(lat, id) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS lat,
       arg_min(lon, id) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS lon
FROM countries GROUP BY rtrim(lower(name), ' '), CASE WHEN name IS NULL THEN id END"""

MATCH_FORMER_NAMES_SQL = "WITH " + _POINTS_SQL + """,
orphans AS (
  SELECT DISTINCT rtrim(lower(country), ' ') AS series, CAST(date AS DATE) AS day, confirmed, deaths
  FROM cumulative WHERE country IS NOT NULL AND date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM countries WHERE rtrim(lower(name), ' ') = rtrim(lower(country), ' '))),
agreed AS (
  SELECT o.series, c.code, count(DISTINCT o.day) AS n
  FROM orphans o JOIN checked c USING (day, confirmed, deaths)
  WHERE c.reject_reason IS NULL AND c.code IS NOT NULL GROUP BY 1, 2),
best AS (SELECT * FROM agreed QUALIFY row_number() OVER (PARTITION BY series ORDER BY n DESC, code) = 1)
SELECT series, count(DISTINCT day) AS days, any_value(code) AS code, coalesce(any_value(n), 0) AS matched_days
FROM orphans LEFT JOIN best USING (series) GROUP BY series"""
