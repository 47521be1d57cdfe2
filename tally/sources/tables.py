"""Stored tables: fixed schemas and projected scans.

Every input is read with an explicit schema (no inference), so a scan only
materialises the columns a query selects and Parquet receives the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of each stored or landed table.
SCHEMAS: dict[str, str] = {
    "countries": "id bigint, name string, slug string, code string, lat double, lon double",
    "country_feed": "fetch_id bigint, fetched_at timestamp_ntz, country string, slug string, iso2 string",
    "cumulative": "id bigint, country string, confirmed bigint, deaths bigint, date timestamp_ntz",
    "daily": ("reading_id bigint, country string, confirmed bigint, deaths bigint, "
              "confirmed7dave double, deaths7dave double, date timestamp_ntz"),
    "series_payloads": "fetch_id bigint, code string, fetched_at timestamp_ntz, status int, body string",
    "population_anchors": ("country string, t1 timestamp_ntz, births1 bigint, deaths1 bigint, "
                           "t2 timestamp_ntz, births2 bigint, deaths2 bigint, stock2 bigint"),
    "watchlist": "position int, code string",
    "ticks": "tick_id bigint, as_of timestamp_ntz",
    "rejects": "fetch_id bigint, code string, position int, reason string",
    "stored_days": "_k string, day date",
    "loaded_documents": "fetch_id bigint, run int, added bigint, rejected bigint",
    "revisions": ("id bigint, country string, date timestamp_ntz, old_confirmed bigint, old_deaths bigint, "
                  "confirmed bigint, deaths bigint"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str | None, name: str | None,
               columns: list[str] | None = None, table: str | None = None) -> DataFrame:
    """Full or projected scan of a stored table: ``<tables_dir>/<name>.parquet``
    or, with ``table``, a catalog table."""
    df = spark.table(table) if table else read_table(spark, tables_dir, name)
    return df.select(*columns) if columns else df


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              columns: list[str] | None = None) -> DataFrame:
    """Scan of a table held in a relational database over JDBC."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*columns) if columns else df


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Declares the database and its three tables as Parquet catalog tables.

    Text columns default to '0' as in the original schema; ids are assigned by
    the load (see :func:`tally.operators.ingest.assign_ids`)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.countries (
        id BIGINT, name STRING DEFAULT '0', slug STRING DEFAULT '0', code STRING,
        lat DOUBLE, lon DOUBLE) USING parquet""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.cumulative (
        id BIGINT, country STRING DEFAULT '0', confirmed BIGINT, deaths BIGINT,
        date TIMESTAMP_NTZ) USING parquet""")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {database}.daily (
        reading_id BIGINT, country STRING DEFAULT '0', confirmed BIGINT, deaths BIGINT,
        confirmed7dave DOUBLE, deaths7dave DOUBLE, date TIMESTAMP_NTZ) USING parquet""")


def append_rows(df: DataFrame, table: str, jdbc: dict | None = None) -> None:
    """Appends rows to a catalog table, or over JDBC when ``jdbc`` holds
    ``url`` and connection ``properties``."""
    if jdbc:
        df.write.jdbc(jdbc["url"], table, mode="append", properties=jdbc.get("properties", {}))
    else:
        df.write.insertInto(table, overwrite=False)


def replace_table(df: DataFrame, table: str, jdbc: dict | None = None) -> None:
    """Replaces a catalog table's rows (or a JDBC table's, truncating it so its
    definition stays)."""
    if jdbc:
        df.write.option("truncate", "true").jdbc(jdbc["url"], table, mode="overwrite",
                                                  properties=jdbc.get("properties", {}))
    else:
        df.write.insertInto(table, overwrite=True)
