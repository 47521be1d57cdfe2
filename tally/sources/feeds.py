"""Fetching the live series feed.

One full-history document per place code is requested from a web service.
The requests run on the executors: the codes are spread over partitions and
each task fetches its codes with plain HTTP, keeping the body, the status and
any error, so a failed request becomes a row instead of aborting the run. The
result has the landed-document layout (see ``series_payloads``), ready to be
written to the landing area the load reads.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.ingest import ENTITY_SCHEMA
from tally.operators.sequence import with_row_position

FETCH_SCHEMA = "country string, code string, fetched_at timestamp_ntz, status int, body string, error string"

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fetch_one(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace"), None
    except Exception as e:  # network and decoding failures become rows
        return None, None, f"{type(e).__name__}: {e}"


def fetch_batches(url_template: str, timeout: float):
    """The per-partition fetch function: one request per row's code."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for country, code in zip(pdf["country"], pdf["code"]):
                url = url_template.format(code=urllib.parse.quote(str(code), safe=""))
                status, body, error = _fetch_one(url, timeout)
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame([(country, code, now, status, body, error)],
                                   columns=["country", "code", "fetched_at", "status", "body", "error"])
    return fetch


def fetch_series_feed(entities: DataFrame, url_template: str, partitions: int | None = None,
                      timeout: float = 30.0) -> DataFrame:
    """Fetches ``url_template.format(code=...)`` for every distinct code of
    ``entities`` (cleaned feed rows with ``name`` and ``code``), in parallel over
    ``partitions`` tasks. A code with several names goes by the smallest."""
    todo = (entities.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("name").alias("country"))
            .select("country", "code"))
    n = partitions or todo.sparkSession.sparkContext.defaultParallelism
    return todo.repartition(n, "code").mapInPandas(fetch_batches(url_template, timeout), FETCH_SCHEMA)


def fetch_entity_feed(spark: SparkSession, url: str, fetch_id: int = 1, timeout: float = 30.0) -> DataFrame:
    """The service's list of places in the layout of ``country_feed``, one row per listed element.

    Raises an error if the answer is not a list: without it there is nothing to load."""
    one = spark.createDataFrame([("list", "list")], "country string, code string")
    answer = one.mapInPandas(fetch_batches(url, timeout), FETCH_SCHEMA).checkpoint()  # requested once
    listed = answer.withColumn("places", F.from_json("body", T.ArrayType(ENTITY_SCHEMA)))
    failed = listed.where("places is null").select("status", "error").first()
    if failed:
        raise RuntimeError(f"{url} gave no list of places (status {failed.status}, {failed.error})")
    return listed.select("fetched_at", F.explode("places").alias("p")).select(
        F.lit(fetch_id).cast("bigint").alias("fetch_id"), "fetched_at", F.col("p.Country").alias("country"),
        F.col("p.Slug").alias("slug"), F.col("p.ISO2").alias("iso2"))


def as_landed(fetched: DataFrame, first_fetch_id: int = 1) -> DataFrame:
    """Fetched documents in the landed layout, numbered in order of their codes.
    They are stored before they are numbered, so each is requested once. Only codes
    are sorted for it; bodies stay in the tasks that read them back."""
    stored = fetched.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    numbers = with_row_position(stored.select("code", "_row"), "code", "_row", name="_n").select("_row", "_n")
    return stored.join(F.broadcast(numbers), "_row").select(  # two numbers for each place requested
        (F.col("_n") + F.lit(first_fetch_id - 1)).alias("fetch_id"), "code", "fetched_at",
        F.coalesce("status", F.lit(0)).cast("int").alias("status"), "body")
