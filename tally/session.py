"""Recommended session settings for the jobs.

Adaptive execution re-plans joins with measured sizes, splits skewed join
partitions and coalesces small shuffle partitions; the jobs rely on it for
their shuffle joins. Settings are applied only where the session has none,
so a cluster's own configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
}
# Spark decodes this many rows of a Parquet file at once. With its default of 4096, landed documents
# of 100 kB and more take half a gigabyte or more in every task that reads them.
LONG_ROWS = {"spark.sql.parquet.columnarReaderBatchSize": "64"}


def configure(spark: SparkSession, settings: dict[str, str] = RECOMMENDED) -> dict[str, str]:
    """Applies ``settings`` where unset; returns what was set."""
    applied = {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
