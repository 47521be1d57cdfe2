"""tally: Spark-native analytics over keyed cumulative-counter time series.

A place (country or smaller area) reports running totals of confirmed cases and
deaths. This package loads those totals incrementally from landed JSON feeds,
derives daily increments and trailing means, builds latest-versus-previous
snapshots, world totals, linear estimates for any moment, population shares and
change alerts -- all as lazy DataFrame transformations that Spark plans and
distributes.

Layout:

* ``tally.functions``  -- column expressions (place keys, parsing, formatting).
* ``tally.sources``    -- table schemas, readers and a layered writable store.
* ``tally.operators``  -- DataFrame -> DataFrame operators.
* ``tally.plans``      -- jobs of ``(spark, tables_dir)`` that read the stored
  tables and run the operators end to end.
* ``tally.streaming``  -- Structured Streaming versions of the load and alerts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
