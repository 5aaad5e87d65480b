"""rigsense: machine-telemetry analytics on Apache Spark.

The package turns raw sensor feeds from a fleet of heavy machines (nested JSON
log records about once a minute, CSV vibration readings every ten seconds)
into an hourly feature table with carried-forward gaps and z-score anomaly
flags, merges that table into a keyed warehouse table, and offers data-quality,
reporting and streaming jobs around the same data.

Layout:

* ``rigsense.functions`` - column expressions (time parsing, decimal text,
  z-scores) that stay inside Spark's generated code.
* ``rigsense.sources`` - declared schemas, table scans, raw-lake readers and
  writers, and versioned tables that publish a version only when complete.
* ``rigsense.operators`` - ``DataFrame -> DataFrame`` building blocks:
  rollups, feed alignment, forward fill, baselines and scores, upsert,
  sessions and gaps, data-quality checks.
* ``rigsense.plans`` - composed jobs that take ``(spark, root)`` where
  ``root`` holds the tables, and return a DataFrame.
* ``rigsense.streaming`` - Structured Streaming versions of the rollups and
  the quarantine.
"""

__version__ = "0.1.0"
