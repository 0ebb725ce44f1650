"""Batch and streaming analytics for half-hourly household electricity readings.

The package turns raw meter readings (one row per household and day with 48
half-hour slots), a household register, a bank-holiday list and hourly weather
into enriched feature tables, dashboard extracts and analytical reports.  Every
job is a composition of Spark DataFrame operations, so the same code refreshes a
single day on a laptop or backfills years of history on a cluster.

Layout:

* ``sources``   -- reading and writing tables (Parquet, CSV, JDBC).
* ``functions`` -- column expressions over the 48 slots and the calendar.
* ``operators`` -- reusable DataFrame -> DataFrame steps.
* ``plans``     -- the named jobs and reports, each ``f(spark, root, ...)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
