"""orelytics: mining-operations analytics on Spark DataFrames.

The package reads the production, downtime, telemetry and ore-quality star
schema of an underground mine, and offers reports, data-quality audits and
batch load jobs built from Spark's own DataFrame and SQL APIs.

Layout:

* ``sources``   -- table readers, calendar spines and table writers.
* ``functions`` -- Column helpers: rounding, ratios, bands, dates, text.
* ``operators`` -- generic DataFrame operators (joins, grouping, windows,
  sets, pivots, hierarchies, table changes, profiling).
* ``plans``     -- the mining reports, views, table functions, audits and
  load jobs, each a function of ``(spark, base_dir, **parameters)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
