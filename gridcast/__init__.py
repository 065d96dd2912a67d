"""gridcast: daily energy-demand analytics and next-day forecasting on Apache Spark.

The package turns raw smart-meter readings, their late corrections and a daily
weather archive into typed tables, reports, time-series features and forecasts.
Every step is a DataFrame plan (or a ``pyspark.ml``-style fitted model) so that it
runs unchanged on a laptop session or a large cluster.

Layout:

* ``sources``   - table readers, CSV files, JDBC, the versioned table store.
* ``functions`` - column expressions: date parsing, calendar parts, holidays, rounding.
* ``operators`` - reusable DataFrame operators: cleaning, integrity checks, series
  windows, splits, permutations and the regression models.
* ``plans``     - the jobs: preparation, loading, reports, features, forecasting,
  update merging and the full rebuild.
* ``streaming`` - Structured Streaming versions of the update feed jobs.
"""

__version__ = "0.1.0"
