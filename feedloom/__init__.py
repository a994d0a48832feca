"""feedloom: Spark jobs that turn semi-structured operational feeds into tables.

Two families of jobs live here:

* performance-measurement (PM) XML files from radio network controllers become
  wide, per-day Parquet tables of counters keyed by reporting period and cell;
* storm-alert JSON lines become one row per warning polygon, exported as
  delimited text.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
SQL functions, so Catalyst plans, prunes and code-generates the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
