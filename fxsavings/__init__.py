"""fxsavings: order savings from provider quotes in other currencies, on Spark.

The package reads keyed topic archives (orders, provider quotes, rate
changes) and a SQL rate table, converts each quote to euro at the rate in
force at its time, matches quotes to orders of the same record key within a
time window, and publishes the rounded saving per pair.  Every job is a
DataFrame plan; the streaming variants use Structured Streaming.

Sub-packages:

* ``sources``   – readers and writers: topic archives, the rate table,
  keyed text lines, result and audit sinks.
* ``functions`` – column expressions: key and JSON codecs, rate parsing,
  money arithmetic.
* ``operators`` – reusable DataFrame operators: latest-per-key folds, rate
  validity intervals, the as-of rate lookup and the bucketed band join.
* ``plans``     – the batch jobs, one function per job, each taking
  ``(spark, tables_dir)``.
* ``streaming`` – the continuous jobs.
"""

__all__ = ["config"]
