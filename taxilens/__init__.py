"""taxilens: taxi-trip reporting, data-quality and analytics jobs on Apache Spark.

Subpackages:

* ``functions`` – column expressions: calendar columns, periods, exact sums.
* ``sources`` – reading trips, raw CSV lines and the zone lookup; publishing
  month-partitioned tables and the relational lookup.
* ``operators`` – reusable DataFrame operators: checked lookup joins, top-k,
  pivots, record identity, sketches, graph iterations.
* ``plans`` – the named reports, checks and jobs, as DataFrame functions.
* ``streaming`` – Structured Streaming versions of ingest and rollups.
* ``jobs`` – every named job as a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
