"""Keyed record-log analytics on Spark.

Jobs read landed topics (tables in the record schema ``key, value, topic,
partition, offset, timestamp``) as batch or streaming DataFrames and compute
word counts, retracting colour counts, exactly-once running balances, tweet
filters and idempotent document indexes with built-in Spark operators.

Subpackages:

* ``functions``  column functions (tokens, JSON fields, wire bytes, envelopes, XML)
* ``sources``    readers of topic folders, landing folders and JDBC tables
* ``sinks``      topic and document-table writers
* ``operators``  reusable DataFrame operators (keyed aggregates, running scans, folds)
* ``plans``      batch jobs, each ``job(spark, tables_dir)`` returning its result table
* ``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
