"""Batch jobs over landed topics.

Each ``*_job(spark, tables_dir, ...)`` reads its topics from
``<tables_dir>/<table>.parquet``, writes its result table (and any side output
of rejected records) below a fresh folder of the shared work root, and returns
the result read back from that table.
"""
