"""Parallel reads of a relational table.

The table is read in ``num_partitions`` slices of a numeric column between
``lower_bound`` and ``upper_bound`` (rows outside the bounds land in the first
and last slices, so nothing is dropped); each slice is one task with its own
connection. Connection URL and credentials always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str, table: str, column: str, lower_bound: int, upper_bound: int, num_partitions: int, fetch_size: int = 10_000
) -> dict[str, str]:
    """Reader options of a bounded, partitioned JDBC read."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if upper_bound < lower_bound:
        raise ValueError("upper_bound must not be below lower_bound")
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(int(lower_bound)),
        "upperBound": str(int(upper_bound)),
        "numPartitions": str(int(num_partitions)),
        "fetchsize": str(int(fetch_size)),
    }


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The table as a DataFrame read by ``num_partitions`` parallel tasks."""
    options = jdbc_options(url, table, column, lower_bound, upper_bound, num_partitions)
    options.update(properties or {})
    return spark.read.format("jdbc").options(**options).load()
