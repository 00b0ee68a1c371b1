"""Job tables: Parquet folders written through Spark's commit protocol.

A folder becomes visible only when the whole write commits, so readers never
see part of a result, and reading a written table back cuts the lineage of
what follows (a lost executor recomputes from the table, not from the log).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    compression: str = "snappy",
) -> str:
    """Write a table to a new folder (by default failing if it exists); returns the folder."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``."""
    return spark.read.parquet(path)
