"""Topic folders: append-only Parquet logs in the record schema.

A topic folder is laid out as ``partition=<n>/`` sub-folders, so a reader of
one partition (a seek) prunes the others at planning time. Writes go through
Spark's commit protocol: a failed write fails the job, and nothing that was not
committed becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from streamtables.sources.records import distinct_records

# Offsets a target partition gives to records of one source partition: the
# source partition sits above bit 40, the source offset below it, so the target
# order of a key's records is their (partition, offset) order at the source.
_SOURCE_PARTITION_SHIFT = 1 << 40


def publish_records(
    df: DataFrame, path: str, topic: str, compression: str = "snappy", extra: list[str] | None = None
) -> None:
    """Append records to the topic folder ``path`` under the topic name
    ``topic``, keeping key, value, partition, offset and timestamp."""
    out = df.withColumn("topic", F.lit(topic)).select(*RECORD_COLUMNS, *(extra or []))
    (
        out.write.mode("append")
        .option("compression", compression)
        .partitionBy("partition")
        .parquet(path)
    )


def read_topic(spark: SparkSession, path: str, extra_schema: str | None = None) -> DataFrame:
    """Read a topic folder back with the record schema (plus ``extra_schema``
    lineage columns when the writer added them)."""
    fields = list(RECORD_SCHEMA.fields)
    if extra_schema:
        fields += list(_parse_ddl(extra_schema).fields)
    schema = T.StructType(fields)
    columns = [f.name for f in schema.fields]
    return spark.read.schema(schema).parquet(path).select(*columns)


def _parse_ddl(ddl: str) -> T.StructType:
    from pyspark.sql.types import _parse_datatype_string

    parsed = _parse_datatype_string(ddl)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"not a list of columns: {ddl!r}")
    return parsed


def key_partition(key: str, partitions: int):
    """Target partition chosen from the key alone (64-bit xxHash of the key)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")


def publish_by_key(df: DataFrame, path: str, topic: str, partitions: int, compression: str = "snappy") -> None:
    """Append keyed records so that every record of one key lands in one target
    partition, in the key's source ``(partition, offset)`` order.

    The target partition is a hash of the key; the target offset places source
    partition above bit 40 and source offset below, which is unique within the
    target partition and rises with the source order. The source position is
    kept in ``source_partition`` and ``source_offset``. No task gathers a key:
    each input split writes its share of every target partition.
    """
    out = df.where(F.col("key").isNotNull()).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        key_partition("key", partitions).alias("partition"),
        (F.col("partition").cast("long") * F.lit(_SOURCE_PARTITION_SHIFT) + F.col("offset")).alias("offset"),
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    (
        out.write.mode("append")
        .option("compression", compression)
        .partitionBy("partition")
        .parquet(path)
    )


def delivery_report(records: DataFrame) -> DataFrame:
    """Where a publish landed: per topic and partition, the record count and
    the offset and time ranges. Partitions that received nothing have no row."""
    return (
        distinct_records(records.select("topic", "partition", "offset", "timestamp"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
    )
