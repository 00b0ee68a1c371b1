"""Topics landed as Parquet in the record schema.

A topic folder (or file) holds rows ``key, value, topic, partition, offset,
timestamp``. Landing is at-least-once, so a record, identified by
``(topic, partition, offset)``, can appear more than once as an exact copy;
``distinct_records`` keeps one. Files are always read with the record schema,
never by inference, so a folder written by another tool cannot change a
column's type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.schemas import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic folder or file, as landed (copies included)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def read_topic_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Batch read of the landed topic ``<tables_dir>/<table>.parquet``."""
    return read_records(spark, f"{tables_dir.rstrip('/')}/{table}.parquet")


def _groupable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return _groupable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(_groupable(f.dataType) for f in data_type.fields)
    return True


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Landed copies of a record are entire equal rows, and so are any columns
    derived from them, so a whole-row ``distinct`` keeps exactly one row per
    record. It plans as a hash aggregate with a map-side combine (copies that
    share an input split never reach the shuffle), where ``dropDuplicates``
    on the id would sort on a ``first()`` aggregate. Rows with columns that
    cannot be grouped (maps, variants) fall back to ``dropDuplicates``. The
    exchange hashes unique record contents, so no key can skew it. Select
    the columns a job needs before calling this: only they travel through it.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(RECORD_ID)


def scan_records(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Every record of the given topics from the earliest offset, once each,
    with all columns unchanged (malformed values included)."""
    frames = [read_records(spark, p) for p in paths]
    if not frames:
        raise ValueError("scan_records needs at least one topic path")
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return distinct_records(union)


def seek_partition(df: DataFrame, partition: int, offset: int) -> DataFrame:
    """Records of one partition at or after an inclusive start offset.

    The predicate is applied before de-duplication so it reaches the Parquet
    scan; nothing stores read progress, so a second run gives the same rows.
    """
    kept = df.where((F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(offset)))
    return distinct_records(kept)


def take_from_offset(df: DataFrame, partition: int, offset: int, n: int) -> DataFrame:
    """The ``n`` records of ``partition`` with the smallest offsets at or after
    ``offset``, numbered by ``pos`` from 1. Offsets have gaps, so this is not the
    range ``offset .. offset + n - 1``.

    ``orderBy().limit(n)`` plans as a top-n per input split followed by a merge
    of at most ``n`` rows per split, so only ``n`` rows are ever numbered in one
    place.
    """
    first = seek_partition(df, partition, offset).orderBy("offset").limit(n)
    numbered = first.withColumn("pos", F.row_number().over(Window.orderBy("offset")).cast("int"))
    return numbered.select("pos", *RECORD_COLUMNS)
