"""Document tables: one JSON document per id, upserted batch by batch.

A Parquet folder cannot be rewritten in place while readers use it, so each
upsert batch (see ``sinks.batches``) holds, per document id, its last document
of the batch and that record's position ``(timestamp, partition, offset)``. A
reader keeps, per id, the document with the latest position, so a late or
replayed record never replaces a document from a later record.

``compact`` writes the resolved table as a snapshot. Readers then take the
latest snapshot and the batches after it; older folders are no longer read. A
table has one writer, whose batch ids rise.

``delete_documents`` removes ids for good, also from later deliveries; once the
table is compacted, no folder that readers use holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.sinks.batches import commits, read_batches, write_batch

ORDER = ["timestamp", "partition", "offset"]
_VERSIONS = 1 << 20
DOCUMENT_SCHEMA = "id string, doc string, timestamp timestamp, partition int, offset bigint"


def latest_per_id(df: DataFrame, value: str = "value") -> DataFrame:
    """Per id, the document of its last record in ``ORDER``, with the position.
    ``max_by`` combines map-side, so a hot id is reduced in every task."""
    latest = F.max_by(F.struct(F.col(value).alias("doc"), *ORDER), F.struct(*ORDER))
    return df.groupBy("id").agg(latest.alias("_d")).select("id", "_d.doc", *[f"_d.{c}" for c in ORDER])


def upsert_batch(records: DataFrame, table_dir: str, batch_id: int) -> None:
    """Upsert records (columns ``id``, ``value`` and ``ORDER``) as batch
    ``batch_id``; upserting the same batch again changes nothing."""
    write_batch(latest_per_id(records), f"{table_dir}/batches", batch_id)


def delete_documents(ids: DataFrame, table_dir: str, batch_id: int) -> None:
    """Delete the documents named in column ``id``, now and whenever they are
    delivered again, as deletion batch ``batch_id``."""
    write_batch(ids.select("id").distinct(), f"{table_dir}/deleted", batch_id)


def last_snapshot(spark: SparkSession, table_dir: str) -> tuple[int | None, int | None]:
    """Number of the latest snapshot and the last batch it covers; None before the first.

    The number holds the covered batch above ``_VERSIONS``, so it rises with
    every batch and with every new version of one."""
    number = commits(spark, f"{table_dir}/snapshots").agg(F.max("batch")).first()[0]
    return (None, None) if number is None else (number, number // _VERSIONS)


def read_documents(spark: SparkSession, table_dir: str, with_position: bool = False) -> DataFrame:
    """The current document per id: the latest snapshot and the batches after it,
    without deleted ids."""
    number, covered = last_snapshot(spark, table_dir)
    parts = read_batches(spark, f"{table_dir}/batches", DOCUMENT_SCHEMA, after=covered)
    if number is not None:
        parts = parts.unionByName(read_batches(spark, f"{table_dir}/snapshots", DOCUMENT_SCHEMA, after=number - 1))
    deleted = read_batches(spark, f"{table_dir}/deleted", "id string").select("id")
    resolved = latest_per_id(parts, value="doc").join(deleted, "id", "left_anti")
    return resolved if with_position else resolved.select("id", "doc")


def compact(spark: SparkSession, table_dir: str) -> int | None:
    """Write a snapshot of everything committed so far; returns the last batch
    it covers. Readers use it once it is complete."""
    last = commits(spark, f"{table_dir}/batches").agg(F.max("batch")).first()[0]
    if last is not None:
        number, covered = last_snapshot(spark, table_dir)
        following = number + 1 if covered == last else last * _VERSIONS
        write_batch(read_documents(spark, table_dir, with_position=True), f"{table_dir}/snapshots", following)
    return last
