"""Balances, counted transactions and rejects that always agree.

The ledger reads the transaction log as a stream and publishes its tables. A
micro-batch appears in all of them at once, even if the job dies between two
writes, so whoever adds up the counted transactions gets the balances. One of them
records the progress of every batch, so no restart can lose or repeat a figure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.plans.bank_balance import decode_transactions, transaction_rejects
from streamtables.schemas import RECORD_ID
from streamtables.sinks.batches import read_together, write_together
from streamtables.streaming.runner import Run, last_per_key, run_streams, stream_topic
from streamtables.streaming.seen import first_deliveries

TABLES = {
    "balances": "key string, count bigint, amount bigint, latest_ms bigint",
    "counted": "key string, partition int, offset bigint, amount bigint, time_ms bigint",
    "rejected": "key string, partition int, offset bigint, value string, reason string",
    "progress": "topic string, partition int, records bigint, counted bigint, rejected bigint, skipped bigint, last_offset bigint",
}


def ledger_tables(spark: SparkSession, work: str) -> dict[str, DataFrame]:
    """The ledger's tables by name, all as of the same batch: ``balances`` (the
    latest of each account), ``counted``, ``rejected`` and ``progress``."""
    tables = read_together(spark, f"{work}/ledger", TABLES)
    return tables | {"balances": last_per_key(tables["balances"], ["key"], ["batch"], ["count", "amount", "latest_ms"])}


def batch_progress(decoded: DataFrame) -> DataFrame:
    """What a batch of decoded transactions read from each partition: its records, and
    how many of them were counted, rejected, or skipped for want of a key."""
    skipped = F.col("key").isNull()
    return decoded.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.count_if("valid").alias("counted"),
        F.count_if(~skipped & F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(skipped).alias("skipped"),
        F.max("offset").alias("last_offset"),
    )


def ledger_progress(spark: SparkSession, work: str, log: DataFrame) -> DataFrame:
    """The ledger's progress by batch and partition, with ``behind``: how many records
    that ``log`` now holds of the partition were unread after the batch.

    One narrow scan of the log serves all batches, so a running ledger never
    counts what is still ahead of it."""
    stored = ledger_tables(spark, work)["progress"]
    read = F.sum("records").over(Window.partitionBy("topic", "partition").orderBy("batch"))
    held = log.select(*RECORD_ID).distinct().groupBy("topic", "partition").agg(F.count("*").alias("held"))
    behind = (F.col("held") - F.col("read")).alias("behind")
    return stored.withColumn("read", read).join(held, ["topic", "partition"]).select(*stored.columns, behind)


def run_ledger(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    after_write: Callable[[str, int], None] | None = None,
    run: Run | None = None,
) -> None:
    """Run (or resume) the ledger over the topic ``source``; its tables are below ``<work>/ledger``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_transactions(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counted = decoded.where("valid").select("key", "partition", "offset", "amount", "time_ms")
            sums = counted.groupBy("key").agg(
                F.count("*").alias("count"), F.sum("amount").alias("amount"), F.max("time_ms").alias("latest_ms")
            )
            before = ledger_tables(batch.sparkSession, work)["balances"].select("key", F.struct("count", "amount", "latest_ms").alias("before"))
            balances = sums.join(before, "key", "left").select(
                "key",
                (F.col("count") + F.coalesce("before.count", F.lit(0))).alias("count"),
                (F.col("amount") + F.coalesce("before.amount", F.lit(0))).alias("amount"),
                F.greatest("latest_ms", "before.latest_ms", F.lit(0).cast("bigint")).alias("latest_ms"),
            )
            outputs = {
                "balances": balances,
                "counted": counted,
                "rejected": transaction_rejects(decoded),
                "progress": batch_progress(decoded),
            }
            write_together(outputs, f"{work}/ledger", batch_id, after_write)
        finally:
            decoded.unpersist()

    records = first_deliveries(stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger))
    run_streams(spark, {f"{work}/checkpoints/ledger": records.writeStream.foreachBatch(publish)}, run)
