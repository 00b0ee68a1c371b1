"""Deterministic record producers.

Every column is computed from a row's number, so a run is reproducible, is
generated in parallel by every task, and can be published with
``sinks.topics.publish_records``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.time import format_epoch_millis
from streamtables.schemas import RECORD_COLUMNS


def account_transactions(
    rows: DataFrame,
    accounts: Sequence[str],
    start: datetime,
    topic: str = "bank.transactions",
    partitions: int = 3,
) -> DataFrame:
    """One transaction per row of ``rows`` (``number`` from 0, ``amount``): the
    accounts in rotation, one second apart from ``start``, each account in one
    partition, with value ``{"name": account, "amount": .., "time": ISO}``."""
    if not accounts:
        raise ValueError("at least one account is needed")
    names = F.array(*[F.lit(a) for a in accounts])
    name = F.element_at(names, (F.col("number") % F.lit(len(accounts)) + 1).cast("int"))
    millis = F.lit(int(start.timestamp() * 1000)) + F.col("number") * F.lit(1000)
    value = F.to_json(F.struct(name.alias("name"), "amount", format_epoch_millis(millis).alias("time")))
    return rows.select(
        name.alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(name), F.lit(partitions)).cast("int").alias("partition"),
        F.col("number").alias("offset"),
        F.timestamp_millis(millis).alias("timestamp"),
    ).select(*RECORD_COLUMNS)


def generate_transactions(
    spark: SparkSession,
    accounts: Sequence[str],
    count: int,
    seed: int = 0,
    start: datetime = datetime(2026, 3, 1, tzinfo=timezone.utc),
    topic: str = "bank.transactions",
    partitions: int = 3,
) -> DataFrame:
    """``count`` transactions with amounts from 0 to 99, a hash of seed and number."""
    amount = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(100))
    rows = spark.range(count).select(F.col("id").alias("number"), amount.alias("amount"))
    return account_transactions(rows, accounts, start, topic, partitions)


def keyed_messages(
    rows: DataFrame, key_prefix: str, value_prefix: str, topic: str = "messages", partitions: int = 3
) -> DataFrame:
    """One record per row of ``rows`` (``number``): key and value are the prefixes
    with the number, and the partition depends on the key alone."""
    number = F.col("number").cast("string")
    key = F.concat(F.lit(key_prefix), number)
    return rows.select(
        key.alias("key"),
        F.concat(F.lit(value_prefix), number).alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.col("number").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
