"""Transactions that were sent more than once, and what they did to the balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.bank_balance import decode_transactions, read_transactions
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sources.records import distinct_records


def repeated_transactions(counted: DataFrame) -> DataFrame:
    """Counted transactions whose text an earlier one of the same account has,
    in ``(partition, offset)`` order. Each text's first position is found with
    map-side combining, so a transaction sent very often gathers nowhere."""
    position = F.struct("partition", "offset")
    sent = counted.groupBy("key", "value").agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1")
    return counted.join(sent.drop("n"), ["key", "value"]).where(position > F.col("first")).drop("first")


def double_bookings(counted: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per account ``count`` and ``amount`` as booked, its ``repeats``, and
    ``corrected_amount``, the amount without them."""
    booked = counted.groupBy("key").agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
    again = repeats.groupBy("key").agg(F.count("*").alias("repeats"), F.sum("amount").alias("extra"))
    return booked.join(again, "key", "left").select(
        "key",
        "count",
        "amount",
        F.coalesce("repeats", F.lit(0)).alias("repeats"),
        (F.col("amount") - F.coalesce("extra", F.lit(0))).alias("corrected_amount"),
    )


def double_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the list of repeats; return each account's balance with and without them."""
    run = new_run_dir(spark, "double_bookings")
    decoded = decode_transactions(read_transactions(spark, tables_dir)).where("valid")
    counted = distinct_records(decoded.select("key", "topic", "partition", "offset", "value", "amount"))
    counted = read_table(spark, write_table(counted, f"{run}/counted"))
    repeats = read_table(spark, write_table(repeated_transactions(counted), f"{run}/repeats"))
    return double_bookings(counted, repeats)
