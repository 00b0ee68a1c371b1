"""Records written to Kafka topics with Spark's Kafka sink.

The producer settings mirror a safe producer: all replicas acknowledge, the
producer is idempotent and batches are compressed. Spark's Kafka sink is
at-least-once across task retries; readers that keep the last value per key
(balances, documents) converge regardless. For exactly-once output use the
file sinks of ``streamtables.sinks``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_writer_options(
    bootstrap_servers: str,
    topic: str | None = None,
    compression: str = "snappy",
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Writer options; without ``topic`` each row's ``topic`` column decides."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.compression.type": compression,
        "kafka.linger.ms": "20",
        "kafka.batch.size": str(32 * 1024),
    }
    if topic:
        options["topic"] = topic
    options.update(extra or {})
    return options


def kafka_rows(records: DataFrame) -> DataFrame:
    """Records as the Kafka sink takes them: key, value (and topic) as text;
    the broker assigns partition by key hash and allocates offsets."""
    columns = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if "topic" in records.columns:
        columns.append(F.col("topic"))
    return records.select(*columns)


def publish_to_kafka(records: DataFrame, options: Mapping[str, str]) -> None:
    """Append a batch of records to Kafka."""
    kafka_rows(records).write.format("kafka").options(**dict(options)).save()
