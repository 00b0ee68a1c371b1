"""Records read from Kafka topics, in the record schema of the file topics.

Spark's Kafka source yields binary key and value columns plus topic,
partition, offset and timestamp; decoding the key and value as UTF-8 gives
exactly the record schema every job here reads, so all jobs run unchanged on
a live cluster. The connector (``spark-sql-kafka``) must be on the classpath;
endpoints and credentials always come from the caller.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import RECORD_COLUMNS


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str | Mapping[str, Mapping[str, int]] = "earliest",
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options: subscribe to ``topics`` from ``starting_offsets``
    ("earliest", "latest", or per topic and partition, as for a seek)."""
    offsets = starting_offsets if isinstance(starting_offsets, str) else json.dumps(
        {topic: {str(p): int(o) for p, o in parts.items()} for topic, parts in starting_offsets.items()}
    )
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": offsets,
        "failOnDataLoss": "true",
    }
    options.update(extra or {})
    return options


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka rows as records: key and value as UTF-8 text (invalid bytes are
    replaced, never fatal), the other columns unchanged."""
    def text(column: str):
        return F.make_valid_utf8(F.col(column).cast("string"))

    return raw.select(
        text("key").alias("key"),
        text("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    ).select(*RECORD_COLUMNS)


def read_kafka(spark: SparkSession, options: Mapping[str, str], stream: bool = False) -> DataFrame:
    """Batch or streaming records of the subscribed topics."""
    reader = spark.readStream if stream else spark.read
    return decode_kafka(reader.format("kafka").options(**dict(options)).load())
