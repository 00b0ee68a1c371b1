"""Replay a topic as a stream from a chosen offset of each partition."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import RECORD_SCHEMA
from streamtables.session import new_run_dir, ship_package
from streamtables.sinks.batches import read_batches
from streamtables.sources.records import distinct_records, read_topic_table
from streamtables.sources.topic_stream import MAX_RECORDS, TopicStreamSource
from streamtables.streaming.runner import Run, batch_sink, start_streams

REPLAY_FROM = {0: 15}
REPLAY_BATCHES = 10


def stream_from(spark: SparkSession, folder: str, starts: Mapping[int, int], max_records: int = MAX_RECORDS) -> DataFrame:
    """The topic in ``folder`` as a stream: see ``sources.topic_stream``."""
    ship_package(spark)
    spark.dataSource.register(TopicStreamSource)
    reader = spark.readStream.format("topic").option("startingOffsets", json.dumps(dict(starts)))
    return reader.option("maxRecordsPerBatch", str(max_records)).load(folder)


def replay_topic(
    spark: SparkSession, folder: str, starts: Mapping[int, int], max_records: int, work: str, one_batch: bool = False
) -> DataFrame:
    """Deliver what the topic holds beyond the position stored in ``work``, then stop.

    Returns all records delivered so far, each with its ``batch``. ``one_batch``
    stops after the next batch. The first run's ``starts`` hold for all later ones.
    """
    records = stream_from(spark, folder, starts, max_records)
    writer = records.writeStream.foreachBatch(batch_sink(f"{work}/delivered", distinct_records))
    trigger = {"availableNow": True} if one_batch else {"processingTime": "0 seconds"}
    query = start_streams(spark, {f"{work}/checkpoint": writer}, Run(trigger=trigger))[0]
    try:
        if one_batch:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()
    return read_batches(spark, f"{work}/delivered", RECORD_SCHEMA)


def replay_topic_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction log from offset 15 of partition 0 and the start of all others,
    no more than a tenth of its records at a time; the stream is stopped once on the way."""
    kept = F.lit(True)
    for partition, offset in REPLAY_FROM.items():
        kept &= (F.col("partition") != partition) | (F.col("offset") >= offset)
    ids = read_topic_table(spark, tables_dir, "txn_log").where(kept).select("topic", "partition", "offset")
    most = max(1, -(-ids.distinct().count() // REPLAY_BATCHES))
    folder, work = f"{tables_dir.rstrip('/')}/txn_log.parquet", new_run_dir(spark, "replay_topic_stream")
    replay_topic(spark, folder, REPLAY_FROM, most, work, one_batch=True)
    return replay_topic(spark, folder, REPLAY_FROM, most, work)
