"""The feed connector run as a stream: matching statuses as envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.connector import STATUS_TOPIC, connector_records, unwrap_statuses
from streamtables.plans.tweets import active_terms, read_terms, status_fields
from streamtables.schemas import RECORD_COLUMNS, RECORD_ID, RECORD_SCHEMA
from streamtables.session import new_run_dir
from streamtables.sinks.batches import read_batches, write_batch
from streamtables.sinks.tables import read_table, write_table
from streamtables.streaming.runner import Run, run_streams, stream_topic


def _not_yet_written(records: DataFrame, topic_dir: str) -> DataFrame:
    """Leaves out records that earlier batches wrote. The log may repeat a record
    at any time; only written records near the batch's offsets are read."""
    span = records.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if span["low"] is None:
        return records
    written = read_batches(records.sparkSession, topic_dir, RECORD_SCHEMA)
    written = written.where(F.col("offset").between(span["low"], span["high"]))
    return records.join(written.select(*RECORD_ID), RECORD_ID, "left_anti").select(*RECORD_COLUMNS)


def connector_ingest_stream(
    spark: SparkSession,
    source: str,
    terms: DataFrame,
    work: str,
    name: str = "feed-connector",
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    status_topic: str = STATUS_TOPIC,
    run: Run | None = None,
) -> DataFrame:
    """Write every status that mentions a tracked term once, as an envelope, to
    ``<work>/<name>/topic``. The terms are read at start. Returns the topic with
    the statuses' columns."""
    out = f"{work}/{name}"
    folder = write_table(active_terms(terms), f"{new_run_dir(spark, name)}/terms")
    snapshot = read_table(spark, folder).withColumn("active", F.lit(True))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fields = status_fields(batch)
        records = connector_records(fields, snapshot, status_topic, "", process_deletes=False).distinct()
        records = records.select(*RECORD_COLUMNS).persist()
        try:
            write_batch(_not_yet_written(records, f"{out}/topic"), f"{out}/topic", batch_id)
        finally:
            records.unpersist()

    records = stream_topic(spark, source, table, max_files_per_trigger)
    run_streams(spark, {f"{work}/checkpoints/{name}": records.writeStream.foreachBatch(ingest)}, run)
    topic = read_batches(spark, f"{out}/topic", RECORD_SCHEMA)
    statuses = unwrap_statuses(topic)
    columns = [c for c in statuses.columns if c not in ("partition", "offset")]
    joined = topic.select("partition", "offset", "key", "value").join(statuses, ["partition", "offset"])
    return joined.select("partition", "offset", "key", "value", *columns)


def connector_ingest_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connector over the raw feed read as a stream; the status topic it wrote."""
    work = new_run_dir(spark, "connector_ingest_stream")
    return connector_ingest_stream(spark, tables_dir, read_terms(spark, tables_dir), work, table="tweet_log")
