"""Continuous tweet filter and document indexers.

The follower filter appends kept records to a topic folder through Spark's
exactly-once file sink. The indexers upsert each micro-batch into a document
table (see ``streamtables.sinks.documents``): a replayed batch is kept as it was
first committed, and a document is only ever replaced by one from a later
record, so restarts and replays change nothing. Every job name and consumer
group has its own output below ``work``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.tweets import active_terms, keyword_matches, popular_tweets, read_terms, status_fields
from streamtables.schemas import RECORD_COLUMNS, RECORD_ID
from streamtables.session import new_run_dir
from streamtables.sinks.batches import write_batch
from streamtables.sinks.documents import read_documents, upsert_batch
from streamtables.sinks.tables import read_table, write_table
from streamtables.sinks.topics import read_topic
from streamtables.streaming.runner import Run, run_streams, stream_topic, topic_writer


def popular_tweets_stream(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    threshold: int = 1000,
    topic: str = "tweets.popular",
    name: str = "popular-tweets-filter",
    run: Run | None = None,
) -> DataFrame:
    """Append tweets with more than ``threshold`` followers to the topic folder
    ``<work>/<name>/topic``; a record repeated in the log is kept once, which
    takes state for kept records only. Returns the topic's records."""
    kept = popular_tweets(stream_topic(spark, source, table, max_files_per_trigger), threshold)
    kept = kept.dropDuplicates(RECORD_ID).withColumn("topic", F.lit(topic)).select(*RECORD_COLUMNS)
    run_streams(spark, {f"{work}/checkpoints/{name}": topic_writer(kept, f"{work}/{name}/topic")}, run)
    return read_topic(spark, f"{work}/{name}/topic").select("key", "value", "partition", "offset")


def index_batch(records: DataFrame, terms: DataFrame, out: str, batch_id: int) -> None:
    """Upsert records that mention a tracked term into ``<out>/index``; matches without an id go to ``<out>/quarantine``."""
    matched = keyword_matches(status_fields(records), terms).drop("_v").persist()
    try:
        _quarantine(matched, f"{out}/quarantine", batch_id)
        upsert_batch(matched.where(F.col("id").isNotNull()), f"{out}/index", batch_id)
    finally:
        matched.unpersist()


def terms_at_start(terms: DataFrame, out: str) -> DataFrame:
    """The active terms as they are now, kept as a table of this start."""
    terms_dir = f"{out}/terms/{uuid.uuid4().hex}"
    write_table(active_terms(terms), terms_dir)
    return read_table(terms.sparkSession, terms_dir).withColumn("active", F.lit(True))


def _quarantine(batch: DataFrame, path: str, batch_id: int) -> None:
    rejected = batch.where(F.col("id").isNull()).select(*RECORD_COLUMNS).distinct()
    write_batch(rejected, path, batch_id)


def upsert_documents_stream(
    spark: SparkSession,
    source: str,
    work: str,
    group: str = "tweet-indexer",
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Consume the raw feed under ``group`` (progress in
    ``<work>/groups/<group>``) and upsert every tweet by id into the group's own
    table ``<work>/<group>/documents``; records without an id go to
    ``<work>/<group>/rejects``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fields = status_fields(batch).drop("_v").persist()
        try:
            _quarantine(fields, f"{work}/{group}/rejects", batch_id)
            upsert_batch(fields.where(F.col("id").isNotNull()), f"{work}/{group}/documents", batch_id)
        finally:
            fields.unpersist()

    records = stream_topic(spark, source, table, max_files_per_trigger)
    run_streams(spark, {f"{work}/groups/{group}": records.writeStream.foreachBatch(upsert)}, run)
    return read_documents(spark, f"{work}/{group}/documents")


def index_tweets_stream(
    spark: SparkSession,
    source: str,
    terms: DataFrame,
    work: str,
    name: str = "tweet-keyword-indexer",
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Keep the keyword index ``<work>/<name>/index`` current. The tracked terms
    are read once at start into ``<work>/<name>/terms``; matching tweets without
    an id go to ``<work>/<name>/quarantine``."""
    snapshot = terms_at_start(terms, f"{work}/{name}")

    def index(batch: DataFrame, batch_id: int) -> None:
        index_batch(batch, snapshot, f"{work}/{name}", batch_id)

    records = stream_topic(spark, source, table, max_files_per_trigger)
    run_streams(spark, {f"{work}/checkpoints/{name}": records.writeStream.foreachBatch(index)}, run)
    return read_documents(spark, f"{work}/{name}/index")


# Jobs -----------------------------------------------------------------------


def popular_tweets_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower filter run as a stream over the feed; the filtered topic."""
    return popular_tweets_stream(spark, tables_dir, new_run_dir(spark, "popular_tweets_stream"), table="tweet_log")


def upsert_documents_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document indexer run as a stream over the feed; the document table."""
    return upsert_documents_stream(spark, tables_dir, new_run_dir(spark, "upsert_documents_stream"), table="tweet_log")


def index_tweets_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyword indexer run as a stream over the feed; the keyword index."""
    work = new_run_dir(spark, "index_tweets_stream")
    return index_tweets_stream(spark, tables_dir, read_terms(spark, tables_dir), work, table="tweet_log")
