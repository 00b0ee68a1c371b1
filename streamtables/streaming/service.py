"""Streaming jobs that run together as a service until told to stop.

A service starts its queries side by side and then watches a folder on shared
storage for stop requests, so any process that reaches the folder can end it. On a
request every query finishes the batch it works on, and the next start goes on
after it. If a query fails, the others finish their batches too, and its error
is raised.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtables.plans.tweets import popular_tweets
from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from streamtables.sinks.batches import read_batches, write_batch
from streamtables.sinks.documents import read_documents
from streamtables.streaming.ingest import landing_writer
from streamtables.streaming.runner import Run, batch_follower, start_streams
from streamtables.streaming.tweets import index_batch, terms_at_start

_REQUEST = "requested_at timestamp"


def _requests(spark: SparkSession, control: str) -> int:
    return spark.read.schema(_REQUEST).parquet(control).count()


def request_stop(spark: SparkSession, control: str) -> None:
    """Ask the service that watches ``control`` to finish its batches and end."""
    spark.range(1).select(F.current_timestamp().alias("requested_at")).coalesce(1).write.mode("append").parquet(control)


def _finish_batch(query: StreamingQuery) -> None:
    """Stop a query between two batches. Should the next one begin just then, it
    is repeated at the next start."""
    done = query.lastProgress
    while query.isActive and query.status["isTriggerActive"]:
        latest = query.lastProgress
        if latest is not None and (done is None or latest["batchId"] > done["batchId"]):
            break
        time.sleep(0.05)
    query.stop()


class Service:
    """Queries that run until ``request_stop`` is called on ``control``.

    ``queries`` maps checkpoint folders to writers, in the order of the data's
    way through them.
    """

    def __init__(
        self, spark: SparkSession, control: str, queries: Mapping[str, DataStreamWriter], run: Run | None = None
    ):
        self._spark, self._control = spark, control
        # earlier requests were for earlier runs
        spark.createDataFrame([], _REQUEST).write.mode("append").parquet(control)
        self._heard = _requests(spark, control)
        self._queries = start_streams(spark, queries, run or Run(trigger={"processingTime": "1 second"}))

    def catch_up(self) -> None:
        """Wait until everything that has landed by now went through all queries."""
        for query in self._queries:
            query.processAllAvailable()

    def serve(self, poll_seconds: float = 1.0) -> None:
        """Run until a stop is requested or a query fails; then end all queries cleanly."""
        try:
            while all(query.isActive for query in self._queries) and _requests(self._spark, self._control) == self._heard:
                time.sleep(poll_seconds)
        finally:
            for query in self._queries:
                _finish_batch(query)
        for query in self._queries:
            if query.exception() is not None:
                raise query.exception()


def feed_service(
    spark: SparkSession, landing: str, terms: DataFrame, work: str, threshold: int = 1000, run: Run | None = None
) -> Service:
    """Start the whole feed: land messages, keep popular ones, index keyword matches.

    Lines of files below ``landing`` are appended to ``<work>/raw``, a topic of one
    partition, so that a message that landed later is the later record. Two
    stages follow it with progress of their own: one appends statuses whose author has
    more than ``threshold`` followers to ``<work>/popular``, the other keeps the
    index of tracked terms below ``<work>/indexer``.
    """
    raw, indexer = f"{work}/raw", f"{work}/indexer"
    snapshot = terms_at_start(terms, indexer)

    def keep_popular(records: DataFrame, batch_id: int) -> None:
        write_batch(popular_tweets(records, threshold).select(*RECORD_COLUMNS), f"{work}/popular", batch_id)

    def index(records: DataFrame, batch_id: int) -> None:
        index_batch(records, snapshot, indexer, batch_id)

    queries = {
        f"{work}/checkpoints/landing": landing_writer(spark, landing, raw, "tweets.raw", partitions=1),
        f"{work}/checkpoints/popular": batch_follower(spark, raw, RECORD_SCHEMA, keep_popular),
        f"{work}/checkpoints/indexer": batch_follower(spark, raw, RECORD_SCHEMA, index),
    }
    return Service(spark, stop_folder(work), queries, run)


def stop_folder(work: str) -> str:
    """Where the feed service in ``work`` looks for stop requests."""
    return f"{work}/stop-requests"


def feed_documents(spark: SparkSession, work: str) -> DataFrame:
    """The feed's index: ``id, doc`` and ``popular``, whether the document is in the filtered topic."""
    kept = read_batches(spark, f"{work}/popular", RECORD_SCHEMA).select(F.col("value").alias("kept")).distinct()
    documents = read_documents(spark, f"{work}/indexer/index")
    found = documents.join(kept, documents["doc"] == kept["kept"], "left")
    return found.select("id", "doc", F.col("kept").isNotNull().alias("popular"))
