"""Shared plumbing of the streaming jobs: sources, per-batch sinks, runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from streamtables.session import ensure_rocksdb_state, ship_package
from streamtables.sinks.batches import COMMIT_SCHEMA, open_batches, read_batches, write_batch

# Bytes of new files per micro-batch when a job is not told otherwise: what a
# hot key's rows of one batch can take in the memory of one state function.
DEFAULT_BYTES_PER_TRIGGER = 256 << 20


@dataclass(frozen=True)
class Run:
    """How a streaming job runs.

    ``trigger`` holds the arguments of Spark's ``trigger``: by default the job
    works through everything available and stops; with
    ``{"processingTime": "10 seconds"}`` it runs until its queries are stopped.
    ``state_partitions`` is fixed for good when a job first starts, so choose it
    for the size its state will reach; every micro-batch opens each partition.
    """

    trigger: Mapping[str, object] = field(default_factory=lambda: {"availableNow": True})
    state_partitions: int = 16


def stream_topic(
    spark: SparkSession, folder: str, table: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records of a topic read as a stream, in the record schema.

    ``folder`` is a topic folder (or a glob of landed chunk folders); with
    ``table`` only ``<folder>/<table>.parquet`` is read, a file or a folder of
    files. A micro-batch
    takes ``max_files_per_trigger`` new files, or about
    ``DEFAULT_BYTES_PER_TRIGGER`` of them where no number is given.
    """
    ship_package(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if table:
        # as a pattern, since Spark's file stream takes a plain path for a folder
        folder = f"{folder.rstrip('/')}/{{{table}.parquet}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(DEFAULT_BYTES_PER_TRIGGER))
    return reader.parquet(folder).select(*RECORD_COLUMNS)


def batch_sink(
    path: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    after_write: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to ``path`` once
    (see ``sinks.batches``). ``after_write`` runs after the write and before
    Spark records the batch as done (a hook for failure tests)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, path, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return write


def topic_writer(records: DataFrame, topic_dir: str) -> DataStreamWriter:
    """Appends a stream of records to a topic folder, partitioned by
    ``partition``, through Spark's exactly-once file sink."""
    return records.writeStream.format("parquet").partitionBy("partition").option("path", topic_dir)


def batch_follower(
    spark: SparkSession, folder: str, schema: T.StructType | str, handle: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Gives every batch committed to ``folder`` (see ``sinks.batches``) to ``handle`` once, as it appears."""
    open_batches(spark, folder)

    def follow(found: DataFrame, batch_id: int) -> None:
        first = found.agg(F.min("batch")).first()[0]
        handle(read_batches(found.sparkSession, folder, schema, of=found, after=-1 if first is None else first - 1), batch_id)

    return spark.readStream.schema(COMMIT_SCHEMA).parquet(f"{folder}/commits").writeStream.foreachBatch(follow)


def start_streams(spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run) -> list[StreamingQuery]:
    """Start the queries, each under its checkpoint folder; if one cannot start, none goes on.

    State is kept in RocksDB. The session's own number of shuffle partitions is
    as it was once the queries have started.
    """
    ensure_rocksdb_state(spark)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key, None)
    started: list[StreamingQuery] = []
    spark.conf.set(key, str(run.state_partitions))
    try:
        for checkpoint, writer in writers.items():
            started.append(writer.option("checkpointLocation", checkpoint).trigger(**run.trigger).start())
    except Exception:
        for query in started:
            query.stop()
        raise
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return started


def run_streams(spark: SparkSession, writers: Mapping[str, DataStreamWriter], run: Run | None = None) -> None:
    """Run the queries side by side until all have ended; when one fails, the
    others are stopped and its error is raised."""
    started = start_streams(spark, writers, run or Run())
    try:
        waiting = list(started)
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(1)]
    finally:
        for query in started:
            if query.isActive:
                query.stop()


def last_per_key(changes: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The last emitted values per key of a changelog."""
    last = F.max_by(F.struct(*values), F.struct(*order))
    return changes.groupBy(*keys).agg(last.alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])
