"""Landing raw messages: JSON lines in a landing folder become records.

Each line of each landed file is one message, taken exactly as written (no
parsing, re-encoding or trimming; only the ``\\n`` line separator is removed).
Records get a null key, the given topic, the landing time as timestamp, a
partition chosen from the message text and an offset unique in the topic: the
micro-batch id in the high bits and the line's number within the batch, without
gaps, in the low 32. At most ``max_files_per_trigger`` files
enter a micro-batch, and a restart continues with the files not yet read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from streamtables.sinks.batches import read_batches, write_batch
from streamtables.streaming.runner import Run, run_streams

# Bits of an offset below the micro-batch id.
_BATCH_SHIFT = 1 << 32


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Adds ``number``, counting all lines from 0 without gaps.

    Spark numbers the lines of each split by themselves; the lines of the
    splits before it, one number per split, complete the count.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    split, line = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(split.alias("_split")).agg(F.count("*").alias("_n"))
    starts = counts.select("_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_split", split).join(starts, "_split")
    return numbered.withColumn("number", F.col("_start") + line).drop("_at", "_split", "_start")


def landing_writer(
    spark: SparkSession, landing: str, topic_dir: str, topic: str, partitions: int = 6, max_files_per_trigger: int = 1
) -> DataStreamWriter:
    """Appends every line that lands under ``landing`` to the topic in ``topic_dir``, each once."""
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .text(landing)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records = numbered_lines(held).select(
                F.lit(None).cast("string").alias("key"),
                F.col("value"),
                F.lit(topic).alias("topic"),
                F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
                (F.lit(int(batch_id)) * F.lit(_BATCH_SHIFT) + F.col("number")).alias("offset"),
                F.current_timestamp().alias("timestamp"),
            )
            write_batch(records, topic_dir, batch_id)
        finally:
            held.unpersist()

    return lines.writeStream.foreachBatch(append)


def ingest_statuses(
    spark: SparkSession,
    landing: str,
    work: str,
    topic: str = "tweets.raw",
    partitions: int = 6,
    max_files_per_trigger: int = 1,
    name: str = "status-ingest",
    run: Run | None = None,
) -> DataFrame:
    """Land every line under ``landing`` in the topic ``<work>/<name>/topic``;
    returns the topic's records."""
    topic_dir = f"{work}/{name}/topic"
    landed = landing_writer(spark, landing, topic_dir, topic, partitions, max_files_per_trigger)
    run_streams(spark, {f"{work}/checkpoints/{name}": landed}, run)
    return read_batches(spark, topic_dir, RECORD_SCHEMA).select(*RECORD_COLUMNS)
