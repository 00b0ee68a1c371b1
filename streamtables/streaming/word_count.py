"""Word count kept current over the line log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.text import words
from streamtables.schemas import RECORD_ID
from streamtables.session import new_run_dir
from streamtables.sinks.batches import read_batches
from streamtables.streaming.runner import Run, batch_sink, last_per_key, run_streams, stream_topic
from streamtables.streaming.seen import first_deliveries

CHANGE_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def word_count_changes(records: DataFrame) -> DataFrame:
    """Streaming word totals. A record counts once even when the log repeats it."""
    lines = first_deliveries(records.select(*RECORD_ID, "value").where(F.col("value").isNotNull()))
    return lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def word_count_stream(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "word_count",
    run: Run | None = None,
) -> DataFrame:
    """Run (or resume) the streaming word count under ``name``: changed totals go
    to ``<work>/<name>/changelog`` once per micro-batch, null lines to
    ``<work>/<name>/rejects``. Returns the last total per word."""
    out, checkpoint = f"{work}/{name}", f"{work}/checkpoints/{name}"
    counts = word_count_changes(stream_topic(spark, source, table, max_files_per_trigger))
    nulls = stream_topic(spark, source, table, max_files_per_trigger).where(F.col("value").isNull())
    run_streams(
        spark,
        {
            checkpoint: counts.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out}/changelog")),
            f"{checkpoint}-rejects": nulls.dropDuplicates(RECORD_ID)
            .writeStream.format("parquet")
            .option("path", f"{out}/rejects"),
        },
        run,
    )
    changes = read_batches(spark, f"{out}/changelog", CHANGE_SCHEMA)
    return last_per_key(changes, ["word"], ["count"], ["count"])


def word_count_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count run as a stream over the line log; the last total per word."""
    return word_count_stream(spark, tables_dir, new_run_dir(spark, "word_count_stream"), table="text_lines")
