"""Named consumer groups over a topic folder.

A group's read progress is the checkpoint ``<work>/groups/<group>``: a group
never seen before starts at the earliest file, and every later run delivers
only what arrived since the group's last run. Records repeated in the log are
delivered once; the offsets seen are remembered in the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from streamtables.sinks.batches import read_batches
from streamtables.streaming.runner import Run, batch_sink, run_streams, stream_topic
from streamtables.streaming.seen import first_deliveries


def consume(
    spark: SparkSession,
    source: str,
    work: str,
    group: str,
    max_files_per_trigger: int | None = None,
    run: Run | None = None,
) -> None:
    """One run of ``group``: deliver every record it has not delivered yet to
    ``<work>/delivered/<group>``, each micro-batch once."""
    records = first_deliveries(stream_topic(spark, source, max_files_per_trigger=max_files_per_trigger))
    writer = records.writeStream.foreachBatch(batch_sink(f"{work}/delivered/{group}"))
    run_streams(spark, {f"{work}/groups/{group}": writer}, run)


def delivered(spark: SparkSession, work: str, groups: list[str]) -> DataFrame:
    """Everything delivered to the given groups, with the group name."""
    frames = [
        read_batches(spark, f"{work}/delivered/{g}", RECORD_SCHEMA).select(F.lit(g).alias("group"), *RECORD_COLUMNS)
        for g in groups
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
