"""Favourite colours over the vote log read as a stream, with retraction.

A state function (``applyInPandasWithState``, append mode) keeps every user's
current vote ``(user, colour, timestamp, partition, offset)`` and emits
colour deltas per micro-batch: -1 for the old colour and +1 for the new one
when a user's latest vote changes the colour, 0 for any other colour voted
(so every voted colour appears). A vote earlier than the current one never
replaces it, even when it arrives later, so copies and replays change nothing. Users
are kept in ``USER_GROUPS`` groups by a hash of their name, and the function is called
once per group, so a micro-batch of millions of users costs no more calls than one of
a thousand. The deltas are summed
per colour in update mode: each batch emits the new count of every colour it
touched, and a colour that loses its last voter stays at 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamtables.plans.favourite_color import (
    VALID_VOTES_SQL,
    parse_votes,
    staged_votes,
    valid_votes,
    vote_rejects,
    votes_from_stage,
)
from streamtables.schemas import RECORD_ID, RECORD_SCHEMA
from streamtables.session import new_run_dir
from streamtables.sinks.batches import read_batches, write_batch
from streamtables.streaming.runner import Run, batch_follower, batch_sink, last_per_key, run_streams, stream_topic

# Fixed once a job has started. A batch rewrites the groups that it touches.
USER_GROUPS = 512

# The state of a group: equally long columns with the current vote of each of its users.
VOTE_STATE = T.StructType(
    [
        T.StructField("user", T.ArrayType(T.StringType())),
        T.StructField("color", T.ArrayType(T.StringType())),
        T.StructField("ts_us", T.ArrayType(T.LongType())),
        T.StructField("partition", T.ArrayType(T.IntegerType())),
        T.StructField("offset", T.ArrayType(T.LongType())),
    ]
)
DELTA_SCHEMA = T.StructType([T.StructField("color", T.StringType()), T.StructField("delta", T.LongType())])
COUNT_SCHEMA = T.StructType([T.StructField("color", T.StringType()), T.StructField("count", T.LongType())])


def _last_votes(*votes: pd.DataFrame) -> pd.DataFrame:
    """Each user's last vote; of votes at the same position, that of the last frame."""
    rows = pd.concat(votes, ignore_index=True)
    order = np.lexsort([rows[name] for name in ("offset", "partition", "ts_us")])
    return rows.iloc[order].drop_duplicates("user", keep="last")


def _vote_deltas(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Colour deltas of the votes of one group of users in one micro-batch.

    Within a batch only a user's latest vote matters for the counts: the
    changes in between cancel out, so the batch nets -1 for the colour the
    user held before and +1 for the colour of the latest vote, when that vote
    is later than the stored one. Every colour voted in the batch is emitted,
    with 0 when its count does not change.
    """
    numbers = dict.fromkeys(("ts_us", "partition", "offset"), "int64")
    columns = state.get if state.exists else [[] for _ in VOTE_STATE]
    held = pd.DataFrame(dict(zip(VOTE_STATE.names, columns))).astype({"user": object, "color": object} | numbers)
    latest, deltas = held.iloc[:0], {}
    for votes in batches:  # one frame at a time: a hot user's batch is never held whole
        deltas |= dict.fromkeys(votes["color"].unique().tolist(), 0)
        votes = votes[VOTE_STATE.names].assign(**{name: votes[name].to_numpy(dtype="int64") for name in numbers})
        latest = _last_votes(votes, latest)
    current = _last_votes(latest, held)
    changes = Counter(current["color"])
    changes.subtract(Counter(held["color"]))
    deltas |= {color: change for color, change in changes.items() if change}
    state.update(tuple(current[name].tolist() for name in VOTE_STATE.names))
    yield pd.DataFrame({"color": list(deltas), "delta": np.fromiter(deltas.values(), dtype="int64", count=len(deltas))})


def colour_count_changes(records: DataFrame) -> DataFrame:
    """Streaming colour counts from the retraction deltas of groups of users."""
    votes = valid_votes(parse_votes(records), dedupe=False).select(
        F.pmod(F.xxhash64("user"), F.lit(USER_GROUPS)).cast("int").alias("group"),
        "user",
        "color",
        F.unix_micros("timestamp").alias("ts_us"),
        "partition",
        "offset",
    )
    deltas = votes.groupBy("group").applyInPandasWithState(
        _vote_deltas, DELTA_SCHEMA, VOTE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return deltas.groupBy("color").agg(F.sum("delta").cast("bigint").alias("count"))


def favourite_color_stream(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "favourite_color",
    run: Run | None = None,
) -> DataFrame:
    """Run (or resume) the colour count under ``name``; each batch's changed
    counts go to ``<work>/<name>/changelog``, null and colourless votes to
    ``<work>/<name>/rejects``. Returns the last count per colour."""
    out, checkpoint = f"{work}/{name}", f"{work}/checkpoints/{name}"
    counts = colour_count_changes(stream_topic(spark, source, table, max_files_per_trigger))
    rejects = vote_rejects(parse_votes(stream_topic(spark, source, table, max_files_per_trigger)), dedupe=False)
    run_streams(
        spark,
        {
            checkpoint: counts.writeStream.outputMode("update").foreachBatch(batch_sink(f"{out}/changelog")),
            f"{checkpoint}-rejects": rejects.dropDuplicates(RECORD_ID)
            .writeStream.format("parquet")
            .option("path", f"{out}/rejects"),
        },
        run,
    )
    changes = read_batches(spark, f"{out}/changelog", COUNT_SCHEMA)
    return last_per_key(changes, ["color"], ["batch"], ["count"])


STAGED_SCHEMA = T.StructType(
    [*RECORD_SCHEMA.fields, T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType())]
)
SEEN_SCHEMA = "user string, color string, source_partition int, source_offset bigint"


def stage_through(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int = 3,
    topic: str = "colour.votes.by-user",
    name: str = "staged-votes",
    run: Run | None = None,
) -> DataFrame:
    """Two checkpointed stages sharing an intermediate topic.

    Stage one cleans the vote stream, re-keys valid votes by user and commits
    them, each batch in vote order and in a folder per partition, to
    ``<work>/<name>/topic``, so a user's votes are in one of them. Stage two follows
    the topic's commits and passes on what they hold to ``<work>/<name>/seen``.
    Returns stage two's records.
    """
    staged, seen = f"{work}/{name}/topic", f"{work}/{name}/seen"
    votes = parse_votes(stream_topic(spark, source, table, max_files_per_trigger)).where(F.col("outcome") == "valid")

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = staged_votes(valid_votes(batch, dedupe=False), partitions, topic, batch_id)
        write_batch(rows, staged, batch_id, partition_by=["partition"])

    def pass_on(records: DataFrame, batch_id: int) -> None:
        passed = votes_from_stage(records).select(
            "user", "color", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")
        )
        write_batch(passed, seen, batch_id)

    first = votes.dropDuplicates(RECORD_ID).writeStream.foreachBatch(stage)
    second = batch_follower(spark, staged, STAGED_SCHEMA, pass_on)
    stages = {f"{work}/checkpoints/{name}-1": first, f"{work}/checkpoints/{name}-2": second}
    if run is None or "availableNow" in run.trigger:
        for checkpoint, writer in stages.items():  # what stage one makes available is there when stage two starts
            run_streams(spark, {checkpoint: writer}, run)
    else:
        run_streams(spark, stages, run)
    return read_batches(spark, seen, SEEN_SCHEMA).drop("batch")


# Jobs -----------------------------------------------------------------------


def favourite_color_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour counts kept by the streaming job over the vote log; the last count per colour."""
    return favourite_color_stream(spark, tables_dir, new_run_dir(spark, "favourite_color_stream"), table="vote_log")


def stage_through_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid votes as the second stage reads them back from the intermediate topic."""
    return stage_through(spark, tables_dir, new_run_dir(spark, "stage_through"), table="vote_log")



# The same result as SQL (DuckDB dialect) over the landed tables, for the tests.

STAGE_THROUGH_SQL = VALID_VOTES_SQL + '''SELECT "user", color, "partition" AS source_partition, "offset" AS source_offset FROM valid'''
