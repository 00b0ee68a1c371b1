"""Users per current favourite colour.

A vote is the text ``user,colour``; the record key is ignored. The value is
split on every comma without trimming: field 1 is the user and field 2 the
colour, both lower-cased by full Unicode rules; further fields are ignored.
Null values and values with an empty or missing colour after a comma are
rejected to a side output; values without a comma are dropped. A vote counts
only for an allowed colour (red, green, blue); any other vote is dropped and
leaves the user's earlier vote standing. Votes are ordered by
``(timestamp, partition, offset)``; a user's current colour is that of their
last valid vote. Every colour ever validly voted is reported, with 0 when no
user holds it any more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.text import lowercase
from streamtables.operators.aggregates import count_current_values, last_by_key
from streamtables.operators.transforms import delimited_field, filter_allowed, filter_contains, map_values, select_key
from streamtables.operators.running import running_aggregates
from streamtables.schemas import RECORD_COLUMNS
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sinks.topics import key_partition, read_topic
from streamtables.sources.records import distinct_records, read_topic_table

VOTES_TABLE = "vote_log"

# The colours a vote may name.
ALLOWED_COLOURS = ("red", "green", "blue")

VOTE_ORDER = ["timestamp", "partition", "offset"]

# Votes per chunk of a running scan over a user's votes: one hour of log time.
CHUNK_MILLIS = 3_600_000

# Offsets of the intermediate topic below the number of the batch.
_BATCH_SHIFT = 1 << 32

STAGED_VOTE_COLUMNS = "source_partition int, source_offset bigint"


def parse_votes(records: DataFrame) -> DataFrame:
    """Records with ``user`` and ``color`` split from the value, and
    ``outcome``: rejected, dropped, invalid or valid."""
    value = F.col("value")
    has_comma = F.instr(value, ",") > 0
    user = lowercase(delimited_field(value, 0))
    colour = lowercase(delimited_field(value, 1))
    outcome = (
        F.when(value.isNull(), F.lit("rejected_null"))
        .when(~has_comma, F.lit("dropped_no_comma"))
        .when(colour == "", F.lit("rejected_no_colour"))
        .when(colour.isin(*ALLOWED_COLOURS), F.lit("valid"))
        .otherwise(F.lit("dropped_colour"))
    )
    return records.select("*", user.alias("user"), colour.alias("color"), outcome.alias("outcome"))


def valid_votes(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """``user, color, timestamp, partition, offset`` of valid votes. Only
    these narrow columns of valid votes travel through the de-duplication
    shuffle (copies are equal rows, so filtering first changes nothing).
    Streams pass ``dedupe=False``: their per-user state ignores copies."""
    named = filter_allowed(filter_contains(parsed, ","), ALLOWED_COLOURS, "color")
    valid = named.select("user", "color", "topic", *VOTE_ORDER)
    if dedupe:
        valid = distinct_records(valid)
    return valid.drop("topic")


def vote_rejects(parsed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Null and colourless votes, with the reason."""
    rejected = parsed.where(F.col("outcome").startswith("rejected")).select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.col("outcome").alias("reason")
    )
    return distinct_records(rejected) if dedupe else rejected


def current_votes(votes: DataFrame) -> DataFrame:
    """Each user's current colour and the vote that set it."""
    return last_by_key(votes, ["user"], VOTE_ORDER, ["color", "timestamp", "partition", "offset"])


def favourite_color(votes: DataFrame) -> DataFrame:
    """``color, count``: users whose current colour it is, 0 included."""
    return count_current_values(votes, entity="user", value="color", order=VOTE_ORDER)


def _vote_chunk(chunk_millis: int) -> Sequence[Column]:
    return [F.floor(F.unix_millis(F.col("timestamp")) / F.lit(chunk_millis))]


def color_deltas(votes: DataFrame, chunk_millis: int = CHUNK_MILLIS) -> DataFrame:
    """The retraction changelog of the colour count, per valid vote: +1 for a
    user's first colour; -1 for the old and +1 for the new colour on a change;
    0 for the same colour again, so every voted colour appears.

    Each vote needs the user's previous valid vote. It comes from a chunked
    running scan (hourly chunks of the user's votes), so a user who votes all
    month is spread over many tasks instead of one ``lag`` window.
    """
    with_previous = running_aggregates(
        votes,
        keys=["user"],
        order=VOTE_ORDER,
        chunk=_vote_chunk(chunk_millis),
        aggregates=[("_prev", "max", F.struct(*[F.col(c) for c in VOTE_ORDER], F.col("color")))],
        include_current=False,
    )
    previous = F.col("_prev.color")
    new = F.struct(F.col("color").alias("color"), F.lit(1).cast("bigint").alias("delta"))
    same = F.struct(F.col("color").alias("color"), F.lit(0).cast("bigint").alias("delta"))
    old = F.struct(previous.alias("color"), F.lit(-1).cast("bigint").alias("delta"))
    rows = (
        F.when(previous.isNull(), F.array(new))
        .when(previous == F.col("color"), F.array(same))
        .otherwise(F.array(old, new))
    )
    return with_previous.select("partition", "offset", F.explode(rows).alias("_d")).select(
        "partition", "offset", "_d.color", "_d.delta"
    )


def staged_votes(votes: DataFrame, partitions: int, topic: str, batch_id: int = 0) -> DataFrame:
    """Valid votes re-keyed by user for the intermediate topic: key = user,
    value = colour, partition from the user alone, and the source position.

    Offsets number a target partition's votes of the batch in their order
    ``(timestamp, partition, offset)``, with the batch in the high bits, so a
    reader of the topic sees every user's votes of a batch in that order."""
    keyed = select_key(map_values(votes, F.col("color")), F.col("user")).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        key_partition("user", partitions).alias("partition"),
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    numbered = running_aggregates(
        keyed,
        keys=["partition"],
        order=["timestamp", "source_partition", "source_offset"],
        chunk=_vote_chunk(CHUNK_MILLIS),
        aggregates=[("_number", "count", F.lit(1))],
    )
    offset = F.lit(int(batch_id) * _BATCH_SHIFT) + F.col("_number") - 1
    return numbered.withColumn("offset", offset).select(*RECORD_COLUMNS, "source_partition", "source_offset")


def votes_from_stage(staged: DataFrame) -> DataFrame:
    """Votes as the next stage reads them back from the intermediate topic."""
    return staged.select(
        F.col("key").alias("user"),
        F.col("value").alias("color"),
        "timestamp",
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
    )


# Jobs -----------------------------------------------------------------------


def read_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed votes, copies included (``valid_votes`` and ``vote_rejects``
    remove them)."""
    return parse_votes(read_topic_table(spark, tables_dir, VOTES_TABLE))


def favourite_color_job(
    spark: SparkSession, tables_dir: str, partitions: int = 3, topic: str = "colour.votes.by-user"
) -> DataFrame:
    """Reject null and colourless votes to a side table, persist valid votes
    re-keyed by user to an intermediate topic, and count colours from it."""
    run = new_run_dir(spark, "favourite_color")
    parsed = read_votes(spark, tables_dir)
    write_table(vote_rejects(parsed), f"{run}/rejects")
    (
        staged_votes(valid_votes(parsed), partitions, topic)
        .write.mode("append")
        .partitionBy("partition")
        .parquet(f"{run}/topic")
    )
    votes = votes_from_stage(read_topic(spark, f"{run}/topic", STAGED_VOTE_COLUMNS))
    write_table(favourite_color(votes), f"{run}/colours")
    return read_table(spark, f"{run}/colours")


def current_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies of a vote cannot change which vote is last, so the votes
    go straight to the per-user aggregate without a de-duplication shuffle."""
    return current_votes(valid_votes(read_votes(spark, tables_dir), dedupe=False))


def color_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ±1 retraction changelog of the colour count, per valid vote."""
    return color_deltas(valid_votes(read_votes(spark, tables_dir)))


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------
# DuckDB lower-cases İ (U+0130) to a bare i; full Unicode lower-casing gives i
# followed by U+0307 COMBINING DOT ABOVE, so the SQL spells that mapping out.

VALID_VOTES_SQL = r"""
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", value FROM vote_log WHERE value IS NOT NULL AND value LIKE '%,%'
), v AS (
  SELECT "partition", "offset", "timestamp",
    lower(replace(split_part(value, ',', 1), 'İ', 'i' || chr(775))) AS "user",
    lower(replace(split_part(value, ',', 2), 'İ', 'i' || chr(775))) AS color
  FROM rec
), valid AS (
  SELECT * FROM v WHERE color IN ('red', 'green', 'blue')
)
"""

CURRENT_VOTES_SQL = VALID_VOTES_SQL + r"""
SELECT "user", color, "timestamp", "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM valid
) WHERE rn = 1
"""

FAVOURITE_COLOR_SQL = VALID_VOTES_SQL + r""", cur AS (
  SELECT "user", arg_max(color, ("timestamp", "partition", "offset")) AS color FROM valid GROUP BY "user"
)
SELECT c.color, count(cur."user")::BIGINT AS count
FROM (SELECT DISTINCT color FROM valid) c LEFT JOIN cur USING (color)
GROUP BY c.color
"""

COLOR_DELTAS_SQL = VALID_VOTES_SQL + r""", prev AS (
  SELECT *, lag(color) OVER (PARTITION BY "user" ORDER BY "timestamp", "partition", "offset") AS before FROM valid
)
SELECT "partition", "offset", color, 1::BIGINT AS delta FROM prev WHERE before IS NULL OR before <> color
UNION ALL
SELECT "partition", "offset", color, 0::BIGINT FROM prev WHERE before = color
UNION ALL
SELECT "partition", "offset", before, -1::BIGINT FROM prev WHERE before <> color
"""
