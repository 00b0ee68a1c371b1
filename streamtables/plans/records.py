"""Jobs over raw records: replay, seek, keyed tables and publishing.

These treat values as opaque text: nothing is parsed, trimmed or filtered, so
malformed values pass through like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.aggregates import count_by_key, latest_by_key
from streamtables.operators.observe import peek, topic_metrics
from streamtables.operators.running import running_aggregates
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sinks.topics import delivery_report, publish_by_key, publish_records, read_topic
from streamtables.sources.records import distinct_records, read_topic_table, seek_partition, take_from_offset

TOPIC_TABLES = ("txn_log", "vote_log", "text_lines", "tweet_log", "status_envelopes")

# Offsets per chunk when checking the order of a key's records.
CHUNK_OFFSETS = 1 << 20


def scan_records_job(spark: SparkSession, tables_dir: str, tables: Sequence[str] = TOPIC_TABLES) -> DataFrame:
    """Every record of the given topic tables, once each, columns unchanged."""
    frames = [read_topic_table(spark, tables_dir, t) for t in tables]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return distinct_records(union)


def seek_partition_job(spark: SparkSession, tables_dir: str, partition: int = 0, offset: int = 15) -> DataFrame:
    """Every transaction record of one partition at or after an inclusive start offset."""
    return seek_partition(read_topic_table(spark, tables_dir, "txn_log"), partition, offset)


def take_from_offset_job(
    spark: SparkSession, tables_dir: str, partition: int = 0, offset: int = 15, n: int = 5
) -> DataFrame:
    """The first n transaction records of one partition at or after a start offset."""
    return take_from_offset(read_topic_table(spark, tables_dir, "txn_log"), partition, offset, n)


def count_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction records per non-null key, each record counted once."""
    records = read_topic_table(spark, tables_dir, "txn_log").select("key", "topic", "partition", "offset")
    return count_by_key(distinct_records(records))


def latest_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies of a record cannot change which record is last, so no
    de-duplication shuffle precedes the per-key aggregate."""
    return latest_by_key(read_topic_table(spark, tables_dir, "txn_log"))


def peek_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass the vote log on unchanged to the next stage (a copy) while
    observing it, and return the metrics per topic.

    The copy is written from the observed DataFrame, so the overall metrics
    cost no second read; the per-topic table is aggregated from the copy the
    next stage received and must agree with the observation.
    """
    run = new_run_dir(spark, "peek_metrics")
    passed, observation = peek(read_topic_table(spark, tables_dir, "vote_log"), "vote_log")
    write_table(passed, f"{run}/passed")
    per_topic = topic_metrics(read_table(spark, f"{run}/passed"))
    write_table(per_topic, f"{run}/metrics")
    observed = observation.get
    result = read_table(spark, f"{run}/metrics")
    total = result.agg(F.sum("records")).first()[0]
    if observed.get("records") != total:
        raise RuntimeError(f"observed {observed.get('records')} records but the next stage got {total}")
    return result


def publish_records_job(
    spark: SparkSession, tables_dir: str, topic: str = "bank.transactions.copy", compression: str = "snappy"
) -> DataFrame:
    """Append the transaction log to a topic folder; return what a reader sees."""
    run = new_run_dir(spark, "publish_records")
    publish_records(
        distinct_records(read_topic_table(spark, tables_dir, "txn_log")), f"{run}/topic", topic, compression
    )
    return read_topic(spark, f"{run}/topic")


def delivery_report_job(spark: SparkSession, tables_dir: str, topic: str = "bank.transactions.copy") -> DataFrame:
    """Per topic and partition of a publish: records, offset range and time range."""
    return delivery_report(publish_records_job(spark, tables_dir, topic))


def key_order_report(published: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per key: target partitions holding it, its records, and whether they
    read back (in target offset order) in their source (partition, offset)
    order. Order is checked with a chunked running maximum of the source
    position, so a hot key is checked by many tasks."""
    position = F.struct(F.col("source_partition"), F.col("source_offset"))
    scanned = running_aggregates(
        published.select("key", "partition", "offset", position.alias("_source")),
        keys=["key"],
        order=["partition", "offset"],
        chunk=[F.col("partition"), F.floor(F.col("offset") / F.lit(chunk_offsets))],
        aggregates=[("_seen_max", "max", F.col("_source"))],
    )
    return scanned.groupBy("key").agg(
        F.count_distinct("partition").alias("partitions"),
        F.count(F.lit(1)).alias("records"),
        F.min(F.col("_seen_max") == F.col("_source")).alias("ordered"),
    )


def publish_by_key_job(
    spark: SparkSession, tables_dir: str, partitions: int = 6, topic: str = "bank.transactions.by-key"
) -> DataFrame:
    """Publish keyed transactions partitioned by key; report the invariant."""
    run = new_run_dir(spark, "publish_by_key")
    publish_by_key(
        distinct_records(read_topic_table(spark, tables_dir, "txn_log")), f"{run}/topic", topic, partitions
    )
    published = read_topic(spark, f"{run}/topic", "source_partition int, source_offset bigint")
    return key_order_report(published)


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------

_ALL_TOPICS = " UNION ALL ".join(f"SELECT * FROM {t}" for t in TOPIC_TABLES)

SCAN_RECORDS_SQL = f"SELECT DISTINCT * FROM ({_ALL_TOPICS})"

SEEK_PARTITION_SQL = 'SELECT DISTINCT * FROM txn_log WHERE "partition" = 0 AND "offset" >= 15'

TAKE_FROM_OFFSET_SQL = """
SELECT (row_number() OVER (ORDER BY "offset"))::INTEGER AS pos, * FROM (
  SELECT DISTINCT * FROM txn_log WHERE "partition" = 0 AND "offset" >= 15 ORDER BY "offset" LIMIT 5
)
"""

COUNT_BY_KEY_SQL = """
SELECT key, count(*)::BIGINT AS count FROM (SELECT DISTINCT key, topic, "partition", "offset" FROM txn_log)
WHERE key IS NOT NULL GROUP BY key
"""

LATEST_BY_KEY_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM (SELECT DISTINCT * FROM txn_log WHERE key IS NOT NULL)
) WHERE rn = 1 AND value IS NOT NULL
"""

PEEK_METRICS_SQL = """
SELECT topic, count(*)::BIGINT AS records, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
  count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
  min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM vote_log GROUP BY topic
"""

PUBLISH_RECORDS_SQL = """
SELECT key, value, 'bank.transactions.copy' AS topic, "partition", "offset", "timestamp" FROM (SELECT DISTINCT * FROM txn_log)
"""

DELIVERY_REPORT_SQL = """
SELECT 'bank.transactions.copy' AS topic, "partition", count(*)::BIGINT AS records,
  min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM (SELECT DISTINCT * FROM txn_log) GROUP BY "partition"
"""
