"""Connector messages: statuses and delete notices carried as envelopes.

A feed connector in schema mode writes every record as
``{"schema": .., "payload": ..}`` (key and value alike). Unwrapping reads the
payload's fields by name; wrapping builds the envelope from typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.envelope import connect_schema, payload, wrap
from streamtables.functions.json import field, json_type, string_field, with_parsed
from streamtables.plans.tweets import keyword_matches, read_terms, read_tweets, status_fields
from streamtables.session import new_run_dir
from streamtables.sinks.tables import write_table
from streamtables.sources.records import distinct_records, read_topic_table

ENVELOPES_TABLE = "status_envelopes"
STATUS_TOPIC = "connect.statuses"
DELETE_TOPIC = "connect.deletes"

# Payload of a status message, as the connector sends it.
STATUS_PAYLOAD = T.StructType(
    [
        T.StructField("CreatedAt", T.LongType()),
        T.StructField("Id", T.LongType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Lang", T.StringType()),
        T.StructField("RetweetCount", T.IntegerType()),
        T.StructField(
            "User",
            T.StructType(
                [
                    T.StructField("Id", T.LongType()),
                    T.StructField("ScreenName", T.StringType()),
                    T.StructField("FollowersCount", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("Hashtags", T.ArrayType(T.StringType())),
    ]
)
STATUS_KEY = T.StructType([T.StructField("Id", T.LongType())])
DELETE_PAYLOAD = T.StructType([T.StructField("StatusId", T.LongType()), T.StructField("UserId", T.LongType())])

STATUS_SCHEMA_JSON = connect_schema(STATUS_PAYLOAD, name="feed.connect.Status", logical={"CreatedAt": "feed.connect.Timestamp"})
STATUS_KEY_SCHEMA_JSON = connect_schema(STATUS_KEY, name="feed.connect.StatusKey")
DELETE_SCHEMA_JSON = connect_schema(DELETE_PAYLOAD, name="feed.connect.StatusDeletion")
DELETE_KEY_SCHEMA_JSON = connect_schema(STATUS_KEY, name="feed.connect.StatusDeletionKey")

# Text form of a status's creation time, e.g. "Sun Mar 01 00:12:30 +0000 2026"
# (the weekday is dropped before parsing).
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def with_payload(records: DataFrame) -> DataFrame:
    """Records plus ``_p``, the payload of a valid envelope (parsed once)."""
    parsed = with_parsed(records, "value", "_env")
    return parsed.select("*", payload(F.col("value"), F.col("_env")).alias("_p")).drop("_env")


def envelope_rejects(records: DataFrame) -> DataFrame:
    """Messages without a valid envelope (null value or payload, bare
    payload, malformed JSON)."""
    return with_payload(records).where(F.col("_p").isNull()).drop("_p")


def payload_columns(p: Column) -> list[Column]:
    """Typed status columns of a status payload as a variant."""
    return [
        F.try_variant_get(p, "$.Id", "bigint").alias("id"),
        F.timestamp_millis(F.try_variant_get(p, "$.CreatedAt", "bigint")).alias("created_at"),
        F.try_variant_get(p, "$.Text", "string").alias("text"),
        F.try_variant_get(p, "$.Lang", "string").alias("lang"),
        F.try_variant_get(p, "$.RetweetCount", "int").alias("retweet_count"),
        F.try_variant_get(p, "$.User.Id", "bigint").alias("user_id"),
        F.try_variant_get(p, "$.User.ScreenName", "string").alias("screen_name"),
        F.try_variant_get(p, "$.User.FollowersCount", "int").alias("followers"),
        F.try_variant_get(p, "$.Hashtags", "array<string>").alias("hashtags"),
    ]


def unwrap_statuses(records: DataFrame) -> DataFrame:
    """Typed status columns from valid status envelopes."""
    p = F.col("_p")
    return with_payload(records).where(p.isNotNull()).select("partition", "offset", *payload_columns(p))


def unwrap_deletes(records: DataFrame) -> DataFrame:
    """Ids of deleted statuses and their authors from delete envelopes."""
    p = F.col("_p")
    return with_payload(records).where(p.isNotNull()).select(
        "partition",
        "offset",
        F.try_variant_get(p, "$.StatusId", "bigint").alias("status_id"),
        F.try_variant_get(p, "$.UserId", "bigint").alias("user_id"),
    )


def created_at(text: Column) -> Column:
    """The instant of a feed's date text such as ``Sun Mar 01 00:12:30 +0000 2026``
    (the weekday is not read); null when it is not of that form."""
    return F.try_to_timestamp(text.substr(F.lit(5), F.length(text)), F.lit(CREATED_AT_PATTERN))


def hashtags(parsed: Column) -> Column:
    """A raw status's hashtags in order; each is an object with a text, or just the text."""
    tags = F.try_variant_get(parsed, "$.entities.hashtags", "array<variant>")
    return F.transform(tags, lambda tag: F.coalesce(string_field(tag, "$.text"), string_field(tag, "$")))


def status_payload(fields: DataFrame) -> DataFrame:
    """The connector's status payload built from a raw status."""
    v = F.col("_v")
    created = created_at(F.try_variant_get(v, "$.created_at", "string"))
    created_ms = F.coalesce(F.unix_millis(created), F.try_variant_get(v, "$.timestamp_ms", "bigint"))
    body = F.struct(
        created_ms.alias("CreatedAt"),
        F.try_variant_get(v, "$.id", "bigint").alias("Id"),
        F.col("text").alias("Text"),
        F.try_variant_get(v, "$.lang", "string").alias("Lang"),
        F.try_variant_get(v, "$.retweet_count", "int").alias("RetweetCount"),
        F.when(
            F.startswith(json_type(field(v, "$.user")), F.lit("OBJECT")),
            F.struct(
                F.try_variant_get(v, "$.user.id", "bigint").alias("Id"),
                F.try_variant_get(v, "$.user.screen_name", "string").alias("ScreenName"),
                F.col("followers").try_cast("int").alias("FollowersCount"),
            ),
        ).alias("User"),
        hashtags(v).alias("Hashtags"),
    )
    return fields.select("*", body.alias("_payload"))


def connector_records(
    fields: DataFrame, terms: DataFrame, status_topic: str, delete_topic: str, process_deletes: bool
) -> DataFrame:
    """What the connector writes: keyword-matched statuses as status
    envelopes, and (when configured) delete notices as delete envelopes."""
    statuses = status_payload(keyword_matches(fields, terms)).select(
        wrap(F.struct(F.col("_payload.Id").alias("Id")), STATUS_KEY_SCHEMA_JSON).alias("key"),
        wrap(F.col("_payload"), STATUS_SCHEMA_JSON).alias("value"),
        F.lit(status_topic).alias("topic"),
        "partition",
        "offset",
        "timestamp",
    )
    if not process_deletes:
        return statuses
    v = F.col("_v")
    deleted = F.struct(
        F.try_variant_get(v, "$.delete.status.id", "bigint").alias("StatusId"),
        F.try_variant_get(v, "$.delete.status.user_id", "bigint").alias("UserId"),
    )
    deletes = fields.where(F.col("is_delete")).select(
        wrap(F.struct(deleted.StatusId.alias("Id")), DELETE_KEY_SCHEMA_JSON).alias("key"),
        wrap(deleted, DELETE_SCHEMA_JSON).alias("value"),
        F.lit(delete_topic).alias("topic"),
        "partition",
        "offset",
        "timestamp",
    )
    return statuses.unionByName(deletes)


# Jobs -----------------------------------------------------------------------


def read_envelopes(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Messages of one connector topic, copies included (the topic predicate
    reaches the Parquet scan)."""
    return read_topic_table(spark, tables_dir, ENVELOPES_TABLE).where(F.col("topic") == topic)


def _once(df: DataFrame, topic: str) -> DataFrame:
    """One row per record of an unwrapped topic: the narrow unwrapped rows,
    not the envelopes, travel through the de-duplication shuffle."""
    return df.withColumn("topic", F.lit(topic)).dropDuplicates(["topic", "partition", "offset"]).drop("topic")


def envelope_unwrap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unwrap status envelopes; invalid messages go to a reject table."""
    run = new_run_dir(spark, "envelope_unwrap")
    records = read_envelopes(spark, tables_dir, STATUS_TOPIC)
    write_table(distinct_records(envelope_rejects(records)), f"{run}/rejects")
    write_table(_once(unwrap_statuses(records), STATUS_TOPIC), f"{run}/statuses")
    return spark.read.parquet(f"{run}/statuses")


def connector_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of deleted statuses and their authors from the connector delete topic."""
    return _once(unwrap_deletes(read_envelopes(spark, tables_dir, DELETE_TOPIC)), DELETE_TOPIC)


def connector_ingest_job(
    spark: SparkSession,
    tables_dir: str,
    status_topic: str = STATUS_TOPIC,
    delete_topic: str = DELETE_TOPIC,
    process_deletes: bool = False,
) -> DataFrame:
    """Run the feed connector over the raw feed: each target topic goes to its
    own topic folder; return every record written."""
    run = new_run_dir(spark, "connector_ingest")
    fields = status_fields(read_tweets(spark, tables_dir))
    out = connector_records(fields, read_terms(spark, tables_dir), status_topic, delete_topic, process_deletes)
    out = distinct_records(out)
    out.write.partitionBy("topic", "partition").parquet(f"{run}/topics")
    back = spark.read.schema(
        "key string, value string, offset bigint, timestamp timestamp, topic string, partition int"
    ).parquet(f"{run}/topics")
    return back.select("key", "value", "topic", "partition", "offset", "timestamp")


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------

_ENVELOPE_PAYLOADS = r"""
WITH rec AS (SELECT DISTINCT * FROM status_envelopes WHERE topic = '{topic}'),
j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc FROM rec
), p AS (
  SELECT "partition", "offset", doc->'$.payload' AS pl FROM j
  WHERE doc IS NOT NULL AND json_exists(doc, '$.schema') AND json_type(doc, '$.payload') = 'OBJECT'
)
"""

ENVELOPE_UNWRAP_SQL = _ENVELOPE_PAYLOADS.replace("{topic}", STATUS_TOPIC) + r"""
SELECT "partition", "offset",
  (pl->>'$.Id')::BIGINT AS id,
  make_timestamp(((pl->>'$.CreatedAt')::BIGINT) * 1000) AS created_at,
  pl->>'$.Text' AS text, pl->>'$.Lang' AS lang,
  (pl->>'$.RetweetCount')::INTEGER AS retweet_count,
  (pl->>'$.User.Id')::BIGINT AS user_id, pl->>'$.User.ScreenName' AS screen_name,
  (pl->>'$.User.FollowersCount')::INTEGER AS followers,
  from_json(pl->'$.Hashtags', '["VARCHAR"]') AS hashtags
FROM p
"""

CONNECTOR_DELETES_SQL = _ENVELOPE_PAYLOADS.replace("{topic}", DELETE_TOPIC) + r"""
SELECT "partition", "offset", (pl->>'$.StatusId')::BIGINT AS status_id, (pl->>'$.UserId')::BIGINT AS user_id FROM p
"""
