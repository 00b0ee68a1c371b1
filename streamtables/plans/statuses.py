"""Statuses of two feeds in one typed table, each in its latest version.

The raw feed and the connector's envelopes carry the same statuses in different
forms. Both are read into the same columns, and the last record of an id, over
both feeds, gives its row. Neither the order of loading nor loading a record twice
changes the table. Messages that hold no status with an id are kept as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans.connector import (
    ENVELOPE_UNWRAP_SQL,
    STATUS_TOPIC,
    payload_columns,
    read_envelopes,
    status_payload,
    with_payload,
)
from streamtables.plans.tweets import TWEET_FIELDS_SQL, read_tweets, status_fields
from streamtables.schemas import RECORD_COLUMNS, RECORD_ID
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sources.records import distinct_records

STATUS_COLUMNS = [
    "id",
    "created_at",
    "text",
    "lang",
    "retweet_count",
    "user_id",
    "screen_name",
    "followers",
    "hashtags",
]


def raw_statuses(records: DataFrame) -> DataFrame:
    """Records of the raw feed with their typed ``status``; delete notices are left out."""
    fields = status_payload(status_fields(records).where(~F.col("is_delete")))
    p = F.col("_payload")
    values = [
        p.Id,
        F.timestamp_millis(p.CreatedAt),
        p.Text,
        p.Lang,
        p.RetweetCount,
        p.User.Id,
        p.User.ScreenName,
        p.User.FollowersCount,
        p.Hashtags,
    ]
    status = F.struct(*[value.alias(name) for value, name in zip(values, STATUS_COLUMNS)])
    return fields.select(*RECORD_COLUMNS, F.when(F.col("is_object"), status).alias("status"))


def envelope_statuses(records: DataFrame) -> DataFrame:
    """Records of the connector's status topic with their typed ``status``."""
    return with_payload(records).select(*RECORD_COLUMNS, F.struct(*payload_columns(F.col("_p"))).alias("status"))


def latest_statuses(found: DataFrame) -> DataFrame:
    """One row per status id, all of it from the last record; ``feed`` is that record's topic.

    Versions are reduced in every task before the shuffle, so a status that is
    sent again and again costs one row per task."""
    last = F.max_by(F.struct("status", F.col("topic").alias("feed")), F.struct("timestamp", *RECORD_ID))
    latest = found.where("status.id is not null").groupBy(F.col("status.id").alias("id")).agg(last.alias("last"))
    return latest.select("last.status.*", "last.feed")


def unified_statuses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of both feeds' statuses and the messages without one; the table."""
    run = new_run_dir(spark, "unified_statuses")
    found = raw_statuses(read_tweets(spark, tables_dir)).unionByName(
        envelope_statuses(read_envelopes(spark, tables_dir, STATUS_TOPIC))
    )
    write_table(distinct_records(found.where("status.id is null").select(*RECORD_COLUMNS)), f"{run}/rejects")
    return read_table(spark, write_table(latest_statuses(found), f"{run}/statuses"))


# The same result as SQL (DuckDB dialect) over the landed tables, for the tests ----------

UNIFIED_STATUSES_SQL = f"""
WITH raw AS ({TWEET_FIELDS_SQL}
  SELECT try_cast(doc->>'$.id' AS BIGINT) AS id,
    coalesce(try_strptime(doc->>'$.created_at', '%a %b %d %H:%M:%S +0000 %Y'),
      make_timestamp(try_cast(doc->>'$.timestamp_ms' AS BIGINT) * 1000)) AS created_at,
    CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc->>'$.text' END AS text, doc->>'$.lang' AS lang,
    try_cast(doc->>'$.retweet_count' AS INTEGER) AS retweet_count, try_cast(doc->>'$.user.id' AS BIGINT) AS user_id,
    doc->>'$.user.screen_name' AS screen_name,
    CASE WHEN json_type(doc, '$.user') = 'OBJECT' THEN try_cast(followers AS INTEGER) END AS followers,
    from_json(doc->'$.entities.hashtags', '["VARCHAR"]') AS hashtags, topic, "partition", "offset", "timestamp"
  FROM s WHERE doc IS NOT NULL AND NOT is_delete
), enveloped AS (
  SELECT u.* EXCLUDE ("partition", "offset"), r.topic, r."partition", r."offset", r."timestamp"
  FROM ({ENVELOPE_UNWRAP_SQL}) u
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM status_envelopes WHERE topic = '{STATUS_TOPIC}') r
  USING ("partition", "offset")
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS place
  FROM (SELECT * FROM raw UNION ALL BY NAME SELECT * FROM enveloped) WHERE id IS NOT NULL
)
SELECT id, created_at, text, lang, retweet_count, user_id, screen_name, followers, hashtags, topic AS feed
FROM ranked WHERE place = 1
"""
