"""Jobs over the raw tweet feed: follower filter, keyword filter, routing,
document index and the connector that forwards statuses as envelopes.

Every raw message is parsed once into a ``VARIANT``. ``id`` is the top-level
``id_str`` when it is a JSON string; ``followers`` is ``user.followers_count``
read leniently (see ``followers_count``); a delete notice is an object with a
top-level ``delete`` object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.json import (
    followers_count,
    is_delete_notice,
    is_json_object,
    string_field,
    with_parsed,
)
from streamtables.functions.keywords import anchor, anchors, matches_term, normalize_term
from streamtables.operators.transforms import filter_threshold
from streamtables.session import new_run_dir
from streamtables.sinks.buckets import DocumentBuckets
from streamtables.sinks.documents import read_documents, upsert_batch
from streamtables.sinks.tables import read_table, write_table
from streamtables.sinks.topics import publish_records, read_topic
from streamtables.sources.records import distinct_records, read_topic_table

TWEETS_TABLE = "tweet_log"
TERMS_TABLE = "track_terms"

# Default follower threshold of the popular-tweets filter (strictly above).
FOLLOWER_THRESHOLD = 1000


def status_fields(records: DataFrame) -> DataFrame:
    """Records with ``_v`` (parsed value), ``id``, ``followers``,
    ``is_delete`` and ``is_object``."""
    parsed = with_parsed(records)
    return parsed.select(
        "*",
        string_field(F.col("_v"), "$.id_str").alias("id"),
        followers_count(F.col("_v")).alias("followers"),
        F.coalesce(is_delete_notice(F.col("value"), F.col("_v")), F.lit(False)).alias("is_delete"),
        F.coalesce(is_json_object(F.col("value"), F.col("_v")), F.lit(False)).alias("is_object"),
        string_field(F.col("_v"), "$.text").alias("text"),
    )


def deleted_ids(parsed: str = "_v") -> Column:
    """The status id that a delete notice names, if it is a string."""
    return string_field(F.col(parsed), "$.delete.status.id_str")


def popular_tweets(records: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Records whose author has more than ``threshold`` followers."""
    fields = status_fields(records)
    return filter_threshold(fields, F.col("followers"), threshold).drop(
        "_v", "id", "followers", "is_delete", "is_object", "text"
    )


def active_terms(terms: DataFrame) -> DataFrame:
    """Distinct normalised terms of the active rows."""
    return (
        terms.where(F.col("active"))
        .select(normalize_term(F.col("term")).alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )


def keyword_matches(fields: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``fields`` (from ``status_fields``) whose text mentions a term.

    Any number of terms is matched in one way, without a cross join: the
    distinct words and symbols of each text are joined to the terms' first word
    (or first symbol), and every candidate is checked with the term's own
    pattern. Spark broadcasts the terms where their measured size allows it.
    """
    anchored = active_terms(terms).select("term", anchor(F.col("term")).alias("_anchor"))
    with_text = fields.where(F.col("is_object") & F.col("text").isNotNull())
    places = with_text.select("topic", "partition", "offset", "text", F.explode(anchors(F.col("text"))).alias("_anchor"))
    hits = places.join(anchored, "_anchor").where(matches_term(F.col("text"), F.col("term")))
    return with_text.join(hits.select("topic", "partition", "offset").distinct(), ["topic", "partition", "offset"], "left_semi")


def _record_view(df: DataFrame) -> DataFrame:
    return df.select("key", "value", "partition", "offset")


def route_statuses(
    fields: DataFrame, status_topic: str, delete_topic: str, process_deletes: bool = False
) -> DataFrame:
    """Statuses to ``status_topic``; delete notices to ``delete_topic`` when
    ``process_deletes``, else nowhere; null, empty, malformed and non-object
    values are dropped."""
    target = F.when(F.col("is_delete"), F.lit(delete_topic if process_deletes else None)).when(
        F.col("is_object"), F.lit(status_topic)
    )
    routed = fields.select(target.alias("_target"), "partition", "offset", "key", "value", "timestamp")
    return routed.where(F.col("_target").isNotNull()).withColumnRenamed("_target", "topic")


# Jobs -----------------------------------------------------------------------


def read_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed, copies included: each job parses and filters where
    the data is read and de-duplicates only what it keeps."""
    return read_topic_table(spark, tables_dir, TWEETS_TABLE)


def read_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked-term table with its declared schema."""
    return spark.read.schema("term string, added_at timestamp, active boolean").parquet(
        f"{tables_dir.rstrip('/')}/{TERMS_TABLE}.parquet"
    )


def status_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw feed record: id, follower count and delete flag as the filters read them."""
    fields = status_fields(read_tweets(spark, tables_dir)).select("topic", "partition", "offset", "id", "followers", "is_delete")
    return distinct_records(fields).drop("topic")


def popular_tweets_job(
    spark: SparkSession, tables_dir: str, threshold: int = FOLLOWER_THRESHOLD, topic: str = "tweets.popular"
) -> DataFrame:
    """Append kept tweets to the filtered topic; return its records."""
    run = new_run_dir(spark, "popular_tweets")
    kept = distinct_records(popular_tweets(read_tweets(spark, tables_dir), threshold))
    publish_records(kept, f"{run}/topic", topic)
    return _record_view(read_topic(spark, f"{run}/topic"))


def filter_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed records whose text mentions an active tracked term, unchanged."""
    matched = keyword_matches(status_fields(read_tweets(spark, tables_dir)), read_terms(spark, tables_dir))
    return _record_view(distinct_records(matched.select("key", "value", "topic", "partition", "offset")))


def index_tweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert keyword-matched tweets by id into an index table; matching
    tweets without an id go to a quarantine table."""
    run = new_run_dir(spark, "index_tweets")
    matched = keyword_matches(status_fields(read_tweets(spark, tables_dir)), read_terms(spark, tables_dir))
    staged = f"{run}/matched"
    write_table(distinct_records(matched.select("key", "value", "topic", "partition", "offset", "timestamp", "id")), staged)
    matched = read_table(spark, staged)
    write_table(matched.where(F.col("id").isNull()).select("key", "value", "topic", "partition", "offset", "timestamp"), f"{run}/quarantine")
    upsert_batch(matched.where(F.col("id").isNotNull()), f"{run}/index", batch_id=0)
    return read_documents(spark, f"{run}/index")


def upsert_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every tweet under its id; records without an id are rejected."""
    run = new_run_dir(spark, "upsert_documents")
    fields = status_fields(read_tweets(spark, tables_dir)).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "id"
    )
    rejected = distinct_records(fields.where(F.col("id").isNull()).drop("id"))
    write_table(rejected, f"{run}/rejects")
    # copies share an id and a position, so the latest-per-id upsert needs no
    # separate de-duplication
    upsert_batch(fields.where(F.col("id").isNotNull()), f"{run}/documents", batch_id=0)
    return read_documents(spark, f"{run}/documents")


def lookup_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feed's documents in buckets, then fetch those that quotes and delete notices refer to."""
    fields = status_fields(read_tweets(spark, tables_dir))
    table = DocumentBuckets(spark, f"{new_run_dir(spark, 'lookup_documents')}/documents")
    table.upsert(fields.where(F.col("id").isNotNull()), batch_id=0)
    referred = F.array(string_field(F.col("_v"), "$.quoted_status.id_str"), deleted_ids())
    return table.lookup(fields.select(F.explode(referred).alias("id")))


def route_statuses_job(
    spark: SparkSession,
    tables_dir: str,
    status_topic: str = "tweets.statuses",
    delete_topic: str = "tweets.deletes",
    process_deletes: bool = False,
) -> DataFrame:
    """Write each target topic to its own folder; return the routed records."""
    run = new_run_dir(spark, "route_statuses")
    routed = route_statuses(status_fields(read_tweets(spark, tables_dir)), status_topic, delete_topic, process_deletes)
    routed = distinct_records(routed)
    routed.write.partitionBy("topic", "partition").parquet(f"{run}/topics")
    back = spark.read.schema("key string, value string, offset bigint, timestamp timestamp, topic string, partition int").parquet(f"{run}/topics")
    return back.select("topic", "partition", "offset", "key", "value")


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------

TWEET_FIELDS_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM tweet_log),
j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc FROM rec
), f AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.id_str') = 'VARCHAR' THEN doc->>'$.id_str' END AS id,
    json_type(doc, '$.user.followers_count') AS ft,
    doc->>'$.user.followers_count' AS fv,
    coalesce(json_type(doc, '$.delete') = 'OBJECT', false) AS is_delete
  FROM j
), s AS (
  SELECT *, coalesce(CASE
    WHEN ft IN ('BIGINT', 'UBIGINT') THEN try_cast(fv AS BIGINT)
    WHEN ft = 'DOUBLE' THEN try_cast(trunc(fv::DOUBLE) AS BIGINT)
    WHEN ft = 'VARCHAR' AND regexp_matches(fv, '^[+-]?[0-9]+$') THEN try_cast(fv AS BIGINT)
    WHEN ft = 'BOOLEAN' THEN CASE WHEN fv = 'true' THEN 1 ELSE 0 END
  END, 0) AS followers FROM f
)
"""

STATUS_FIELDS_SQL = TWEET_FIELDS_SQL + 'SELECT "partition", "offset", id, followers, is_delete FROM s'

POPULAR_TWEETS_SQL = TWEET_FIELDS_SQL + 'SELECT key, value, "partition", "offset" FROM s WHERE followers > 1000'

ROUTE_STATUSES_SQL = TWEET_FIELDS_SQL + """
SELECT 'tweets.statuses' AS topic, "partition", "offset", key, value FROM s WHERE doc IS NOT NULL AND NOT is_delete
"""

UPSERT_DOCUMENTS_SQL = TWEET_FIELDS_SQL + """
SELECT id, arg_max(value, ("timestamp", "partition", "offset")) AS doc FROM s WHERE id IS NOT NULL GROUP BY id
"""

LOOKUP_DOCUMENTS_SQL = TWEET_FIELDS_SQL + """
, stored AS (SELECT id, arg_max(value, ("timestamp", "partition", "offset")) AS doc FROM s WHERE id IS NOT NULL GROUP BY id),
wanted AS (
  SELECT doc->>'$.quoted_status.id_str' AS id FROM f WHERE json_type(doc, '$.quoted_status.id_str') = 'VARCHAR'
  UNION
  SELECT doc->>'$.delete.status.id_str' FROM f WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR'
)
SELECT id, doc IS NOT NULL AS found, doc FROM wanted LEFT JOIN stored USING (id)
"""
