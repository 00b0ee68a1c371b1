"""Who mentions which tracked keyword, per day, from the tweet index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.json import string_field, with_parsed
from streamtables.functions.keywords import anchor, anchors, matches_term
from streamtables.functions.time import utc_day
from streamtables.plans.connector import created_at
from streamtables.plans.tweets import active_terms, index_tweets_job, read_terms


def keyword_mentions(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, day, tweets, authors`` over an index's documents (id, doc).

    A document counts for every term that its text mentions, on the UTC day it
    was created (null when it does not say). Documents without an author count
    as tweets only."""
    doc = with_parsed(documents, "doc", "_v").select(
        "id",
        string_field(F.col("_v"), "$.text").alias("text"),
        utc_day(created_at(F.try_variant_get("_v", "$.created_at", "string"))).alias("day"),
        string_field(F.col("_v"), "$.user.id_str").alias("author"),
    )
    anchored = active_terms(terms).select("term", anchor(F.col("term")).alias("_anchor"))
    places = doc.select("*", F.explode(anchors(F.col("text"))).alias("_anchor")).join(anchored, "_anchor")
    mentions = places.where(matches_term(F.col("text"), F.col("term")))
    return mentions.groupBy("term", "day").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("author").alias("authors")
    )


def keyword_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the feed, then report mentions from the index read back."""
    return keyword_mentions(index_tweets_job(spark, tables_dir), read_terms(spark, tables_dir))
