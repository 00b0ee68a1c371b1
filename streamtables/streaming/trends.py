"""Trending hashtags of the live feed: the most used ones of every 24 hours.

A window of ``WINDOW_HOURS`` starts at every full UTC hour. The stream keeps each
use of a hashtag by a status once, in folders by day. A micro-batch ranks anew only
the windows that its statuses belong to, from the uses of the days around them, so
a late status corrects its windows at a cost that does not follow the whole history.
Rankings are kept by batch and the last one of a window counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.text import lowercase
from streamtables.plans.connector import created_at, hashtags
from streamtables.plans.tweets import TWEET_FIELDS_SQL, status_fields
from streamtables.session import new_run_dir
from streamtables.sinks.batches import read_batches, write_batch
from streamtables.streaming.runner import Run, run_streams, stream_topic

WINDOW_HOURS = 24
TOP = 10

# Hours and days are counted from the epoch.
_USES = "hashtag string, id string, hour bigint, day bigint"
_RANKING = "window_start timestamp, rank int, hashtag string, tweets bigint"


def hashtag_uses(records: DataFrame) -> DataFrame:
    """``hashtag, id, hour, day`` per hashtag of each status with an id and a readable date."""
    found = status_fields(records).where(F.col("is_object") & F.col("id").isNotNull())
    created = created_at(F.try_variant_get("_v", "$.created_at", "string"))
    tags = found.select(F.explode(hashtags(F.col("_v"))).alias("tag"), "id", F.unix_seconds(created).alias("second"))
    tags = tags.where((F.col("tag") != "") & F.col("second").isNotNull())
    hour = F.floor(F.col("second") / 3600)
    return tags.select(lowercase(F.col("tag")).alias("hashtag"), "id", hour.alias("hour"), F.floor(hour / 24).alias("day"))


def _windows_of(hour: Column) -> Column:
    """First hours of the windows that an hour belongs to."""
    return F.sequence(hour - (WINDOW_HOURS - 1), hour)


def rank_hashtags(uses: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` hashtags of every window by their number of different statuses."""
    spans = uses.groupBy("hashtag", "id").agg(F.collect_set("hour").alias("hours"))
    windows = F.array_distinct(F.flatten(F.transform("hours", _windows_of)))
    counts = spans.select("hashtag", F.explode(windows).alias("first")).groupBy("first", "hashtag").agg(F.count("*").alias("tweets"))
    place = F.row_number().over(Window.partitionBy("first").orderBy(F.desc("tweets"), "hashtag"))
    ranked = counts.withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_seconds(F.col("first") * 3600).alias("window_start"), "rank", "hashtag", "tweets")


def trending_hashtags(
    spark: SparkSession,
    source: str,
    work: str,
    name: str = "trending-hashtags",
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    top: int = TOP,
    after_uses: Callable[[int], None] | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run (or resume) the rankings under ``name``: ``window_start, rank, hashtag, tweets``.

    ``after_uses`` runs between a batch's two writes (a hook for failure tests)."""
    out = f"{work}/{name}"

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, f"{out}/uses", batch_id, partition_by=["day"])
        if after_uses is not None:
            after_uses(batch_id)
        uses = read_batches(session, f"{out}/uses", _USES)
        new = uses.where(F.col("batch") == batch_id)
        days = {row["day"] + near for row in new.select("day").distinct().collect() for near in (-1, 0, 1)}
        touched = new.select(F.explode(_windows_of(F.col("hour"))).alias("first")).distinct()
        touched = touched.select(F.timestamp_seconds(F.col("first") * 3600).alias("window_start"))
        ranking = rank_hashtags(uses.where(F.col("day").isin(sorted(days))), top)
        write_batch(ranking.join(touched, "window_start", "left_semi"), f"{out}/rankings", batch_id)

    uses = hashtag_uses(stream_topic(spark, source, table, max_files_per_trigger)).dropDuplicates(["hashtag", "id", "hour"])
    run_streams(spark, {f"{work}/checkpoints/{name}": uses.writeStream.foreachBatch(update)}, run)
    rankings = read_batches(spark, f"{out}/rankings", _RANKING)
    last = F.max("batch").over(Window.partitionBy("window_start"))
    return rankings.withColumn("last", last).where("batch = last").drop("batch", "last")


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rankings of the whole feed, read as a stream."""
    return trending_hashtags(spark, tables_dir, new_run_dir(spark, "trending_hashtags"), table="tweet_log")


# The same result as SQL (DuckDB dialect) over the landed tables, for the tests ----------

TRENDING_HASHTAGS_SQL = TWEET_FIELDS_SQL + r"""
, tags AS (
  SELECT id, unnest((doc->'$.entities.hashtags')::JSON[]) AS tag,
    epoch(try_strptime(doc->>'$.created_at', '%a %b %d %H:%M:%S +0000 %Y'))::BIGINT // 3600 AS hour
  FROM f WHERE id IS NOT NULL
), counted AS (
  SELECT first, hashtag, count(DISTINCT id) AS tweets FROM (
    SELECT id, lower(replace(tag->>'$', 'İ', 'i' || chr(775))) AS hashtag, unnest(range(hour - 23, hour + 1)) AS first
    FROM tags WHERE json_type(tag) = 'VARCHAR' AND tag->>'$' <> '' AND hour IS NOT NULL
  ) GROUP BY ALL
)
SELECT make_timestamp(first * 3600000000) AS window_start,
  row_number() OVER (PARTITION BY first ORDER BY tweets DESC, hashtag)::INTEGER AS rank, hashtag, tweets
FROM counted QUALIFY rank <= 10
"""
