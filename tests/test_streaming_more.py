import os
import re

from pyspark.sql import functions as F

from streamtables.operators.aggregates import latest_by_key
from streamtables.plans import favourite_color as fc
from streamtables.plans import tweets as tw
from streamtables.sinks.batches import read_batches
from streamtables.sinks.documents import compact, read_documents
from streamtables.streaming import favourite_color as sfc
from streamtables.streaming import groups
from streamtables.streaming import ingest
from streamtables.streaming import tweets as stw
from tests.streams import chunk_frames, glob_of, land


def _rows(df, cols=None):
    return {tuple(r) for r in (df.select(*cols) if cols else df).collect()}


def test_favourite_color_stream_equals_batch(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    result = None
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/vote_log.parquet")):
        land(frame, landing, i)
        result = sfc.favourite_color_stream(spark, glob_of(landing), work, max_files_per_trigger=1)
    assert _rows(result) == _rows(fc.favourite_color_job(spark, mid_dir))


def test_favourite_color_stream_late_vote_arriving_later(spark, scratch):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    ddl = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    # made-up votes: the blue vote is older than the red one but lands later
    first = [(None, "ann,red", "v", 0, 5, base + dt.timedelta(hours=2)), (None, "bo,green", "v", 0, 6, base)]
    second = [(None, "ann,blue", "v", 1, 1, base + dt.timedelta(hours=1)), (None, "ann,red", "v", 0, 5, base + dt.timedelta(hours=2))]
    spark.createDataFrame(first, ddl).write.parquet(os.path.join(landing, "chunk0000"))
    sfc.favourite_color_stream(spark, glob_of(landing), work)
    spark.createDataFrame(second, ddl).write.parquet(os.path.join(landing, "chunk0001"))
    got = _rows(sfc.favourite_color_stream(spark, glob_of(landing), work))
    assert got == {("red", 1), ("green", 1), ("blue", 0)}


def test_stage_through(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    result = None
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/vote_log.parquet")):
        land(frame, landing, i)
        result = sfc.stage_through(spark, glob_of(landing), work, max_files_per_trigger=1)
    rows = [tuple(r) for r in result.collect()]
    votes = fc.valid_votes(fc.read_votes(spark, mid_dir))
    want = _rows(votes, ["user", "color", "partition", "offset"])
    assert len(rows) == len(set(rows)) and set(rows) == want
    topic = read_batches(spark, f"{work}/staged-votes/topic", sfc.STAGED_SCHEMA)
    order = {}
    for vote in sorted(topic.collect(), key=lambda v: (v["partition"], v["offset"])):
        order.setdefault((vote["batch"], vote["key"]), []).append(
            (vote["timestamp"], vote["source_partition"], vote["source_offset"])
        )
    assert all(votes == sorted(votes) for votes in order.values()) and max(map(len, order.values())) > 2
    per_user = topic.groupBy("key").agg(F.count_distinct("partition").alias("p"))
    assert per_user.where("p > 1").count() == 0


def test_popular_tweets_stream(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    result = None
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/tweet_log.parquet")):
        land(frame, landing, i)
        result = stw.popular_tweets_stream(spark, glob_of(landing), work, max_files_per_trigger=1)
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _rows(tw.popular_tweets_job(spark, mid_dir))


def test_upsert_documents_stream_any_split(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    frames = chunk_frames(spark, f"{mid_dir}/tweet_log.parquet", chunks=4)
    result = None
    for i in (0, 2, 1, 3):
        land(frames[i], landing, i)
        result = stw.upsert_documents_stream(spark, glob_of(landing), work, group="g1", max_files_per_trigger=1)
    assert _rows(result) == _rows(tw.upsert_documents_job(spark, mid_dir))


def test_index_tweets_stream(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    result = None
    terms = tw.read_terms(spark, mid_dir)
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/tweet_log.parquet")):
        land(frame, landing, i)
        result = stw.index_tweets_stream(spark, glob_of(landing), terms, work, max_files_per_trigger=1)
    assert _rows(result) == _rows(tw.index_tweets_job(spark, mid_dir))


def test_consumer_groups_resume(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    frames = chunk_frames(spark, f"{mid_dir}/txn_log.parquet")
    land(frames[0], landing, 0)
    groups.consume(spark, glob_of(landing), work, "g1")
    land(frames[1], landing, 1)
    groups.consume(spark, glob_of(landing), work, "g1")
    groups.consume(spark, glob_of(landing), work, "g2")
    land(frames[2], landing, 2)
    groups.consume(spark, glob_of(landing), work, "g1")
    groups.consume(spark, glob_of(landing), work, "g2")
    groups.consume(spark, glob_of(landing), work, "g2")
    out = groups.delivered(spark, work, ["g1", "g2"])
    want = _rows(spark.read.parquet(f"{mid_dir}/txn_log.parquet").dropDuplicates(["topic", "partition", "offset"]))
    for g in ("g1", "g2"):
        rows = [tuple(r) for r in out.where(F.col("group") == g).drop("group").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_ingest_statuses(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    values = (
        spark.read.parquet(f"{mid_dir}/tweet_log.parquet")
        .dropDuplicates(["topic", "partition", "offset"])
        .where("value is not null and value <> ''")
    )
    values.repartitionByRange(3, "offset").sortWithinPartitions("offset").select("value").write.text(landing)
    got = ingest.ingest_statuses(spark, landing, work, max_files_per_trigger=1)
    assert got.where("key is not null").count() == 0
    from collections import Counter

    assert Counter(r["value"] for r in got.collect()) == Counter(r["value"] for r in values.collect())
    assert got.dropDuplicates(["partition", "offset"]).count() == got.count()


def test_stage_through_matches_sql(spark, mid_dir, scratch):
    from tests.oracle import assert_same

    assert_same(sfc.stage_through(spark, mid_dir, os.path.join(scratch, "work"), table="vote_log"), mid_dir, sfc.STAGE_THROUGH_SQL)


def test_colour_counts_sum_to_voters_after_every_batch(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    frames = chunk_frames(spark, f"{mid_dir}/vote_log.parquet")
    for i, frame in enumerate(frames):
        land(frame, landing, i)
    sfc.favourite_color_stream(spark, glob_of(landing), work, max_files_per_trigger=1)
    changes = read_batches(spark, f"{work}/favourite_color/changelog", sfc.COUNT_SCHEMA).collect()
    batches = sorted({r["batch"] for r in changes})
    assert len(batches) == len(frames)
    seen = None
    for b, frame in zip(batches, frames):
        seen = frame if seen is None else seen.unionByName(frame)
        latest = {}
        for r in sorted((r for r in changes if r["batch"] <= b), key=lambda r: r["batch"]):
            latest[r["color"]] = r["count"]
        voters = fc.valid_votes(fc.parse_votes(seen)).select("user").distinct().count()
        assert sum(latest.values()) == voters


def test_the_staged_topic_read_as_a_table_gives_current_votes(spark, mid_dir, scratch):
    sfc.stage_through(spark, mid_dir, scratch, table="vote_log")
    topic = read_batches(spark, f"{scratch}/staged-votes/topic", sfc.STAGED_SCHEMA).drop("batch")
    held = {r["key"]: r["value"] for r in latest_by_key(topic).collect()}
    assert held == {r["user"]: r["color"] for r in fc.current_votes_job(spark, mid_dir).collect()}


def test_a_late_consumer_group_gets_the_same_documents(spark, mid_dir, scratch):
    want = _rows(tw.upsert_documents_job(spark, mid_dir))
    for group in ("g1", "g2"):
        assert _rows(stw.upsert_documents_stream(spark, mid_dir, scratch, group=group, table="tweet_log")) == want


def test_readers_use_the_snapshot_and_later_batches(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    table = f"{work}/g/documents"
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/tweet_log.parquet")):
        land(frame, landing, i)
        before = _rows(stw.upsert_documents_stream(spark, glob_of(landing), work, group="g"))
        if i < 2:
            assert compact(spark, table) == i
            assert _rows(read_documents(spark, table)) == before
    plan = read_documents(spark, table)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"batch#\d+L > 1\)", plan) and re.search(rf"batch#\d+L > {(1 << 20) - 1}\)", plan)
    assert before == _rows(tw.upsert_documents_job(spark, mid_dir))


def test_a_hot_voter_in_many_frames(spark, scratch):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    # made-up votes: one user casts nearly all of them, and the last by time is green
    rows = [(None, f"ann,{('red', 'blue')[n % 2]}", "v", n % 3, n, base + dt.timedelta(seconds=n * 37 % 9001)) for n in range(25_000)]
    rows += [(None, "ann,green", "v", 0, 30_000, base + dt.timedelta(days=1)), (None, "bo,red", "v", 0, 30_001, base)]
    ddl = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    spark.createDataFrame(rows, ddl).write.parquet(f"{scratch}/landing/chunk0000")
    got = _rows(sfc.favourite_color_stream(spark, f"{scratch}/landing/*", f"{scratch}/work"))
    assert got == {("green", 1), ("red", 1), ("blue", 0)}


def test_landed_offsets_count_lines_without_gaps(spark, scratch):
    lines = spark.range(0, 1000, 1, 7).selectExpr("cast(id as string) value")
    numbered = [(int(r["value"]), r["number"]) for r in ingest.numbered_lines(lines.where("value % 3 > 0")).collect()]
    assert [number for _, number in sorted(numbered)] == list(range(len(numbered)))
