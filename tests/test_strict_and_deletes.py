import os

import pytest

from streamtables.plans import connector, strict
from streamtables.plans import tweets as tw
from streamtables.schemas import RECORD_SCHEMA
from streamtables.sinks.documents import compact, delete_documents, last_snapshot, read_documents, upsert_batch
from streamtables.streaming.connector import connector_ingest_stream
from tests.streams import chunk_frames, glob_of, land


def test_a_strict_job_publishes_all_or_nothing(spark, scratch):
    result = spark.range(3)
    bad = spark.createDataFrame([("t", 1, 7, "bad_json"), ("t", 1, 7, "bad_json")], "topic string, partition int, offset bigint, reason string")
    with pytest.raises(strict.RejectedRecordError, match="1 records rejected.*topic t, partition 1, offset 7: bad_json"):
        strict.publish_strictly("job", strict.Outcome(result, bad), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
    strict.publish_strictly("job", strict.Outcome(result, bad.limit(0)), f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_strict_jobs_fail_exactly_where_records_are_rejected(spark, mid_dir):
    rows = strict.strict_jobs(spark, mid_dir).collect()
    assert [r["job"] for r in rows] == ["bank_balance", "favourite_color", "word_count", "index_tweets"]
    assert all(r["failed"] == (r["rejected"] > 0) == (r["published"] == 0) for r in rows)
    assert rows[0]["failed"]


def test_deleted_documents_stay_deleted(spark, scratch):
    def batch(*ids):
        rows = [(name, f"doc {name}", None, 0, offset) for offset, name in enumerate(ids)]
        return spark.createDataFrame(rows, "id string, value string, timestamp timestamp, partition int, offset bigint")

    ids = lambda: sorted(r["id"] for r in read_documents(spark, scratch).collect())
    upsert_batch(batch("a", "b", "c"), scratch, 0)
    compact(spark, scratch)
    delete_documents(batch("b", "z"), scratch, 0)
    assert ids() == ["a", "c"]
    compact(spark, scratch)
    upsert_batch(batch("b", "d", "z"), scratch, 1)
    assert ids() == ["a", "c", "d"]
    compact(spark, scratch)
    number, _ = last_snapshot(spark, scratch)
    stored = spark.read.parquet(f"{scratch}/snapshots/data/batch={number}")
    assert sorted(r["id"] for r in stored.collect()) == ["a", "c", "d"]


def test_connector_stream_writes_each_match_once(spark, mid_dir, scratch):
    terms = tw.read_terms(spark, mid_dir)
    frames = chunk_frames(spark, f"{mid_dir}/tweet_log.parquet")
    for i, frame in enumerate([*frames, frames[0]]):  # the log repeats its first part
        land(frame, f"{scratch}/landing", i)
        topic = connector_ingest_stream(spark, glob_of(f"{scratch}/landing"), terms, f"{scratch}/work")
    got = sorted((r["partition"], r["offset"], r["id"], r["text"]) for r in topic.collect())
    batch = connector.connector_ingest_job(spark, mid_dir).select(*RECORD_SCHEMA.names)
    want = sorted((r["partition"], r["offset"], r["id"], r["text"]) for r in connector.unwrap_statuses(batch).collect())
    assert got == want and got
