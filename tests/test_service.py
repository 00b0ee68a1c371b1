import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from streamtables.plans import mentions
from streamtables.schemas import RECORD_SCHEMA
from streamtables.sinks.batches import read_batches
from streamtables.streaming import bank_balance as sbb
from streamtables.streaming import favourite_color as sfc
from streamtables.streaming import service

DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
BASE = dt.datetime(2026, 3, 1)


def status(number, text, followers, **more):
    """A made-up status."""
    return json.dumps({"id_str": str(number), "text": text, "user": {"followers_count": followers}} | more)


def test_the_feed_runs_until_told_to_stop_and_resumes(spark, scratch):
    terms = spark.createDataFrame([("zorb", BASE, True)], "term string, added_at timestamp, active boolean")

    def land(number, *lines):
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/landing/{number}")

    def start():
        return service.feed_service(spark, f"{scratch}/landing/*", terms, scratch)

    def stop(running):
        service.request_stop(spark, service.stop_folder(scratch))
        running.serve(0.1)

    later = status(1, "zorb again", 5000)
    land(0, status(1, "zorb", 10), status(2, "other", 5000), status(3, "a zorb", 5000))
    running = start()
    running.catch_up()
    land(1, later, status(3, "a zorb", 10), status(3, "a zorb", 1, n=2))
    stop(running)
    land(2, json.dumps({"text": "zorb without an id"}), "not json")
    running = start()
    stop(running)
    running = start()
    land(3, status(4, "ZORB!", 1000))
    running.catch_up()
    stop(running)
    got = {r["id"]: (r["doc"], r["popular"]) for r in service.feed_documents(spark, scratch).collect()}
    assert got == {"1": (later, True), "3": (status(3, "a zorb", 1, n=2), False), "4": (status(4, "ZORB!", 1000), False)}
    raw = read_batches(spark, f"{scratch}/raw", RECORD_SCHEMA)
    assert raw.count() == 9 == raw.select("offset").distinct().count()
    assert read_batches(spark, f"{scratch}/indexer/quarantine", RECORD_SCHEMA).count() == 1


def test_a_failing_query_ends_the_service_with_its_error(spark, scratch):
    spark.range(3).selectExpr("cast(id as string) value").write.text(f"{scratch}/landing/0")

    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    lines = spark.readStream.text(f"{scratch}/landing/*")
    queries = {
        f"{scratch}/a": lines.writeStream.foreachBatch(fail),
        f"{scratch}/b": lines.writeStream.format("noop"),
    }
    with pytest.raises(Exception, match="made to fail"):
        service.Service(spark, f"{scratch}/control", queries).serve(0.1)
    assert not [query for query in spark.streams.active if query.name]


def txn(key, partition, offset, amount):
    """A made-up transaction."""
    value = json.dumps({"name": key, "amount": amount, "time": "2026-03-01T00:00:00Z"})
    return (key, value, "t", partition, offset, BASE)


def test_a_backfill_of_accounts_in_several_partitions(spark, scratch):
    history = [txn("a", 0, 5, 1), txn("a", 1, 50, 10), txn("b", 1, 51, 7)]
    arriving = [txn("a", 0, 5, 1), txn("a", 0, 6, 100), txn("a", 1, 60, 1000), txn("a", 2, 1, 10_000), txn("c", 0, 7, 3)]
    spark.createDataFrame(arriving, DDL).coalesce(1).write.parquet(f"{scratch}/landing/0")
    spark.createDataFrame([txn("a", 0, 8, 5), txn("a", 1, 60, 1000)], DDL).coalesce(1).write.parquet(f"{scratch}/landing/1")
    got = sbb.backfilled_balances(spark, spark.createDataFrame(history, DDL), f"{scratch}/landing/*", scratch, max_files_per_trigger=1)
    assert {(r["key"], r["count"], r["amount"]) for r in got.collect()} == {("a", 6, 11_116), ("b", 1, 7), ("c", 1, 3)}


def test_staged_votes_have_a_folder_per_partition(spark, mid_dir, scratch):
    sfc.stage_through(spark, mid_dir, f"{scratch}/work", table="vote_log")
    topic = read_batches(spark, f"{scratch}/work/staged-votes/topic", sfc.STAGED_SCHEMA)
    user, partition = topic.select("key", "partition").first()
    own = spark.read.parquet(f"{scratch}/work/staged-votes/topic/data/batch=0/attempt=*/partition={partition}")
    assert own.where(F.col("key") == user).count() == topic.where(F.col("key") == user).count() > 0


def test_mentions_count_on_utc_days_in_any_time_zone(spark):
    doc = status(1, "zorb", 1, created_at="Sun Mar 01 00:12:30 +0000 2026")
    documents = spark.createDataFrame([("1", doc)], "id string, doc string")
    terms = spark.createDataFrame([("zorb", BASE, True)], "term string, added_at timestamp, active boolean")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert mentions.keyword_mentions(documents, terms).first()["day"] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
