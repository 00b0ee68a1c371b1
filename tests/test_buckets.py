import datetime as dt
import re

from streamtables.plans import tweets
from streamtables.sinks.buckets import DocumentBuckets
from tests.oracle import assert_same

DDL = "id string, value string, timestamp timestamp, partition int, offset bigint"
BASE = dt.datetime(2026, 3, 1)


def test_an_upsert_writes_only_the_buckets_it_touches(spark, scratch):
    table = DocumentBuckets(spark, scratch, buckets=16)
    table.upsert(spark.createDataFrame([(f"d{n}", f"first {n}", BASE, 0, n) for n in range(500)], DDL), 0)
    assert set(table.versions().values()) == {0} and len(table.versions()) == 16
    small = spark.createDataFrame([("d7", "second 7", BASE, 0, 900), ("d8", "older 8", BASE, 0, 1), ("new", "n", BASE, 0, 901)], DDL)
    for _ in range(2):  # the same batch again changes nothing
        table.upsert(small, 1)
        versions = table.versions()
        assert 1 <= sum(batch == 1 for batch in versions.values()) <= 3
        documents = dict(map(tuple, table.documents().collect()))
        assert len(documents) == 501 and documents["d7"] == "second 7" and documents["d8"] == "first 8"
    ids = spark.createDataFrame([("d7",), ("d7",), (" d7",), (None,), ("new",)], "id string")
    found = table.lookup(ids)
    assert {tuple(r) for r in found.collect()} == {("d7", True, "second 7"), (" d7", False, None), ("new", True, "n")}
    plan = table.lookup(ids.limit(1))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", plan)


def test_an_upsert_without_its_commit_is_not_seen(spark, scratch):
    table = DocumentBuckets(spark, scratch, buckets=4)
    assert table.documents().collect() == []
    table.upsert(spark.createDataFrame([("a", "1", BASE, 0, 1)], DDL), 0)
    # as left by a job that died before it committed
    spark.createDataFrame([(k,) for k in range(4)], "bucket int").write.parquet(f"{scratch}/wrote/data/batch=1/attempt=x")
    spark.createDataFrame([("x",)], "attempt string").write.mode("append").parquet(f"{scratch}/wrote/commits/batch=1")
    assert dict(map(tuple, table.documents().collect())) == {"a": "1"}
    table.upsert(spark.createDataFrame([("a", "2", BASE, 0, 2), ("b", "3", BASE, 0, 3)], DDL), 2)
    assert dict(map(tuple, table.documents().collect())) == {"a": "2", "b": "3"}


def test_documents_that_the_feed_refers_to(spark, mid_dir):
    assert_same(tweets.lookup_documents_job(spark, mid_dir), mid_dir, tweets.LOOKUP_DOCUMENTS_SQL)
