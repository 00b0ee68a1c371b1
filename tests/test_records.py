import datetime as dt

from streamtables.operators.observe import peek
from streamtables.plans import records as rc
from streamtables.sources.records import take_from_offset
from tests.oracle import assert_same

RECORD_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def test_scan_records(spark, mid_dir):
    assert_same(rc.scan_records_job(spark, mid_dir), mid_dir, rc.SCAN_RECORDS_SQL)


def test_scan_records_odd(spark, odd_dir):
    assert_same(rc.scan_records_job(spark, odd_dir), odd_dir, rc.SCAN_RECORDS_SQL)


def test_seek_partition(spark, mid_dir):
    df = rc.seek_partition_job(spark, mid_dir)
    assert_same(df, mid_dir, rc.SEEK_PARTITION_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(partition,0)" in plan


def test_take_from_offset(spark, mid_dir):
    assert_same(rc.take_from_offset_job(spark, mid_dir), mid_dir, rc.TAKE_FROM_OFFSET_SQL)


def test_take_with_gaps_and_few_records(spark):
    # made-up records of one partition with gaps and a copy
    ts = dt.datetime(2026, 3, 1)
    rows = [(None, str(o), "t", 0, o, ts) for o in (3, 16, 16, 17, 25, 29, 34, 40)] + [(None, "x", "t", 1, 20, ts)]
    df = spark.createDataFrame(rows, RECORD_DDL)
    got = [(r["pos"], r["offset"]) for r in take_from_offset(df, 0, 15, 5).orderBy("pos").collect()]
    assert got == [(1, 16), (2, 17), (3, 25), (4, 29), (5, 34)]
    assert take_from_offset(df, 0, 35, 5).count() == 1


def test_count_by_key(spark, mid_dir):
    assert_same(rc.count_by_key_job(spark, mid_dir), mid_dir, rc.COUNT_BY_KEY_SQL)


def test_latest_by_key(spark, mid_dir):
    assert_same(rc.latest_by_key_job(spark, mid_dir), mid_dir, rc.LATEST_BY_KEY_SQL)


def test_latest_by_key_deletes(spark):
    ts = dt.datetime(2026, 3, 1)
    rows = [("a", "1", "t", 0, 1, ts), ("a", None, "t", 0, 2, ts), ("b", None, "t", 0, 3, ts), ("b", "2", "t", 0, 4, ts)]
    df = spark.createDataFrame(rows, RECORD_DDL)
    from streamtables.operators.aggregates import latest_by_key

    assert [(r["key"], r["value"]) for r in latest_by_key(df).collect()] == [("b", "2")]


def test_peek_metrics(spark, mid_dir):
    assert_same(rc.peek_metrics_job(spark, mid_dir), mid_dir, rc.PEEK_METRICS_SQL)


def test_peek_passes_rows_unchanged(spark, mid_dir):
    records = spark.read.parquet(f"{mid_dir}/vote_log.parquet")
    passed, observation = peek(records)
    assert passed.exceptAll(records).count() == 0
    assert observation.get["records"] == records.count()


def test_publish_records(spark, mid_dir):
    assert_same(rc.publish_records_job(spark, mid_dir), mid_dir, rc.PUBLISH_RECORDS_SQL)


def test_publish_records_gzip(spark, mid_dir):
    df = rc.publish_records_job(spark, mid_dir, compression="gzip")
    assert df.count() > 0


def test_delivery_report(spark, mid_dir):
    assert_same(rc.delivery_report_job(spark, mid_dir), mid_dir, rc.DELIVERY_REPORT_SQL)


def test_publish_by_key(spark, mid_dir):
    report = rc.publish_by_key_job(spark, mid_dir)
    counts = {r["key"]: r["count"] for r in rc.count_by_key_job(spark, mid_dir).collect()}
    rows = report.collect()
    assert len(rows) == len(counts)
    for r in rows:
        assert r["partitions"] == 1 and r["ordered"] is True and r["records"] == counts[r["key"]]


def test_order_check_detects_disorder(spark):
    rows = [("a", 0, 1, 0, 5), ("a", 0, 2, 0, 4), ("b", 1, 1, 0, 1), ("b", 1, 9, 1, 0)]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, source_partition int, source_offset bigint")
    got = {r["key"]: r["ordered"] for r in rc.key_order_report(df, chunk_offsets=1).collect()}
    assert got == {"a": False, "b": True}
