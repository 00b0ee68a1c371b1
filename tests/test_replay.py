from collections import Counter

import pytest

from streamtables.schemas import RECORD_SCHEMA
from streamtables.sources.topic_stream import next_position
from streamtables.streaming.replay import replay_topic, replay_topic_stream_job


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_every_record_from_its_start_in_bounded_batches(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = replay_topic_stream_job(spark, folder).collect()
    log = {tuple(row) for row in spark.read.parquet(f"{folder}/txn_log.parquet").collect()}
    want = {row for row in log if row[3] != 0 or row[4] >= 15}
    assert Counter(tuple(row)[:-1] for row in rows) == Counter(want)
    sizes = Counter(row["batch"] for row in rows)
    assert max(sizes.values()) <= -(-len(want) // 10) and len(sizes) >= 10
    last = {}
    for row in sorted(rows, key=lambda row: (row["partition"], row["offset"])):
        assert row["batch"] >= last.get(row["partition"], 0)
        last[row["partition"]] = row["batch"]


def test_resumes_and_takes_in_new_files(spark, scratch):
    def land(offsets, by_partition):
        rows = [(None, f"{p}-{k}", "t", p, k, None) for p in (0, 1) for k in offsets]
        writer = spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append")
        (writer.partitionBy("partition") if by_partition else writer).parquet(f"{scratch}/topic")

    def replay(**options):
        found = replay_topic(spark, f"{scratch}/topic", {1: 4}, 6, f"{scratch}/work", **options)
        return Counter((row["partition"], row["offset"]) for row in found.collect())

    land(range(8), True)
    assert sum(replay(one_batch=True).values()) == 6
    assert sum(replay(one_batch=True).values()) == 12
    land(range(1000, 1003), True)
    want = [(0, k) for k in [*range(8), 1000, 1001, 1002]] + [(1, k) for k in [4, 5, 6, 7, 1000, 1001, 1002]]
    assert replay() == Counter(want)
    assert replay() == Counter(want)


def test_positions_share_the_limit_and_skip_gaps():
    files = [{0: (0, 9), 1: (5, 6)}, {0: (100, 199)}]
    assert next_position({}, files, 10) == {0: 8, 1: 7}
    assert next_position({0: 10, 1: 7}, files, 50) == {0: 150, 1: 7}
    assert next_position({0: 200, 1: 7}, files, 50) == {0: 200, 1: 7}
    assert next_position({}, files, 1) == {0: 1}
