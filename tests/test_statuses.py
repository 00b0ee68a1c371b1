import datetime as dt
import json
import os

import pytest

from streamtables.plans.statuses import UNIFIED_STATUSES_SQL, envelope_statuses, latest_statuses, raw_statuses, unified_statuses_job
from tests.oracle import assert_same

DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def record(value, topic, offset, minute):
    """A made-up message."""
    text = value if value is None or isinstance(value, str) else json.dumps(value)
    return (None, text, topic, 0, offset, dt.datetime(2026, 3, 1, 0, minute))


def test_last_record_of_either_feed_gives_the_row(spark):
    raw = [
        record({"id": 1, "text": "old", "lang": "en", "entities": {"hashtags": ["a", {"text": "b"}]}}, "raw", 0, 1),
        record({"id": 2, "text": "two", "user": {"id": 9, "followers_count": "12"}}, "raw", 1, 5),
        record({"id": 3, "timestamp_ms": "1000", "entities": {"hashtags": ["a", {"text": "b"}]}}, "raw", 2, 5),
        record({"id": 3, "timestamp_ms": "1000", "entities": {"hashtags": ["a", {"text": "b"}]}}, "raw", 2, 5),
        record({"delete": {"status": {"id": 1}}}, "raw", 3, 9),
        record("[1]", "raw", 4, 9),
        record(None, "raw", 5, 9),
    ]
    enveloped = [
        record({"schema": {}, "payload": {"Id": 1, "Text": "new"}}, "connect", 0, 2),
        record({"schema": {}, "payload": {"Id": 2, "Text": "older"}}, "connect", 1, 4),
        record({"Id": 4}, "connect", 2, 4),
    ]
    one = raw_statuses(spark.createDataFrame(raw, DDL))
    two = envelope_statuses(spark.createDataFrame(enveloped, DDL))
    for found in (one.unionByName(two), two.unionByName(one).unionByName(two)):
        rows = {row["id"]: row for row in latest_statuses(found).collect()}
        assert sorted(rows) == [1, 2, 3]
        assert (rows[1]["text"], rows[1]["lang"], rows[1]["feed"]) == ("new", None, "connect")
        assert (rows[2]["text"], rows[2]["followers"], rows[2]["user_id"], rows[2]["feed"]) == ("two", 12, 9, "raw")
        assert (rows[3]["hashtags"], rows[3]["created_at"]) == (["a", "b"], dt.datetime(1970, 1, 1, 0, 0, 1))
    assert one.where("status.id is null").count() == 2 and two.where("status.id is null").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_equals_its_sql(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    assert_same(unified_statuses_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", UNIFIED_STATUSES_SQL)
