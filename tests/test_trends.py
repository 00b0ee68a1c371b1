import datetime as dt
import json
import os

import pytest

from streamtables.streaming.trends import TRENDING_HASHTAGS_SQL, trending_hashtags, trending_hashtags_job
from tests.oracle import assert_same

DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def status(offset, number, date, *tags):
    """A made-up status."""
    value = json.dumps({"id_str": str(number), "created_at": date, "entities": {"hashtags": tags}})
    return (None, value, "t", 0, offset, dt.datetime(2026, 3, 1))


def test_late_statuses_correct_their_windows_also_after_a_failure(spark, scratch):
    def land(number, *rows):
        spark.createDataFrame(list(rows), DDL).coalesce(1).write.parquet(f"{scratch}/landing/{number}")

    def ranking(start, **options):
        rows = trending_hashtags(spark, f"{scratch}/landing/*", scratch, **options)
        rows = rows.where(f"window_start = timestamp'{start}'").orderBy("rank").collect()
        return [(row["rank"], row["hashtag"], row["tweets"]) for row in rows]

    def fail(batch_id):
        raise RuntimeError("made to fail")

    early, late = "Mon Mar 02 10:15:00 +0000 2026", "Tue Mar 03 09:59:59 +0000 2026"
    land(0, status(1, 1, early, "b", "B", ""), status(2, 2, early, "a"), status(3, 3, "some day", "c"))
    assert ranking("2026-03-02 10:00:00") == [(1, "a", 1), (2, "b", 1)]
    land(1, status(4, 1, late, "b"), status(5, 4, late, "b"), status(1, 1, early, "b", "B", ""))
    with pytest.raises(Exception, match="made to fail"):
        ranking("2026-03-02 10:00:00", after_uses=fail)
    assert ranking("2026-03-02 10:00:00") == [(1, "b", 2), (2, "a", 1)]
    assert ranking("2026-03-02 11:00:00") == [(1, "b", 2)]
    assert ranking("2026-03-01 11:00:00") == [(1, "a", 1), (2, "b", 1)]
    assert ranking("2026-03-01 10:00:00") == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rankings_equal_their_sql(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    assert_same(trending_hashtags_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", TRENDING_HASHTAGS_SQL)
