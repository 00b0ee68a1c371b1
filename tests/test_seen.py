import datetime as dt
import random

from streamtables.schemas import RECORD_SCHEMA
from streamtables.streaming import groups
from streamtables.streaming.seen import BLOCK


def test_repeated_records_arrive_once_and_take_little_state(spark, scratch):
    """Offsets with and without gaps, repeated within and across batches, around the ends of blocks."""
    rng = random.Random(4)
    zone = spark.conf.get("spark.sql.session.timeZone")
    # the second of these hours happens twice in Berlin
    base = dt.datetime(2026, 10, 24, 23, 30, tzinfo=dt.timezone.utc)
    offsets = [*range(BLOCK - 900, BLOCK + 900), *rng.sample(range(3 * BLOCK, 9 * BLOCK), 700)]
    records = [
        (None if n % 7 else f"k{n}", None if n % 11 == 0 else f"v{n}", "t", n % 2, n, base + dt.timedelta(seconds=n % 7000))
        for n in offsets
    ]
    landed = []
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        for number in range(3):
            part = records[number::3] + rng.sample(records, 400)
            landed += part
            part += rng.sample(part, 200)
            spark.createDataFrame(part, RECORD_SCHEMA).repartition(3).write.parquet(f"{scratch}/landing/{number}")
            groups.consume(spark, f"{scratch}/landing/*", scratch, "g", max_files_per_trigger=2)
        got = groups.delivered(spark, scratch, ["g"]).drop("group")
        want = spark.createDataFrame(records, RECORD_SCHEMA)
        assert got.count() == len(records)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    state = spark.read.format("statestore").load(f"{scratch}/groups/g")
    assert state.count() <= 2 * 9
