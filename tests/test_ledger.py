import datetime as dt
import json

import pytest

from streamtables.sinks.batches import read_together, write_together
from streamtables.streaming import ledger
from streamtables.streaming.ledger import ledger_progress, ledger_tables, run_ledger

DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def txn(key, offset, amount, time="2026-03-01T00:00:00Z"):
    """A made-up transaction."""
    return (key, json.dumps({"amount": amount, "time": time}), "t", 0, offset, dt.datetime(2026, 3, 1))


def seen(spark, work):
    tables = ledger_tables(spark, work)
    balances = {r["key"]: (r["count"], r["amount"]) for r in tables["balances"].collect()}
    return balances, tables["counted"].count(), {r["reason"] for r in tables["rejected"].collect()}


@pytest.mark.parametrize("table", ["balances", "counted", "rejected"])
def test_a_batch_shows_in_all_tables_or_in_none(spark, scratch, table):
    def fail(name, batch_id):
        if name == table:
            raise RuntimeError("made to fail")

    def land(number, *rows):
        spark.createDataFrame(list(rows), DDL).coalesce(1).write.parquet(f"{scratch}/landing/{number}")

    land(0, txn("a", 1, 5), txn("b", 2, 1), txn("a", 1, 5))
    run_ledger(spark, f"{scratch}/landing/*", scratch)
    first = ({"a": (1, 5), "b": (1, 1)}, 2, set())
    assert seen(spark, scratch) == first
    land(1, txn("a", 1, 5), txn("a", 3, 7), txn("c", 4, 1, time="never"))
    with pytest.raises(Exception, match="made to fail"):
        run_ledger(spark, f"{scratch}/landing/*", scratch, after_write=fail)
    assert seen(spark, scratch) == first
    run_ledger(spark, f"{scratch}/landing/*", scratch)
    assert seen(spark, scratch) == ({"a": (2, 12), "b": (1, 1)}, 3, {"bad_time"})


def test_a_batch_written_again_changes_nothing(spark, scratch):
    one, two = spark.range(3).toDF("n"), spark.range(5).toDF("n")
    assert read_together(spark, scratch, {"x": "n bigint"})["x"].count() == 0
    assert write_together({"x": one, "y": two}, scratch, 0) and not write_together({"x": two, "y": one}, scratch, 0)
    tables = read_together(spark, scratch, {"x": "n bigint", "y": "n bigint"})
    assert (tables["x"].count(), tables["y"].count()) == (3, 5)


def test_progress_continues_after_a_restart(spark, scratch):
    log = [txn("a", 1, 5), txn(None, 2, 1), txn("a", 1, 5), txn("b", 3, 1, time="never"), txn("b", 7, 2), txn("b", 9, 2)]
    for number, rows in enumerate([log[:3], log[2:5]]):
        spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        run_ledger(spark, f"{scratch}/landing/*", scratch)
    found = ledger_progress(spark, scratch, spark.createDataFrame(log, DDL)).orderBy("batch").drop("topic", "partition")
    columns = ["records", "counted", "rejected", "skipped", "last_offset", "behind"]
    assert [tuple(row[c] for c in columns) for row in found.collect()] == [(2, 1, 0, 1, 2, 3), (2, 1, 1, 0, 7, 1)]


def test_balances_read_a_batch_once_and_continue_from_earlier_ones(spark, scratch, monkeypatch):
    scans = []

    def write(outputs, *others):
        plan = outputs["balances"]._jdf.queryExecution().optimizedPlan().toString()
        scans.append(plan.count("InMemoryRelation"))
        return write_together(outputs, *others)

    monkeypatch.setattr(ledger, "write_together", write)
    times = {"past": "1969-12-31T00:00:00Z", "late": "2026-03-02T00:00:00Z"}
    log = [txn("a", 1, 5, times["late"]), txn("b", 2, "x", times["past"]), txn("c", 3, 1)], [txn("a", 4, -7), txn("b", 5, 2, times["past"]), txn("", 6, 1), txn(None, 7, 1)]
    for number, rows in enumerate(log):
        spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        run_ledger(spark, f"{scratch}/landing/*", scratch)
    found = {r["key"]: (r["count"], r["amount"], r["latest_ms"]) for r in ledger_tables(spark, scratch)["balances"].collect()}
    march = 1_772_323_200_000
    assert found == {"a": (2, -2, march + 86_400_000), "b": (2, 2, 0), "c": (1, 1, march), "": (1, 1, march)}
    assert scans == [1, 1]
