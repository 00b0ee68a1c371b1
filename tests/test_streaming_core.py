"""Stream jobs against their batch counterparts, over landings split into
ordered chunks that arrive between runs (each run restarts from the
checkpoint)."""

import os
import threading
import time

from pyspark.sql import functions as F

from streamtables.plans import bank_balance as bb
from streamtables.plans import word_count as wc
from streamtables.sinks.batches import commits, read_batches, write_batch
from streamtables.streaming import bank_balance as sbb
from streamtables.streaming import word_count as swc
from streamtables.streaming.runner import Run


def land_chunks(spark, table_path, landing, chunks=3):
    """Split a table by offset into ordered chunk folders under ``landing``."""
    df = spark.read.parquet(table_path)
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // chunks + 1
    paths = []
    for i in range(chunks):
        part = df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
        path = os.path.join(landing, f"chunk{i:04d}")
        part.write.parquet(path)
        paths.append(path)
    return paths


def test_word_count_stream_equals_batch(spark, mid_dir, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    df = spark.read.parquet(f"{mid_dir}/text_lines.parquet")
    lo, hi = df.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // 3 + 1
    result = None
    for i in range(3):
        df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).write.parquet(
            os.path.join(landing, f"chunk{i:04d}")
        )
        result = swc.word_count_stream(spark, os.path.join(landing, "*"), work)
    got = {(r["word"], r["count"]) for r in result.collect()}
    want = {(r["word"], r["count"]) for r in wc.word_count_job(spark, mid_dir).collect()}
    assert got == want
    # a further run with no new input changes nothing
    again = {(r["word"], r["count"]) for r in swc.word_count_stream(spark, os.path.join(landing, "*"), work).collect()}
    assert again == want


def test_bank_balance_stream_equals_batch(spark, mid_dir, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    df = spark.read.parquet(f"{mid_dir}/txn_log.parquet")
    lo, hi = df.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // 3 + 1
    changelog = None
    for i in range(3):
        df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).write.parquet(
            os.path.join(landing, f"chunk{i:04d}")
        )
        changelog = sbb.bank_balance_stream(spark, os.path.join(landing, "*"), work, max_files_per_trigger=1)
    got = {tuple(r) for r in sbb.latest_balances(changelog).collect()}
    want = {tuple(r) for r in bb.bank_balance_job(spark, mid_dir).collect()}
    assert got == want
    log = {tuple(r) for r in changelog.drop("batch").collect()}
    want_log = {tuple(r) for r in bb.bank_balance_changelog_job(spark, mid_dir).collect()}
    assert log == want_log
    state = {tuple(r) for r in sbb.read_balance_state(spark, f"{work}/checkpoints/bank_balance").collect()}
    assert state == want


def test_balance_stream_failure_after_sink_write(spark, mid_dir, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    df = spark.read.parquet(f"{mid_dir}/txn_log.parquet")
    lo, hi = df.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // 3 + 1
    for i in range(3):
        df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)).write.parquet(
            os.path.join(landing, f"chunk{i:04d}")
        )
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure after the sink write")

    try:
        sbb.bank_balance_stream(spark, os.path.join(landing, "*"), work, max_files_per_trigger=1, after_sink_write=fail_once)
    except Exception:
        pass
    assert failed == [1]
    changelog = sbb.bank_balance_stream(spark, os.path.join(landing, "*"), work, max_files_per_trigger=1)
    log = [tuple(r) for r in changelog.drop("batch").collect()]
    want_log = {tuple(r) for r in bb.bank_balance_changelog_job(spark, mid_dir).collect()}
    assert len(log) == len(set(log)) == len(want_log)
    assert set(log) == want_log


def test_materialized_state_survives_stop_and_idle_restart(spark, mid_dir, scratch):
    work = os.path.join(scratch, "work")
    sbb.bank_balance_stream(spark, mid_dir, work, table="txn_log")
    checkpoint = f"{work}/checkpoints/bank_balance"
    first = {tuple(r) for r in sbb.read_balance_state(spark, checkpoint).collect()}
    again = {tuple(r) for r in sbb.read_balance_state(spark, checkpoint).collect()}
    changelog = sbb.bank_balance_stream(spark, mid_dir, work, table="txn_log")
    after_restart = {tuple(r) for r in sbb.read_balance_state(spark, checkpoint).collect()}
    assert first == again == after_restart
    assert first == {tuple(r) for r in bb.bank_balance_job(spark, mid_dir).collect()}
    assert changelog.count() == bb.bank_balance_changelog_job(spark, mid_dir).count()


def test_stream_continues_from_a_batch_backfill(spark, mid_dir, scratch):
    from tests.streams import chunk_frames, glob_of, land

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    history, *recent = chunk_frames(spark, f"{mid_dir}/txn_log.parquet", chunks=3)
    backfill = sbb.balances_with_position(bb.typed_transactions(history, bb.BALANCE_INPUT))
    for i, frame in enumerate(recent):
        land(frame, landing, i)
    changelog = sbb.bank_balance_stream(spark, glob_of(landing), work, initial_balances=backfill)
    got = {tuple(r) for r in sbb.latest_balances(changelog).collect()}
    untouched = {
        (r["key"], r["count"], r["amount"], r["time"])
        for r in backfill.select("key", "count", "amount", bb.balance_time(F.col("latest_ms")).alias("time")).collect()
        if r["key"] not in {g[0] for g in got}
    }
    want = {tuple(r) for r in bb.bank_balance_job(spark, mid_dir).collect()}
    assert got | untouched == want
    state = {tuple(r) for r in sbb.read_balance_state(spark, f"{work}/checkpoints/bank_balance").collect()}
    assert state == want


def test_word_totals_never_decrease(spark, mid_dir, scratch):
    from tests.streams import chunk_frames, glob_of, land

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/text_lines.parquet")):
        land(frame, landing, i)
    swc.word_count_stream(spark, glob_of(landing), work, max_files_per_trigger=1)
    changes = read_batches(spark, f"{work}/word_count/changelog", swc.CHANGE_SCHEMA)
    per_word = changes.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("batch", "count"))).alias("steps")
    ).collect()
    assert len({r["batch"] for r in changes.select("batch").distinct().collect()}) == 3
    for row in per_word:
        totals = [s["count"] for s in row["steps"]]
        assert totals == sorted(totals)


def test_stream_start_keeps_the_session_setting(spark, mid_dir, scratch):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        for number, value in enumerate(("200", None)):
            spark.conf.set(key, value) if value else spark.conf.unset(key)
            shown = spark.conf.get(key)
            work = os.path.join(scratch, f"work{number}")
            swc.word_count_stream(spark, mid_dir, work, table="text_lines", run=Run(state_partitions=3))
            assert spark.conf.get(key) == shown
            meta = spark.read.format("state-metadata").load(f"{work}/checkpoints/word_count").collect()
            assert {r["numPartitions"] for r in meta} == {3}
    finally:
        spark.conf.set(key, before)


def test_a_new_job_name_has_its_own_results(spark, mid_dir, scratch):
    want = {tuple(r) for r in wc.word_count_job(spark, mid_dir).collect()}
    for name in ("one", "two"):
        result = swc.word_count_stream(spark, mid_dir, scratch, table="text_lines", name=name)
        assert {tuple(r) for r in result.collect()} == want


def test_a_batch_left_half_committed_is_written_again_once(spark, scratch):
    rows = spark.range(10).withColumnRenamed("id", "n")
    # what a job leaves that dies while finished files are moved into place
    rows.write.parquet(f"{scratch}/data/batch=0/attempt=lost")
    os.remove(f"{scratch}/data/batch=0/attempt=lost/_SUCCESS")
    assert read_batches(spark, scratch, "n bigint").count() == 0
    assert [write_batch(rows, scratch, 0), write_batch(rows, scratch, 0), write_batch(rows, scratch, 1)] == [True, False, True]
    assert sorted((r["batch"], r["n"]) for r in read_batches(spark, scratch, "n bigint").collect()) == [
        (batch, n) for batch in (0, 1) for n in range(10)
    ]


def test_a_stream_keeps_running_until_it_is_stopped(spark, mid_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    lines = spark.read.parquet(f"{mid_dir}/text_lines.parquet").where("value is not null and partition = 0")
    lines.where("offset % 2 = 0").write.parquet(f"{landing}/chunk0000")
    job = threading.Thread(
        target=swc.word_count_stream,
        args=(spark, f"{landing}/*", work),
        kwargs={"run": Run({"processingTime": "1 second"}, 2)},
    )
    job.start()

    def wait_for(batches):
        deadline = time.monotonic() + 120
        while commits(spark, f"{work}/word_count/changelog").count() < batches:
            assert time.monotonic() < deadline
            time.sleep(1)

    wait_for(1)
    lines.where("offset % 2 = 1").write.parquet(f"{landing}/chunk0001")
    wait_for(2)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive()
    changes = read_batches(spark, f"{work}/word_count/changelog", swc.CHANGE_SCHEMA)
    got = {r["word"]: r["n"] for r in changes.groupBy("word").agg(F.max("count").alias("n")).collect()}
    assert got == {r["word"]: r["count"] for r in wc.word_count(wc.accepted_lines(lines)).collect()}
