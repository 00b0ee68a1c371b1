"""Exactly-once running balances over the transaction log read as a stream.

A ``transformWithStateInPandas`` processor keeps the balances in a named value
state (default ``aggregated-balance``) in the RocksDB state store of the
checkpoint, and emits one changelog row per counted transaction. Accounts are
kept in ``ACCOUNT_GROUPS`` groups by a hash of their key, and the processor is
called once per group, so a micro-batch of millions of accounts costs no more
calls than one of a thousand. The state also holds, for every partition that an
account occurs in, the offset of the last transaction applied: an account's
records of one partition arrive in offset order, so a record at or before it is a
copy or a replay and is skipped, which keeps every transaction counted once
without remembering every record id.

The changelog sink commits each micro-batch once. If the job fails while it
writes a batch, or after that and before recording it, the restart recomputes
the same batch from the same state version and either finds it committed or
commits it now, so no changelog record is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtables.plans.bank_balance import (
    BALANCE_INPUT,
    balance_time,
    balance_value,
    decode_transactions,
    transaction_rejects,
    typed_transactions,
)
from streamtables.session import ensure_rocksdb_state, new_run_dir
from streamtables.sinks.batches import commits, read_batches, write_batch
from streamtables.streaming.runner import Run, batch_sink, last_per_key, run_streams, stream_topic

STATE_NAME = "aggregated-balance"

# Fixed once a job has started. A batch rewrites the groups that it touches.
ACCOUNT_GROUPS = 512

# The state of a group: equally long columns with a row per account and partition,
# which holds the last offset applied there. An account's balance is the total of its rows.
STATE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.ArrayType(T.StringType())),
        T.StructField("partition", T.ArrayType(T.IntegerType())),
        T.StructField("offset", T.ArrayType(T.LongType())),
        T.StructField("count", T.ArrayType(T.LongType())),
        T.StructField("amount", T.ArrayType(T.LongType())),
        T.StructField("latest_ms", T.ArrayType(T.LongType())),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("latest_ms", T.LongType()),
        T.StructField("partitions", T.ArrayType(T.IntegerType())),
        T.StructField("offsets", T.ArrayType(T.LongType())),  # the last one applied of each partition
    ]
)

STEP_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("latest_ms", T.LongType()),
    ]
)

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class BalanceProcessor(StatefulProcessor):
    """Folds the transactions of a group of accounts into (count, amount, latest time) per account."""

    def __init__(self, state_name: str = STATE_NAME):
        self.state_name = state_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.balance = handle.getValueState(self.state_name, STATE_SCHEMA)

    def _held(self) -> list[np.ndarray]:
        columns = self.balance.get() or [[] for _ in STATE_SCHEMA]
        return [np.array(c, dtype=object if name == "key" else "int64") for name, c in zip(STATE_SCHEMA.names, columns)]

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        """Start accounts from balances computed by the batch job, as state rows."""
        added = [initialState[name].to_numpy() for name in STATE_SCHEMA.names]
        self.balance.update(tuple(np.concatenate(pair).tolist() for pair in zip(self._held(), added)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        one, latest = np.ones(len(batch), dtype="int64"), np.maximum(batch["time_ms"], 0)
        added = [batch["key"], batch["partition"], batch["offset"], one, batch["amount"], latest]
        held = self._held()
        names, part, off, count, amount, latest = (np.concatenate(pair) for pair in zip(held, added))
        account, names = pd.factorize(names)
        new = np.arange(len(part)) >= len(held[0])

        # in order per account and partition; what is not after the last offset applied there, or repeats one, goes
        order = np.lexsort((new, off, part, account))
        account, part, off, new = account[order], part[order], off[order], new[order]
        first = np.append(True, (account[1:] != account[:-1]) | (part[1:] != part[:-1]))
        applied = np.full(first.sum(), np.iinfo("int64").min)
        place = np.cumsum(first) - 1
        applied[place[~new]] = off[~new]
        again = np.append(False, ~first[1:] & (off[1:] == off[:-1]))
        kept = ~new | (off > applied[place]) & ~again
        if not (kept & new).any():
            return
        account, part, off, new, place = account[kept], part[kept], off[kept], new[kept], place[kept]
        values = [column[order][kept] for column in (count, amount, latest)]

        # an account's balance so far comes before all of its new rows
        by_account = np.argsort(2 * account + new, kind="stable")
        running = pd.DataFrame(dict(zip(("count", "amount", "latest_ms"), values))).iloc[by_account].groupby(account[by_account])
        steps = running[["count", "amount"]].cumsum().assign(latest_ms=running["latest_ms"].cummax()).sort_index()[new]

        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(begins[1:], len(place)) - 1
        totals = [f.reduceat(v, begins) for f, v in zip((np.add, np.add, np.maximum), values)]
        state = [names[account[last]], part[last], off[last], *totals]
        self.balance.update(tuple(column.tolist() for column in state))
        at = {"key": names[account[new]], "partition": part[new].astype("int32"), "offset": off[new]}
        yield pd.DataFrame(at | {name: steps[name].to_numpy() for name in steps})

    def close(self) -> None:
        pass


def _account_group() -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(ACCOUNT_GROUPS)).cast("int").alias("group")


def _state_rows(balances: DataFrame) -> DataFrame:
    """Balances with their positions as state rows; the balance is in the row of the first partition."""
    places = F.posexplode(F.arrays_zip("partitions", "offsets")).alias("at", "place")
    rows = balances.select("key", "count", "amount", "latest_ms", places)
    totals = [F.when(F.col("at") == 0, F.col(name)).otherwise(F.lit(0)).alias(name) for name in ("count", "amount", "latest_ms")]
    return rows.select(
        _account_group(), "key", F.col("place.partitions").alias("partition"), F.col("place.offsets").alias("offset"), *totals
    )


def changelog_rows(steps: DataFrame) -> DataFrame:
    """Balance steps with the time text and the JSON value."""
    time = balance_time(F.col("latest_ms"))
    return steps.select(
        "key", "partition", "offset", "count", "amount", time.alias("time")
    ).withColumn("value", balance_value(F.col("count"), F.col("amount"), F.col("time")))


def balance_steps(
    records: DataFrame, state_name: str = STATE_NAME, initial_balances: DataFrame | None = None
) -> DataFrame:
    """Per counted transaction, the account balance after it, from the
    stateful processor; ``initial_balances`` (see ``balances_with_position``)
    seeds the state in the first micro-batch."""
    valid = decode_transactions(records).where(F.col("valid")).select("key", "partition", "offset", "amount", "time_ms")
    initial = _state_rows(initial_balances).groupBy("group") if initial_balances is not None else None
    return valid.select(_account_group(), "*").groupBy("group").transformWithStateInPandas(
        BalanceProcessor(state_name),
        outputStructType=STEP_SCHEMA,
        outputMode="Append",
        timeMode="None",
        initialState=initial,
    )


def balances_with_position(decoded: DataFrame) -> DataFrame:
    """Batch balances of decoded transactions with the offset of each account's
    last counted transaction per partition: the state a stream can start from
    after a backfill. Runs in the JVM with map-side combining, so a long
    history is cheap to backfill."""
    per_partition = (
        decoded.where(F.col("valid"))
        .groupBy("key", "partition")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("amount").alias("amount"),
            F.max("time_ms").alias("latest_ms"),
            F.max("offset").alias("offset"),
        )
    )
    balances = per_partition.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.sum("amount").alias("amount"),
        F.greatest(F.max("latest_ms"), F.lit(0).cast("bigint")).alias("latest_ms"),
        F.collect_list(F.struct("partition", "offset")).alias("positions"),
    )
    positions = [F.col("positions.partition").alias("partitions"), F.col("positions.offset").alias("offsets")]
    return balances.select("key", "count", "amount", "latest_ms", *positions)


def bank_balance_stream(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "bank_balance",
    state_name: str = STATE_NAME,
    after_sink_write: Callable[[int], None] | None = None,
    initial_balances: DataFrame | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Run (or resume) the balance job under ``name``: one changelog record per
    counted transaction in ``<work>/<name>/changelog``, rejects in
    ``<work>/<name>/rejects``, state in ``<work>/checkpoints/<name>``. Returns
    the changelog.

    ``initial_balances`` lets a stream continue after a batch backfill: the
    history is balanced by ``balances_with_position`` in the JVM, and the
    stream, reading only files that arrive later, starts every account from
    it. A record at or before an account's starting position is skipped."""
    ensure_rocksdb_state(spark)
    out, checkpoint = f"{work}/{name}", f"{work}/checkpoints/{name}"
    records = stream_topic(spark, source, table, max_files_per_trigger)
    steps = balance_steps(records, state_name, initial_balances)
    sink = batch_sink(f"{out}/changelog", transform=changelog_rows, after_write=after_sink_write)
    rejects = transaction_rejects(decode_transactions(stream_topic(spark, source, table, max_files_per_trigger)))
    run_streams(
        spark,
        {
            checkpoint: steps.writeStream.outputMode("append").foreachBatch(sink),
            f"{checkpoint}-rejects": rejects.dropDuplicates(["partition", "offset"])
            .writeStream.format("parquet")
            .option("path", f"{out}/rejects"),
        },
        run,
    )
    return read_batches(spark, f"{out}/changelog", CHANGELOG_SCHEMA)


def latest_balances(changelog: DataFrame) -> DataFrame:
    """The last balance emitted per account (counts rise by one per row)."""
    return last_per_key(changelog, ["key"], ["count"], ["count", "amount", "time"])


def backfilled_balances(
    spark: SparkSession,
    history: DataFrame,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    name: str = "bank_balance",
    run: Run | None = None,
) -> DataFrame:
    """Balance a long ``history`` in one batch, then let the stream continue from
    it over the records of ``source``: the last balance of every account.

    The history's balances and rejects are tables in ``<work>/<name>``, made on
    the first run and used again by later ones."""
    out = f"{work}/{name}"
    if commits(spark, f"{out}/history").isEmpty():
        decoded = typed_transactions(history, BALANCE_INPUT)
        write_batch(transaction_rejects(decoded), f"{out}/history-rejects", 0)
        write_batch(balances_with_position(decoded), f"{out}/history", 0)
    before = read_batches(spark, f"{out}/history", HISTORY_SCHEMA).drop("batch")
    changelog = bank_balance_stream(
        spark, source, work, max_files_per_trigger=max_files_per_trigger, name=name, initial_balances=before, run=run
    )
    latest = latest_balances(changelog)
    untouched = before.join(latest, "key", "left_anti")
    return latest.unionByName(untouched.select("key", "count", "amount", balance_time(F.col("latest_ms")).alias("time")))


def read_balance_state(
    spark: SparkSession, checkpoint: str, state_name: str = STATE_NAME, batch: int | None = None
) -> DataFrame:
    """The named balance state of a stopped (or running) job, read from its
    checkpoint as a table: ``key, count, amount, time``.

    ``batch`` reads it as it was after that micro-batch, as far back as the
    checkpoint keeps state (``spark.sql.streaming.minBatchesToRetain``)."""
    reader = spark.read.format("statestore").option("stateVarName", state_name)
    state = (reader if batch is None else reader.option("batchId", batch)).load(checkpoint)
    rows = state.select(F.inline(F.arrays_zip(*[F.col(f"value.{name}") for name in STATE_SCHEMA.names])))
    rows = rows.toDF(*STATE_SCHEMA.names).groupBy("key")
    totals = rows.agg(F.sum("count").alias("count"), F.sum("amount").alias("amount"), F.max("latest_ms").alias("latest_ms"))
    return totals.select("key", "count", "amount", balance_time(F.col("latest_ms")).alias("time"))


# Jobs -----------------------------------------------------------------------


def bank_balance_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances kept by the streaming job over the transaction log; the last emitted balance per account."""
    work = new_run_dir(spark, "bank_balance_stream")
    return latest_balances(bank_balance_stream(spark, tables_dir, work, table="txn_log"))


def materialized_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process the whole log, stop, then read the named state table."""
    work = new_run_dir(spark, "materialized_state")
    bank_balance_stream(spark, tables_dir, work, table="txn_log")
    return read_balance_state(spark, f"{work}/checkpoints/bank_balance")
