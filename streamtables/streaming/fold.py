"""Fold each key's records on a stream with a caller's own state and step.

The state of every key is kept in the job's checkpoint together with the
position of the last record folded, so a copy or a replay of an earlier record
is skipped. Each micro-batch emits the new state of the keys it touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from streamtables.plans.bank_balance import decode_transactions
from streamtables.session import ensure_rocksdb_state, new_run_dir
from streamtables.sinks.batches import read_batches
from streamtables.streaming.runner import Run, batch_sink, last_per_key, run_streams, stream_topic

OVERDRAFT_SCHEMA = T.StructType([T.StructField(name, T.LongType()) for name in ("amount", "lowest", "overdrafts")])


class _Fold(StatefulProcessor):
    def __init__(
        self,
        order: list[str],
        initial: Callable[[], tuple],
        step: Callable[[tuple, Any], tuple],
        kept: T.StructType,
        names: list[str],
    ):
        self.order, self.initial, self.step, self.kept, self.names = order, initial, step, kept, names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("fold", self.kept)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        held = self.state.get()
        size = len(self.kept) - len(self.order)
        state, last = (self.initial(), None) if held is None else (tuple(held[:size]), tuple(held[size:]))
        for position, row in sorted(((tuple(row[name] for name in self.order), row) for row in rows), key=lambda p: p[0]):
            if last is None or position > last:
                state, last = self.step(state, row), position
        self.state.update((*state, *last))
        yield Row(**dict(zip(self.names, (*key, *state))))

    def close(self) -> None:
        pass


def fold_stream(
    records: DataFrame,
    work: str,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    initial: Callable[[], tuple],
    step: Callable[[tuple, Any], tuple],
    state_schema: T.StructType,
    run: Run | None = None,
) -> DataFrame:
    """Run (or resume) a fold over a stream whose records of one key arrive in
    ``order``: the last state of every key, as its key columns and the fields of
    ``state_schema``. Every change is in ``<work>/<name>/changelog``."""
    spark = records.sparkSession
    ensure_rocksdb_state(spark)
    kept = T.StructType([*state_schema.fields, *[T.StructField(c, records.schema[c].dataType) for c in order]])
    out = T.StructType([*[records.schema[c] for c in keys], *state_schema.fields])
    states = records.groupBy(*keys).transformWithState(
        _Fold(list(order), initial, step, kept, out.names), outputStructType=out, outputMode="Update", timeMode="None"
    )
    sink = batch_sink(f"{work}/{name}/changelog")
    run_streams(spark, {f"{work}/checkpoints/{name}": states.writeStream.outputMode("update").foreachBatch(sink)}, run)
    changes = read_batches(spark, f"{work}/{name}/changelog", out)
    return last_per_key(changes, list(keys), ["batch"], state_schema.names)


def overdraft_start() -> tuple:
    return (0, 0, 0)


def overdraft_step(state: tuple, record: Any) -> tuple:
    """Balance, its lowest value so far, and how often it fell below zero."""
    amount, lowest, overdrafts = state
    now = amount + record.amount
    return (now, min(lowest, now), overdrafts + (now < 0 <= amount))


def overdrafts_stream(
    spark: SparkSession,
    source: str,
    work: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    run: Run | None = None,
) -> DataFrame:
    """Watch accounts for overdrafts over the transaction log read as a stream."""
    decoded = decode_transactions(stream_topic(spark, source, table, max_files_per_trigger))
    counted = decoded.where(F.col("valid")).select("key", "partition", "offset", "amount")
    return fold_stream(
        counted, work, "overdrafts", ["key"], ["partition", "offset"], overdraft_start, overdraft_step, OVERDRAFT_SCHEMA, run
    )


def overdrafts_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance, lowest balance and overdrafts of every account."""
    return overdrafts_stream(spark, tables_dir, new_run_dir(spark, "overdrafts"), table="txn_log")
