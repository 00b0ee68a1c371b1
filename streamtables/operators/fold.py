"""Folding each key's records in order with a caller's functions.

``fold_by_key`` applies ``step(state, row)`` to every row of a key in
``order``, starting from ``initial()``, and returns one row per key with the
final state. Rows reach Python in Arrow batches: the data is hashed by key,
sorted within each task by key and order (Spark's external sort, which
spills), and a ``mapInArrow`` function walks the sorted runs, so a task
never holds more than one batch plus one state per key. Values reach the
functions as exact Python values, nulls as ``None``.

A key that holds a large share of the log would still be folded by a single
task. When the caller also gives ``merge(earlier, later)`` (the fold of two
consecutive stretches is the merge of their folds), the key's rows are cut
into chunks along the order, each chunk is folded in parallel, and the few
chunk states of a key are merged in chunk order.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from streamtables.session import ship_package

State = tuple


def _fold_sorted_runs(width: int, initial: Callable[[], State], step: Callable[[State, Any], State], schema: pa.Schema):
    """Folds runs of rows with equal values in their first ``width`` columns."""

    def result(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, state = None, (), ()
        done: list[tuple] = []
        for batch in batches:
            make = namedtuple("Row", batch.schema.names, rename=True)._make
            for row in map(make, zip(*(column.to_pylist() for column in batch.columns))):
                same = tuple("NaN" if value != value else value for value in row[:width])
                if same != current:
                    if current is not None:
                        done.append((*group, *state))
                    current, group, state = same, row[:width], initial()
                state = step(state, row)
            if len(done) >= 4096:
                yield result(done)
                done = []
        if current is not None:
            done.append((*group, *state))
        yield result(done)

    return run


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    initial: Callable[[], State],
    step: Callable[[State, Any], State],
    state_schema: T.StructType,
    merge: Callable[[State, State], State] | None = None,
    chunk: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per key: the key columns, then the fields of ``state_schema``.

    ``step`` receives the state tuple and a row whose fields are ``keys``
    then ``order`` then the remaining columns, by name. With ``merge`` and
    ``chunk`` (columns that never decrease along ``order`` within a key) the
    fold runs chunk-parallel.
    """
    ship_package(df.sparkSession)
    keys, order = list(keys), list(order)
    state_names = [f.name for f in state_schema.fields]
    rest = [c for c in df.columns if c not in keys and c not in order]
    chunk_names = [f"_chunk{i}" for i in range(len(chunk or []))] if merge else []
    data = df.select(*keys, *[c.alias(n) for c, n in zip(chunk or [], chunk_names)], *order, *rest)
    group_cols = keys + chunk_names
    key_fields = [data.schema[c] for c in group_cols]
    partial_schema = T.StructType([*key_fields, *state_schema.fields])
    partial = (
        data.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *order)
        .mapInArrow(_fold_sorted_runs(len(group_cols), initial, step, to_arrow_schema(partial_schema)), partial_schema)
    )
    if not chunk_names:
        return partial
    out_schema = T.StructType([*[data.schema[c] for c in keys], *state_schema.fields])

    result_schema = to_arrow_schema(out_schema)

    def merge_chunks(table: pa.Table) -> pa.Table:
        state = None
        for row in table.sort_by([(name, "ascending") for name in chunk_names]).select(state_names).to_pylist():
            later = tuple(row.values())
            state = later if state is None else merge(state, later)
        head = table.select(keys).slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist([head | dict(zip(state_names, state))], schema=result_schema)

    return partial.groupBy(*keys).applyInArrow(merge_chunks, out_schema)
