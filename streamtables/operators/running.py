"""Running (cumulative) aggregates per key that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends all of a key's rows to
one task; a key holding a third of the log would then be sorted and scanned by
a single core. Instead each key's rows are cut into chunks along the order
(for a topic, ranges of offsets), and the scan runs in two levels:

1. per ``(key, chunk)``: totals of the chunk (aggregated map-side first);
2. per key, over its few chunk totals: the exclusive prefix before each chunk;
3. per ``(key, chunk)``: the prefix enters as one marker row ordered before
   the chunk's rows, and one running window over marker and rows gives every
   row its value.

Every aggregate is a running sum, max or min of a per-row contribution (a
count contributes 1 per row and the prefix count on the marker), so step 3
needs no join: the rows are exchanged once on ``(key, chunk)`` and sorted once,
and a hot key spreads over as many tasks as it has chunks. Supported
aggregates are associative: ``count``, ``sum``, ``max`` and ``min``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("count", "sum", "max", "min")


def _chunk_aggregate(kind: str, value: Column) -> Column:
    if kind == "count":
        return F.count(value)
    if kind == "sum":
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    return F.min(value)


def _running(kind: str, contribution: Column) -> Column:
    """Aggregate of contributions over a frame."""
    if kind in ("count", "sum"):
        return F.sum(contribution)
    if kind == "max":
        return F.max(contribution)
    return F.min(contribution)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    aggregates: Sequence[tuple[str, str, Column]],
    include_current: bool = True,
) -> DataFrame:
    """Add one column per ``(name, kind, value)``: the aggregate of ``value``
    over the key's rows up to and including the current row in ``order``
    (up to the row before it with ``include_current=False``, where a count
    or sum over no rows is 0). ``max`` of a struct whose leading fields are
    the order gives the previous row's values.

    ``chunk`` columns must never decrease along ``order`` within a key, e.g.
    ``[partition, offset div 2^20]`` for order ``[partition, offset]``. Keys
    must be non-null; ``order`` must be unique within a key.
    """
    for _, kind, _ in aggregates:
        if kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {kind!r}; use one of {_KINDS}")
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    contrib = [f"_c_{name}" for name, _, _ in aggregates]
    rows = df.select(
        "*",
        *[c.alias(n) for c, n in zip(chunk, chunk_names)],
        *[
            (F.lit(1).cast("bigint") if kind == "count" else value).alias(c)
            for (_, kind, value), c in zip(aggregates, contrib)
        ],
        F.lit(0).alias("_marker"),
    )

    totals = rows.groupBy(*keys, *chunk_names).agg(
        *[
            _running(kind, F.col(c)).alias(c)
            for (_, kind, _), c in zip(aggregates, contrib)
        ]
    )
    before_chunk = Window.partitionBy(*keys).orderBy(*chunk_names).rowsBetween(Window.unboundedPreceding, -1)
    others = [f for f in df.schema.fields if f.name not in keys]
    markers = totals.select(
        *keys,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in others],
        *chunk_names,
        *[
            _running(kind, F.col(c)).over(before_chunk).alias(c)
            for (_, kind, _), c in zip(aggregates, contrib)
        ],
        F.lit(1).alias("_marker"),
    ).select(*rows.columns)

    scan = (
        Window.partitionBy(*keys, *chunk_names)
        .orderBy(F.col("_marker").desc(), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    )
    values = []
    for (name, kind, _), c in zip(aggregates, contrib):
        running = _running(kind, F.col(c)).over(scan)
        if kind in ("count", "sum"):
            running = F.coalesce(running, F.lit(0))
        values.append(running.alias(name))
    combined = rows.unionByName(markers).select("*", *values)
    return combined.where(F.col("_marker") == 0).select(*df.columns, *[name for name, _, _ in aggregates])
