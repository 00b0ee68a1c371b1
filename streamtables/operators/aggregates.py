"""Keyed aggregates of a log read as a table.

All of them aggregate partially before the shuffle (map-side combine), so a
key that holds a third of the log sends one partial row per input split, not
its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Records per non-null key, keys compared exactly."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def last_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """For each key, the ``carry`` columns of its last row in ``order``.

    ``max_by`` keeps one candidate per key and input split before the shuffle,
    and keeps a null carried value, so a deletion stays visible.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    order: Sequence[str] = ("partition", "offset"),
    carry: Sequence[str] = ("value", "partition", "offset", "timestamp"),
) -> DataFrame:
    """A log read as a table: the last value per key wins and a null value
    deletes the key. Records with a null key are not part of the table."""
    last = last_by_key(df.where(F.col(key).isNotNull()), [key], list(order), list(carry))
    return last.where(F.col("value").isNotNull())


def count_current_values(
    df: DataFrame,
    entity: str,
    value: str,
    order: Sequence[str],
    out_value: str | None = None,
) -> DataFrame:
    """Regroup a table by value: how many entities currently hold each value.

    Every value an entity ever held is reported, with count 0 when nobody holds
    it any more. One shuffle by entity keeps, per entity, its last value and
    the set of values it ever held; values come from a caller's allow-list, so
    that set is bounded by the list's size. A second, tiny shuffle by value
    sums the flags.
    """
    out_value = out_value or value
    per_entity = df.groupBy(entity).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_current"),
        F.collect_set(F.col(value)).alias("_held"),
    )
    held = per_entity.select(F.col("_current"), F.explode("_held").alias(out_value))
    return held.groupBy(out_value).agg(
        F.sum(F.when(F.col(out_value) == F.col("_current"), 1).otherwise(0)).cast("bigint").alias("count")
    )

