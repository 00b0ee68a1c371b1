"""Metrics of records flowing past, without changing them.

``peek`` attaches named metrics with ``DataFrame.observe``: Spark computes them
as accumulators in the same pass that produces the rows, so the records go on
to the next stage unchanged and unfiltered and nothing is read twice. The
metrics are known once an action on the returned DataFrame has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def record_metrics() -> list:
    """Aggregates describing records: counts, nulls, offset and time ranges."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    ]


def peek(df: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Pass ``df`` on with overall record metrics observed under ``name``."""
    observation = Observation(name)
    return df.observe(observation, *record_metrics()), observation


def topic_metrics(df: DataFrame) -> DataFrame:
    """The same metrics per topic, as a table (one row per topic)."""
    return df.groupBy("topic").agg(*record_metrics())
