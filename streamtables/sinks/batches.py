"""Tables written one micro-batch at a time, each batch once.

A batch is written to a folder of its own attempt, ``data/batch=<id>/attempt=<id>``,
and counts only once a one-row commit naming that attempt is there. A job that
dies at any point, even while Spark moves finished files into place, leaves an
attempt that no commit names: readers never see it, and the next attempt
starts afresh. Nothing is deleted or replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "attempt string, batch bigint"


def commits(spark: SparkSession, folder: str) -> DataFrame:
    """``attempt, batch`` of every committed batch."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def write_batch(
    df: DataFrame,
    folder: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is committed already;
    returns whether it wrote. ``partition_by`` columns get folders of their own;
    ``options`` are those of Spark's Parquet writer.

    A replayed batch still runs its plan into Spark's ``noop`` sink, so stateful
    operators upstream commit their state as they did the first time.
    """
    spark, batch_id = df.sparkSession, int(batch_id)
    if _committed(spark, folder, batch_id):
        df.write.format("noop").mode("append").save()
        return False
    attempt = uuid.uuid4().hex
    df.write.options(**(options or {})).partitionBy(*partition_by).parquet(f"{folder}/data/batch={batch_id}/attempt={attempt}")
    _commit(spark, folder, batch_id, attempt)
    return True


def _committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return not commits(spark, folder).where(F.col("batch") == batch_id).isEmpty()


def _commit(spark: SparkSession, folder: str, batch_id: int, attempt: str) -> None:
    commit = spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    commit.write.mode("append").parquet(f"{folder}/commits/batch={batch_id}")


def write_together(
    outputs: Mapping[str, DataFrame], folder: str, batch_id: int, after_write: Callable[[str, int], None] | None = None
) -> bool:
    """Write several tables as one batch: readers see it in all of them or in none.

    Each output is a table of its own below ``folder``; one commit, written last,
    names the attempt of all. Read them with ``read_together``. As in
    ``write_batch``, a batch counts once. ``after_write`` runs after each table
    (a hook for failure tests)."""
    spark, batch_id = next(iter(outputs.values())).sparkSession, int(batch_id)
    done, attempt = _committed(spark, folder, batch_id), uuid.uuid4().hex
    for name, df in outputs.items():
        if done:
            df.write.format("noop").mode("append").save()
            continue
        df.write.parquet(f"{folder}/{name}/data/batch={batch_id}/attempt={attempt}")
        if after_write is not None:
            after_write(name, batch_id)
    if not done:
        _commit(spark, folder, batch_id, attempt)
    return not done


def read_together(spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType | str]) -> dict[str, DataFrame]:
    """The outputs of ``write_together`` by name, all as of the same last batch."""
    last = commits(spark, folder).agg(F.max("batch")).first()[0]
    known = commits(spark, folder).where(F.col("batch") <= (-1 if last is None else last))
    return {name: read_batches(spark, f"{folder}/{name}", schema, of=known) for name, schema in schemas.items()}


def open_batches(spark: SparkSession, folder: str) -> None:
    """Make the commit folder if it is missing, so that a stream can wait for the first batch."""
    try:
        spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/commits")
    except AnalysisException:
        spark.createDataFrame([], "attempt string").write.mode("append").parquet(f"{folder}/commits/batch=-1")


def read_batches(
    spark: SparkSession, folder: str, schema: T.StructType | str, of: DataFrame | None = None, after: int | None = None
) -> DataFrame:
    """All committed batches with a ``batch`` column; only those of the commits ``of``, or ``after`` a batch."""
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    placed = T.StructType([*fields.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    known = commits(spark, folder) if of is None else of
    try:
        rows = spark.read.schema(placed).parquet(f"{folder}/data")
    except AnalysisException:
        rows = spark.createDataFrame([], placed)
    if after is not None:
        rows, known = rows.where(F.col("batch") > after), known.where(F.col("batch") > after)
    return rows.join(known, ["batch", "attempt"], "left_semi").select(*fields.names, "batch")
