"""Work folders and session settings of the operators on whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from streamtables import session

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS``.

    Tasks exchange rows with Python in batches, by default of 10,000 rows, which
    is too many where a row holds a whole document.
    """
    if int(spark.conf.get(_ROWS)) > BATCH_ROWS or int(spark.conf.get(_ROWS)) <= 0:
        spark.conf.set(_ROWS, str(BATCH_ROWS))
    session.ship_package(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, below the shared work root; its
    batches of rows for Python are small."""
    small_batches(spark)
    return session.new_run_dir(spark, job)
