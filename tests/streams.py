"""Landing helpers for stream tests: a table split into ordered chunks that
arrive one after another."""

from __future__ import annotations

import os

from pyspark.sql import functions as F


def chunk_frames(spark, table_path, chunks=3):
    df = spark.read.parquet(table_path)
    lo, hi = df.agg(F.min("offset"), F.max("offset")).first()
    step = (hi - lo) // chunks + 1
    return [df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step)) for i in range(chunks)]


def land(frame, landing, index):
    frame.write.parquet(os.path.join(landing, f"chunk{index:04d}"))


def glob_of(landing):
    return os.path.join(landing, "*")
