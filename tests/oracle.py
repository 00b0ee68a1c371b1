"""Compare a Spark result with a DuckDB SQL statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    return value


def rows(frame: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_normal(v) for v in rec) for rec in frame[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    columns = spark_df.columns
    got = rows(spark_df.toPandas(), columns)
    want = rows(duckdb_frame(tables_dir, sql), columns)
    assert len(got) == len(want), f"{len(got)} rows, the SQL gives {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"first differences: {diff[:5]}"
