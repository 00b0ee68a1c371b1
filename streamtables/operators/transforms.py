"""Record-level verbs of stream processing, as DataFrame transformations.

Each takes a DataFrame of records and returns one, so they chain with
``df.transform``; each accepts any ``Column`` (a built-in expression or a
caller's UDF) and works on batch and streaming DataFrames alike. All are
narrow: none shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_contains(df: DataFrame, literal: str, column: str = "value") -> DataFrame:
    """Records whose ``column`` contains ``literal`` (null never does)."""
    return df.where(F.coalesce(F.col(column).contains(literal), F.lit(False)))


def filter_allowed(df: DataFrame, allowed: Iterable[str], column: str = "value") -> DataFrame:
    """Records whose ``column`` is one of ``allowed``."""
    return df.where(F.col(column).isin(*list(allowed)))


def filter_threshold(df: DataFrame, measure: Column, bound: float) -> DataFrame:
    """Records whose ``measure`` is strictly above ``bound``."""
    return df.where(F.coalesce(measure > F.lit(bound), F.lit(False)))


def map_values(df: DataFrame, new_value: Column) -> DataFrame:
    """Rewrite the value, keep the key and the record's position."""
    return df.withColumn("value", new_value)


def flat_map_values(df: DataFrame, new_values: Column, with_position: bool = False) -> DataFrame:
    """One record per element of the array ``new_values``, with the same key;
    ``with_position`` adds ``pos``, the element's index, for later ordering."""
    if with_position:
        return df.select(*[c for c in df.columns if c != "value"], F.posexplode(new_values).alias("pos", "value"))
    return df.select(*[c for c in df.columns if c != "value"], F.explode(new_values).alias("value"))


def select_key(df: DataFrame, new_key: Column) -> DataFrame:
    """Derive a new key from the record."""
    return df.withColumn("key", new_key)


def delimited_field(text: Column, index: int, delimiter: str = ",") -> Column:
    """Field ``index`` (0-based) of delimited text, with no quoting or
    trimming; an empty string when the text has fewer fields."""
    return F.split_part(text, F.lit(delimiter), F.lit(index + 1))
