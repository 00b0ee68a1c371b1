"""A bitmap of fixed size that tells tasks which keys can matter.

Before a large table meets a selection of keys in a join, most of its rows can
be left out by one test against about 1 MB of flags. The flags have false
positives, never false negatives, so the join that follows stays exact; the
more keys there are, the less is saved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BITMAP_BITS = 1 << 23
_PART = 1 << 15


def bitmap_places(keys: np.ndarray) -> np.ndarray:
    return keys & (BITMAP_BITS - 1)


def key_bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """``BITMAP_BITS`` flags, set where some value of the bigint ``column`` has its place."""
    bit = F.col(column).bitwiseAND(BITMAP_BITS - 1)
    parts = keys.groupBy(F.floor(bit / _PART).alias("part")).agg(F.bitmap_construct_agg(bit % _PART).alias("bits"))
    flags = np.zeros((BITMAP_BITS // _PART, _PART), dtype=bool)
    for row in parts.where("part is not null").collect():
        flags[row["part"]] = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
    return flags.ravel()


def flagged_rows(rows: DataFrame, flags: np.ndarray, column: str, flagged: bool = True) -> DataFrame:
    """Rows whose bigint ``column`` may be among the keys that made ``flags``, or those where it cannot be."""
    packed = np.packbits(flags)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).view(bool)
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column))
            yield batch.filter(pa.array(known[bitmap_places(values.fill_null(0).to_numpy())] == flagged))

    return rows.mapInArrow(chosen, rows.schema)


def rows_of_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is among the distinct ``keys`` of the same name."""
    return flagged_rows(rows, key_bitmap(keys, column), column).join(keys, column, "left_semi")
