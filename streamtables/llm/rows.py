"""Rows of Arrow batches as tuples, for operators that walk rows in order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_CHARS = 1 << 23

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
    "decimal(38,0)": pa.decimal128(38, 0),
}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of Spark columns written as ``name type, name type``."""
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def row_batches(rows: Iterable[tuple], columns: str, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``size`` rows, and of about ``BATCH_CHARS`` characters of text."""
    schema = arrow_schema(columns)
    texts = [place for place, kind in enumerate(schema.types) if pa.types.is_string(kind)]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held: list[tuple] = []
    chars = 0
    for row in rows:
        held.append(row)
        for place in texts:
            chars += len(row[place] or "")
        if len(held) == size or chars > BATCH_CHARS:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()
