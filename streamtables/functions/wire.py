"""Wire bytes of keys and values: UTF-8 text and 8-byte big-endian longs.

These are the byte forms a Kafka topic carries for string and long serdes;
``hex`` of a long is its 16-digit two's complement, so padding it to 16 hex
digits and ``unhex`` gives the big-endian bytes, and ``conv`` to base -10 reads
them back as a signed number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string (the empty string gives zero bytes)."""
    return F.encode(text, "UTF-8")


def long_bytes(number: Column) -> Column:
    """Exactly 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def is_long_bytes(raw: Column) -> Column:
    """True for exactly 8 bytes."""
    return F.coalesce(F.length(raw) == 8, F.lit(False))


def bytes_long(raw: Column) -> Column:
    """The signed 64-bit integer of 8 big-endian bytes; NULL for any other length."""
    return F.when(is_long_bytes(raw), F.conv(F.hex(raw), 16, -10).cast("bigint"))


def is_utf8(raw: Column) -> Column:
    """True for bytes that are valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(raw.cast("string")), F.lit(False))


def bytes_text(raw: Column) -> Column:
    """The text of valid UTF-8 bytes, NULL otherwise."""
    return F.when(is_utf8(raw), raw.cast("string"))
