"""Readers of landed topics, landing folders and relational tables, and
deterministic record producers."""

from streamtables.sources.generate import generate_transactions, keyed_messages
from streamtables.sources.jdbc import jdbc_options, scan_jdbc
from streamtables.sources.records import (
    distinct_records,
    read_records,
    read_topic_table,
    scan_records,
    seek_partition,
    take_from_offset,
)

__all__ = [
    "read_records",
    "read_topic_table",
    "distinct_records",
    "scan_records",
    "seek_partition",
    "take_from_offset",
    "scan_jdbc",
    "jdbc_options",
    "generate_transactions",
    "keyed_messages",
]
