"""Writers of job tables, topic folders and document tables."""

from streamtables.sinks.batches import read_batches, read_together, write_batch, write_together
from streamtables.sinks.buckets import DocumentBuckets
from streamtables.sinks.documents import compact, delete_documents, latest_per_id, read_documents, upsert_batch
from streamtables.sinks.tables import read_table, write_table
from streamtables.sinks.topics import delivery_report, publish_by_key, publish_records, read_topic

__all__ = [
    "write_table",
    "read_table",
    "write_batch",
    "read_batches",
    "write_together",
    "read_together",
    "DocumentBuckets",
    "publish_records",
    "publish_by_key",
    "delivery_report",
    "read_topic",
    "upsert_batch",
    "read_documents",
    "latest_per_id",
    "compact",
    "delete_documents",
]
