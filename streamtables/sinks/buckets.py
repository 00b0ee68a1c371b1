"""Document tables in buckets, for small updates and lookups by id.

An id's hash chooses its bucket. An upsert reads only the buckets that it
touches and writes each of them anew, as one batch (see ``sinks.batches``); all
others stay in the files that they are in. Readers take every bucket from the
last committed batch that wrote it, so they see an upsert wholly or not at all.

A lookup reads the buckets of its ids and no others. Files are sorted by id and
carry a Bloom filter of it, so a scan for single ids skips those without them.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.sinks.batches import commits, read_batches, write_batch
from streamtables.sinks.documents import DOCUMENT_SCHEMA, latest_per_id


class DocumentBuckets:
    """The document table in ``folder``; ``buckets`` is fixed for the table's life.

    Choose it so that a bucket fits a task: everything listed here grows with the
    number of buckets, not with that of documents.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self._spark, self._folder, self._buckets = spark, folder, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self._buckets)).cast("int").alias("bucket")

    def versions(self) -> dict[int, int]:
        """The batch that each bucket is in."""
        wrote = read_batches(self._spark, f"{self._folder}/wrote", "bucket int")
        visible = wrote.join(commits(self._spark, f"{self._folder}/documents").select("batch"), "batch", "left_semi")
        return dict(visible.groupBy("bucket").agg(F.max("batch")).collect())

    def _read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        batches: dict[int, list[int]] = {}
        for bucket, batch in self.versions().items():
            if buckets is None or bucket in buckets:
                batches.setdefault(batch, []).append(bucket)
        current = [(F.col("batch") == batch) & F.col("bucket").isin(own) for batch, own in batches.items()]
        rows = read_batches(self._spark, f"{self._folder}/documents", f"{DOCUMENT_SCHEMA}, bucket int")
        return rows.where(reduce(or_, current, F.lit(False))).drop("batch", "bucket")

    def upsert(self, records: DataFrame, batch_id: int) -> None:
        """Store records (``id``, ``value`` and position) as batch ``batch_id``, a number
        that rises; per id the record with the latest position stays."""
        arriving = latest_per_id(records).persist()
        try:
            touched = arriving.select(self._bucket()).distinct()
            write_batch(touched, f"{self._folder}/wrote", batch_id)
            merged = latest_per_id(self._read({row[0] for row in touched.collect()}).unionByName(arriving), value="doc")
            placed = merged.select("*", self._bucket()).repartition(self._buckets, "bucket").sortWithinPartitions("bucket", "id")
            options = {"parquet.bloom.filter.enabled#id": "true"}
            write_batch(placed, f"{self._folder}/documents", batch_id, partition_by=["bucket"], options=options)
        finally:
            arriving.unpersist()

    def documents(self) -> DataFrame:
        """All current documents: ``id, doc``."""
        return self._read().select("id", "doc")

    def lookup(self, ids: DataFrame) -> DataFrame:
        """``id, found, doc`` for every distinct id in column ``id``."""
        wanted = ids.where("id is not null").select("id").distinct()
        buckets = {row[0] for row in wanted.select(self._bucket()).distinct().collect()}
        known = self._read(buckets).select("id", "doc", F.lit(True).alias("found"))
        return wanted.join(known, "id", "left").select("id", F.coalesce("found", F.lit(False)).alias("found"), "doc")
