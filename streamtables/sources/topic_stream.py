"""A topic folder as a Spark stream with a position in every partition.

Spark's own file stream remembers files: it starts at the first and takes whole
ones. This data source remembers offsets, so a stream can start each partition
where it is told to, take a bounded number of records however large the files
are, and go on after the last record it delivered::

    spark.dataSource.register(TopicStreamSource)
    spark.readStream.format("topic").option("startingOffsets", '{"0": 15}').load(folder)

Options: ``startingOffsets``, a JSON object of inclusive offsets by partition
(others start at their first record), and ``maxRecordsPerBatch``.

Planning keeps the first and last offset of every file and partition. They come
from the file's footer where each row group holds one partition, as in topics laid
out by partition; otherwise its partition and offset columns are read, once. Tasks
read one file each, only row groups with offsets of the batch.

Copies of a record that have landed by then arrive in the same batch, so
``distinct_records`` on each batch leaves every record once. Records that land
behind the position are not delivered, nor are those without partition or offset.
A folder holds one topic, on a file system that Arrow can open.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamtables.schemas import RECORD_COLUMNS, RECORD_SCHEMA

MAX_RECORDS = 1_000_000
Spans = dict[int, tuple[int, int]]


def _open(path: str, filesystem=None) -> pads.FileSystemDataset:
    return pads.dataset(path, format="parquet", partitioning="hive", filesystem=filesystem)


def file_spans(fragment: pads.ParquetFileFragment, schema: pa.Schema) -> Spans:
    """First and last offset of every partition in a file."""
    folder = pads.get_partition_keys(fragment.partition_expression).get("partition")
    spans: Spans = {}
    for group in fragment.row_groups:
        known = group.statistics or {}
        held = known.get("partition") if folder is None else {"min": folder, "max": folder}
        if held and "offset" in known and held["min"] == held["max"]:
            rows = [(held["min"], known["offset"]["min"], known["offset"]["max"])]
        else:
            table = fragment.subset(row_group_ids=[group.id]).to_table(schema=schema, columns=["partition", "offset"])
            ends = table.group_by("partition").aggregate([("offset", "min"), ("offset", "max")])
            rows = zip(*(ends[name].to_pylist() for name in ("partition", "offset_min", "offset_max")))
        for partition, first, last in rows:
            if partition is not None and first is not None:
                low, high = spans.get(partition, (first, last))
                spans[partition] = (min(low, first), max(high, last))
    return spans


def next_position(position: dict[int, int], files: list[Spans], limit: int) -> dict[int, int]:
    """The position after at most ``limit`` more offsets, shared among the partitions that have any.

    Offsets between files are skipped, and a partition with few leaves its share to the others.
    """
    ahead: dict[int, tuple[int, int]] = {}
    for spans in files:
        for partition, (first, last) in spans.items():
            at = position.get(partition, first)
            if last >= at:
                begin, end = ahead.get(partition, (max(first, at), last + 1))
                ahead[partition] = (min(begin, max(first, at)), max(end, last + 1))
    found, room = dict(position), limit
    by_length = sorted(ahead.items(), key=lambda item: (item[1][1] - item[1][0], item[0]))
    for number, (partition, (begin, end)) in enumerate(by_length):
        taken = min(end - begin, room // (len(by_length) - number))
        if taken:
            found[partition] = begin + taken
            room -= taken
    return found


@dataclass
class FileRange(InputPartition):
    """The offsets (end exclusive) to read from one file, by partition."""

    path: str
    offsets: Spans


class TopicStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.start = {int(partition): int(at) for partition, at in json.loads(options.get("startingOffsets", "{}")).items()}
        self.limit = int(options.get("maxRecordsPerBatch", MAX_RECORDS))
        if self.limit < 1:
            raise ValueError("maxRecordsPerBatch must be at least 1")
        self.position = self.start
        self.files: dict[str, Spans] = {}
        self.filesystem = None

    def _look(self) -> None:
        """Take in files that are new."""
        topic = _open(self.folder)
        self.filesystem = topic.filesystem
        for fragment in topic.get_fragments():
            if fragment.path not in self.files:
                self.files[fragment.path] = file_spans(fragment, topic.schema)

    def initialOffset(self) -> dict:
        return {str(partition): at for partition, at in self.start.items()}

    def latestOffset(self) -> dict:
        self._look()
        found = next_position(self.position, list(self.files.values()), self.limit)
        return {str(partition): at for partition, at in sorted(found.items())}

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        """Spark also calls this with the last recorded position when a stream starts again."""
        if not self.files:
            self._look()
        self.position = {int(partition): at for partition, at in end.items()}
        ranges = []
        for path, spans in self.files.items():
            offsets = {}
            for partition, (first, last) in spans.items():
                begin, stop = start.get(str(partition), first), end.get(str(partition), first)
                if max(first, begin) < min(last + 1, stop):
                    offsets[partition] = (begin, stop)
            if offsets:
                ranges.append(FileRange(path, offsets))
        return ranges

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        wanted = None
        for number, (begin, end) in partition.offsets.items():
            one = (pads.field("partition") == number) & (pads.field("offset") >= begin) & (pads.field("offset") < end)
            wanted = one if wanted is None else wanted | one
        schema = to_arrow_schema(RECORD_SCHEMA)
        for batch in _open(partition.path, self.filesystem).to_batches(columns=RECORD_COLUMNS, filter=wanted):
            if batch.num_rows:
                columns = [batch.column(field.name).cast(field.type, safe=False) for field in schema]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)


class TopicStreamSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def streamReader(self, schema: StructType) -> TopicStreamReader:
        return TopicStreamReader(self.options)
