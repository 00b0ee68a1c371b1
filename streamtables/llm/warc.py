"""Write pages to WARC archives and read them back.

A page becomes one HTTP response whose body is sent in chunks. Pages with equal
payloads share one response record; the others are revisit records that refer
to it. Blocks longer than ``segment_bytes`` are continued in further records.
Reading groups records by the one they continue, puts the segments in order,
verifies that none is missing and that the total length is as declared, undoes
the chunked framing, and compares each payload with its declared digest.

Archives are gzip files written and read by Spark, so they can lie on any file
system that Spark knows. An archive holds at most ``pages_per_archive`` records.
A task reads an archive in one piece, so one from elsewhere may take up to 2 GB.

Archives of other programs can be read too: records of every type, bodies sent
whole or in chunks, and digests by MD5, SHA-1, SHA-256 or SHA-512, in hexadecimal
or base 32. Digests of other kinds are returned but not verified.

Defined results: a null payload counts as an empty one. A row that repeats
another's page id and payload is stored and returned once more; one without a page
id is stored and returned without one. No pages give no records.
"""

from __future__ import annotations

import base64
import binascii
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

SEGMENT_BYTES = 32 << 10
PAGES_PER_ARCHIVE = 2_000
REVISIT_BYTES = 100
_CHUNK = 8 << 10
_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGESTS = {"md5", "sha1", "sha256", "sha512"}


def chunked(payload: bytes, size: int = _CHUNK) -> bytes:
    """The payload in HTTP's chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), size):
        chunk = payload[at : at + size]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join(parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undo the chunked transfer framing; raises ``ValueError`` where it is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("chunked body ends without its last chunk")
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2
        if not size:
            return b"".join(parts)
        if body[at + size : at + size + 2] != b"\r\n":
            raise ValueError("chunk is not as long as declared")
        parts.append(body[at : at + size])
        at += size + 2


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record; fields that are None are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with white space continues the last one."""
    fields, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def has_digest(data: bytes, declared: str | None) -> bool | None:
    """Whether ``data`` has the digest ``algorithm:value``; None where there is none that can be verified."""
    algorithm, _, value = (declared or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return None
    found = hashlib.new(algorithm, data, usedforsecurity=False).digest()
    if len(value) == 2 * len(found):
        return value.lower() == found.hex()
    try:
        return base64.b32decode(value.upper() + "=" * (-len(value) % 8)) == found
    except binascii.Error:
        return False


def payload_of(block: bytes, content_type: str | None, digest: str | None = None, truncated: bool = False) -> bytes:
    """What a record's block carries: the body of an HTTP message, otherwise all of it.

    A chunked body is decoded. Some programs keep the header that announces chunks
    but store the decoded body; its digest tells. A digest may be that of the body
    as sent, too. Raises ``ValueError`` for broken chunks and wrong digests, but
    takes what there is of a record that is marked as truncated.
    """
    body, chunks = block, False
    if (content_type or "application/http").lower().startswith("application/http") and b"HTTP/" in block.split(b"\n", 1)[0]:
        head, _, body = block.partition(b"\r\n\r\n")
        chunks = "chunked" in _fields(filter(None, head.split(b"\r\n")[1:])).get("transfer-encoding", "").lower()
    payload = body
    if chunks:
        try:
            payload = dechunked(body)
        except ValueError:
            if not truncated and not has_digest(body, digest):
                raise
    if not truncated and has_digest(payload, digest) is False and (payload is body or not has_digest(body, digest)):
        raise ValueError("a payload does not have its declared digest")
    return payload


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a gzipped archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record should start here, not {line[:40]!r}")
            fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            block = stream.read(int(fields["content-length"]))
            if len(block) != int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
                raise ValueError("a record is not as long as declared")
            yield fields, block


def _page_records(row: dict, segment_bytes: int) -> Iterator[bytes]:
    name = f"<urn:page:{row['page_id']}:{row['place']}>"
    common = {
        "WARC-Target-URI": " ".join((row["url"] or "about:blank").split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    if row["refers_to"] is not None:
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": name, **common, "WARC-Profile": _REVISIT}
        yield record(fields | {"WARC-Refers-To-Page": row["refers_to"]}, b"")
        return
    block = _HEAD + chunked((row["html"] or "").encode())
    segments = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    for number, segment in enumerate(segments, 1):
        first, last = number == 1, number == len(segments)
        fields = {
            "WARC-Type": "response" if first else "continuation",
            "WARC-Record-ID": name if first else f"{name[:-1]}:{number}>",
            **(common if first else {"WARC-Target-URI": common["WARC-Target-URI"], "WARC-Date": common["WARC-Date"]}),
            "WARC-Segment-Number": number if len(segments) > 1 else None,
            "WARC-Segment-Origin-ID": None if first else name,
            "WARC-Segment-Total-Length": len(block) if last and not first else None,
            "Content-Type": "application/http; msgtype=response" if first else None,
        }
        yield record(fields, segment)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    pages_per_archive: int = PAGES_PER_ARCHIVE,
    revisit_bytes: int = REVISIT_BYTES,
) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped archives in a new ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id is stored and the others refer to it.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    given = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"), F.sha2(payload, 256).alias("digest")
    )
    long = given.where(F.octet_length(payload) >= revisit_bytes).select("page_id", "digest")
    stored = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last_id"))
    stored = stored.where("refers_to < last_id").select("digest", "refers_to")
    stored = read_table(spark, write_table(stored, f"{new_run_dir(spark, 'warc')}/stored"))
    refers = F.when((F.octet_length(payload) >= revisit_bytes) & (F.col("page_id") != F.col("refers_to")), F.col("refers_to"))
    rows = given.join(stored, "digest", "left").withColumn("refers_to", refers)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                records = [
                    one[:-1] for row in batch.slice(at, 256).to_pylist() for one in _page_records(row, segment_bytes)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # the writer ends every row with the line feed that ends a record
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    lines = placed.mapInArrow(written, "record binary").select(F.col("record").cast("string"))
    options = {"compression": "gzip", "lineSep": "\n", "maxRecordsPerFile": pages_per_archive}
    lines.write.options(**options).text(folder)


_RECORD = pa.schema(
    [
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("digest", pa.string()),
        ("refers_to_record", pa.string()),
        ("content_type", pa.string()),
        ("truncated", pa.string()),
        ("block", pa.binary()),
    ]
)
_LEAD = _RECORD.names[3:-1]


def _whole(value: str | None) -> int | None:
    return None if value is None or value == "None" else int(value)


def _record_row(fields: dict[str, str], block: bytes) -> tuple:
    return (
        fields.get("warc-segment-origin-id", fields["warc-record-id"]),
        _whole(fields.get("warc-segment-number", "1")),
        _whole(fields.get("warc-segment-total-length")),
        _whole(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        _whole(fields.get("warc-refers-to-page")),
        fields.get("warc-payload-digest"),
        fields.get("warc-refers-to"),
        fields.get("content-type"),
        fields.get("warc-truncated"),
        block,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives, put together from its segments.

    Columns are ``page_id, url, record_type, refers_to, digest, payload``, then
    ``record_id`` and ``refers_to_record``, which identify records of any program;
    page ids are those of ``write_archives`` only. The payload of a revisit is null.
    ``digest`` is as declared, without the name of the algorithm for SHA-256. Raises
    an error for missing segments, wrong lengths or digests.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)

        rows: list[tuple] = []
        for batch in batches:
            for archive in batch.column("content"):
                for fields, block in read_records(archive.as_py()):
                    rows.append(_record_row(fields, block))
                    if len(rows) == 256:
                        yield packed(rows)
                        rows = []
        if rows:
            yield packed(rows)

    def reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "digest", "payload", "record_id", "refers_to_record"]
        for batch in batches:
            payloads = []
            for row in batch.select(["segments", "record_type", "digest", "content_type", "truncated"]).to_pylist():
                segments = sorted(row["segments"], key=lambda segment: segment["number"])
                block = b"".join(segment["block"] for segment in segments)
                if [segment["number"] for segment in segments] != list(range(1, len(segments) + 1)):
                    raise ValueError("a segment is missing or repeated")
                if len(segments) > 1 and segments[-1]["total"] != len(block):
                    raise ValueError("segments do not add up to the declared length")
                if row["record_type"] == "revisit":
                    payloads.append(None)
                else:
                    payloads.append(payload_of(block, row["content_type"], row["digest"], row["truncated"] is not None))
            columns = {name: batch.column(name) for name in names if name != "payload"} | {"payload": pa.array(payloads, pa.binary())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = archives.mapInArrow(parsed, from_arrow_schema(_RECORD))
    lead = F.when(F.col("number") == 1, F.struct(*_LEAD))
    whole = records.groupBy(F.col("origin").alias("record_id")).agg(
        F.max(lead).alias("lead"), F.collect_list(F.struct("number", "total", "block")).alias("segments")
    )
    found = whole.select("record_id", "lead.*", "segments").mapInArrow(
        reassembled,
        "page_id bigint, url string, record_type string, refers_to bigint, digest string, payload binary, "
        "record_id string, refers_to_record string",
    )
    return found.withColumn("digest", F.regexp_replace("digest", "^(?i)sha-?256:", ""))


def archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload and record."""
    folder = f"{new_run_dir(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    pages = read_archives(spark, folder).withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).drop("payload")
    pages = read_table(spark, write_table(pages, f"{new_run_dir(spark, 'warc')}/pages"))
    stored = pages.where("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("stored_bytes"))
    return pages.join(stored, "digest").select(
        "page_id",
        F.col("stored_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
