import base64
import gzip
import hashlib
import os

import pytest

from streamtables.llm.warc import (
    archives_job,
    chunked,
    dechunked,
    payload_of,
    read_archives,
    read_records,
    record,
    write_archives,
)


def made_pages():
    long = "é<p>WARC/1.1\r\n\r\n</p>" * 2000
    pages = [(3, "http://a.example/x", long), (1, None, long), (2, "http://b.example/\nb", "short"), (4, "u", "short")]
    return [*pages, (5, "u", None), (6, "u", ""), (7, "u", "x" * 100), (8, "u", "x" * 100), (9, "u", "z" * 8192)]


def test_round_trip_in_segments(spark, scratch):
    pages = spark.createDataFrame(made_pages(), "page_id bigint, url string, html string").repartition(3)
    write_archives(pages, f"{scratch}/archives", segment_bytes=1000, pages_per_archive=4)
    found = {r["page_id"]: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == 9
    refers = {3: 1, 8: 7}
    for number, _, html in made_pages():
        payload = (html or "").encode()
        row = found[number]
        assert row["digest"] == hashlib.sha256(payload).hexdigest()
        assert row["refers_to"] == refers.get(number)
        assert row["record_type"] == ("revisit" if number in refers else "response")
        assert row["payload"] == (None if number in refers else payload)


def test_missing_segment_is_an_error(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "text " * 900)], "page_id bigint, url string, html string")
    write_archives(pages, f"{scratch}/archives", segment_bytes=1000)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{scratch}/archives").collect()
    records = [one for file in files for one in read_records(file["content"])]
    assert len(records) == 5
    os.mkdir(f"{scratch}/broken")
    with gzip.open(f"{scratch}/broken/part.gz", "wb") as out:
        for fields, block in records[:2] + records[3:]:
            out.write(record({k: v for k, v in fields.items() if k != "content-length"}, block))
    with pytest.raises(Exception, match="segment is missing"):
        read_archives(spark, f"{scratch}/broken").collect()


def test_chunked_framing():
    for payload in (b"", b"x", b"\r\n0\r\n" * 5000):
        assert dechunked(chunked(payload)) == payload
    assert dechunked(b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
    for broken in (b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        with pytest.raises(ValueError):
            dechunked(broken)


def test_every_page_of_the_tables(spark, small_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = archives_job(spark, small_dir).collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in rows} == {
        number: (len(payload), hashlib.sha256(payload).hexdigest()) for number, payload in pages.items()
    }
    stored = {}
    for number in sorted(pages):
        stored.setdefault(pages[number], number)
    for row in rows:
        payload, number = pages[row["page_id"]], row["page_id"]
        revisit = len(payload) >= 100 and stored[payload] != number
        assert (row["record_type"], row["refers_to"]) == (("revisit", stored[payload]) if revisit else ("response", None))


def http(body, *lines):
    return "\r\n".join(["HTTP/1.1 200 OK", *lines, "", ""]).encode() + body


def test_archives_of_other_programs(spark, scratch):
    body = b"<p>plain body</p>"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    md5 = "md5:" + hashlib.md5(body).hexdigest()
    sent = chunked(body)
    chunks = "Transfer-Encoding: chunked"
    # records made up for this test: type, content type, digest, further fields, block, expected payload
    made = [
        ("warcinfo", "application/warc-fields", None, {}, b"software: test\r\n", b"software: test\r\n"),
        ("request", "application/http; msgtype=request", None, {}, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", b""),
        ("response", "application/http; msgtype=response", sha1, {}, http(body, "Server: x"), body),
        ("response", "application/http", md5, {}, http(sent, chunks), body),
        ("response", "application/http", "sha1:" + hashlib.sha1(sent).hexdigest(), {}, http(sent, chunks.lower()), body),
        ("response", "application/http", sha1, {}, http(body, chunks), body),
        ("response", "application/http", sha1, {"WARC-Truncated": "length"}, http(body[:5]), body[:5]),
        ("response", "text/dns", "blake3:zz", {}, b"20260101\r\nhost A", b"20260101\r\nhost A"),
        ("resource", "text/html", sha1, {}, body, body),
        ("metadata", None, None, {}, b"", b""),
        ("revisit", "application/http", sha1, {"WARC-Refers-To": "<urn:2>"}, http(b""), None),
    ]
    os.mkdir(f"{scratch}/others")
    with open(f"{scratch}/others/crawl.warc.gz", "wb") as out:
        for number, (kind, content_type, digest, more, block, _) in enumerate(made):
            fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{number}>", "Content-Type": content_type}
            one = record({**fields, "WARC-Payload-Digest": digest, **more}, block)
            out.write(gzip.compress(one.replace(b"WARC/1.1", b"WARC/1.0", 1)))
    found = {row["record_id"]: row for row in read_archives(spark, f"{scratch}/others").collect()}
    assert len(found) == len(made)
    for number, (kind, _, digest, more, _, payload) in enumerate(made):
        row = found[f"<urn:{number}>"]
        assert (row["record_type"], row["digest"], row["payload"]) == (kind, digest, payload)
        assert row["refers_to_record"] == more.get("WARC-Refers-To") and row["page_id"] is None


def test_wrong_digests_and_broken_chunks():
    good = "sha-256:" + hashlib.sha256(b"abc").hexdigest()
    assert payload_of(http(b"abc"), None, good) == b"abc"
    for block in (http(b"abd"), http(b"3\r\nabc", "Transfer-Encoding: chunked")):
        with pytest.raises(ValueError):
            payload_of(block, "application/http", good)
    with pytest.raises(ValueError):
        payload_of(http(b"abc"), None, "sha1:not base 32")


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/archives")
    assert read_archives(spark, f"{scratch}/archives").collect() == []
