import json
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
from pyspark.sql import functions as F

from streamtables.plans import connector as cn
from streamtables.plans import staff
from tests.oracle import assert_same


def test_envelope_unwrap_matches_sql(spark, mid_dir):
    assert_same(cn.envelope_unwrap_job(spark, mid_dir), mid_dir, cn.ENVELOPE_UNWRAP_SQL)


def test_envelope_unwrap_odd(spark, odd_dir):
    assert_same(cn.envelope_unwrap_job(spark, odd_dir), odd_dir, cn.ENVELOPE_UNWRAP_SQL)


def test_connector_deletes_match_sql(spark, mid_dir):
    assert_same(cn.connector_deletes_job(spark, mid_dir), mid_dir, cn.CONNECTOR_DELETES_SQL)


def test_envelope_rejects(spark):
    # made-up connector messages: valid, null payload, bare payload, broken, null
    values = [
        '{"schema":{"type":"struct"},"payload":{"Id":1,"User":null}}',
        '{"schema":{"type":"struct"},"payload":null}',
        '{"Id":2}',
        '{"schema":',
        None,
    ]
    rows = [("k", v, "connect.statuses", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    assert [(r["id"], r["user_id"]) for r in cn.unwrap_statuses(df).collect()] == [(1, None)]
    assert sorted(r["offset"] for r in cn.envelope_rejects(df).collect()) == [1, 2, 3, 4]


def test_connector_ingest_round_trip(spark, mid_dir):
    written = cn.connector_ingest_job(spark, mid_dir, process_deletes=True)
    statuses = written.where(F.col("topic") == cn.STATUS_TOPIC)
    unwrapped = cn.unwrap_statuses(statuses)
    assert unwrapped.count() == statuses.count() > 0
    keys = [json.loads(r["key"]) for r in statuses.limit(20).collect()]
    assert all(k["payload"]["Id"] is not None for k in keys)
    sample = {r["offset"]: r for r in unwrapped.collect()}
    con = duckdb.connect()
    raw = con.execute(f"SELECT \"partition\", \"offset\", value FROM '{mid_dir}/tweet_log.parquet'").fetchall()
    for partition, offset, value in raw[:400]:
        r = [u for u in unwrapped.where((F.col("partition") == partition) & (F.col("offset") == offset)).collect()] if offset in sample else []
        if r:
            doc = json.loads(value)
            assert r[0]["id"] == doc["id"] and r[0]["text"] == doc["text"]
            break
    deletes = cn.unwrap_deletes(written.where(F.col("topic") == cn.DELETE_TOPIC))
    assert deletes.where(F.col("status_id").isNull()).count() == 0


def _dom_names(document):
    if document is None:
        return None
    try:
        dom = minidom.parseString(document)
    except ExpatError:
        return None
    return "".join("\\" + e.tagName for e in dom.getElementsByTagName("*"))


def test_xml_hand_cases(spark):
    # made-up documents, one of them deliberately malformed
    docs = [
        (1, "<data><employee><name>A</name><title/></employee></data>"),
        (2, "<a><!-- <x/> --><n:b/><![CDATA[<y>]]></a>"),
        (3, "<a><b></a>"),
        (4, None),
        (5, '<?xml version="1.0"?>\n<data>\n  <hr:employee id="1"><name>B &amp; C</name></hr:employee>\n</data>'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, xml string")
    got = {r["doc_id"]: r["names"] for r in staff.element_names(df).collect()}
    assert got == {1: "\\data\\employee\\name\\title", 2: "\\a\\n:b", 3: None, 4: None, 5: "\\data\\hr:employee\\name"}


def test_xml_matches_dom_walk(spark, mid_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT doc_id, xml FROM '{mid_dir}/staff_xml.parquet'").fetchall()
    want = {d: _dom_names(x) for d, x in rows}
    got = {r["doc_id"]: r["names"] for r in staff.xml_element_names_job(spark, mid_dir).collect()}
    assert got == want
    assert any(v is None for v in want.values()) and any(v for v in want.values())
