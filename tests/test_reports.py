"""Reports worked out by hand over small made-up logs."""

import datetime as dt
import json

from streamtables.plans import bank_balance as bb
from streamtables.plans import mentions, staff

RECORDS = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def test_daily_statements(spark):
    def sent(offset, key, amount, time):
        value = json.dumps({"name": key, "amount": amount, "time": time})
        return (key, value, "t", 0, offset, dt.datetime(2026, 3, 1))

    rows = [
        sent(1, "a", 5, "2026-03-02T23:59:59Z"),
        sent(2, "a", -7, "2026-03-01T00:00:00Z"),
        sent(3, "a", 4, "1969-12-31T23:59:59Z"),
        sent(4, "b", 1, "2026-03-01T12:00:00Z"),
        sent(5, "a", 10, "2026-03-02T00:00:00.5Z"),
        sent(6, "a", 3, "no time"),
        (None, None, "t", 0, 7, None),
    ]
    decoded = bb.decode_transactions(spark.createDataFrame(rows, RECORDS))
    day = dt.date
    assert sorted(map(tuple, bb.account_statements(decoded).collect())) == [
        ("a", day(1969, 12, 31), 1, 4, 0, 4),
        ("a", day(2026, 3, 1), 1, -7, 4, -3),
        ("a", day(2026, 3, 2), 2, 15, -3, 12),
        ("b", day(2026, 3, 1), 1, 1, 0, 1),
    ]


def test_statements_end_at_the_balances(spark, mid_dir):
    last = {}
    for row in sorted(bb.account_statements_job(spark, mid_dir).collect()):
        assert row["opening"] == last.get(row["key"], (0, 0))[0]
        last[row["key"]] = (row["closing"], last.get(row["key"], (0, 0))[1] + row["count"])
    assert last == {r["key"]: (r["amount"], r["count"]) for r in bb.bank_balance_job(spark, mid_dir).collect()}


def test_keyword_mentions(spark):
    def doc(text, user, created="Sun Mar 01 23:12:30 +0000 2026"):
        return json.dumps({"text": text, "created_at": created, "user": {"id_str": user}})

    docs = [doc("Zed and zed++", "1"), doc("ZED!", "1"), doc("zed", None, "never"), doc("zeds", "2"), doc("zed++", "3", "Mon Mar 02 01:00:00 +0200 2026")]
    documents = spark.createDataFrame([(str(n), d) for n, d in enumerate(docs)], "id string, doc string")
    terms = spark.createDataFrame([("zed", True), (" ZED++ ", True), ("and", False)], "term string, active boolean")
    first = dt.date(2026, 3, 1)
    got = {(r["term"], r["day"]): (r["tweets"], r["authors"]) for r in mentions.keyword_mentions(documents, terms).collect()}
    assert got == {("zed", first): (3, 2), ("zed", None): (1, 0), ("zed++", first): (2, 2)}


def test_staff_records(spark, mid_dir):
    xml = (
        "<data xmlns:h='u'><employee id='1'><name>A &amp; <b>B</b></name><name>x</name><!-- <title>no</title> --></employee>"
        "<team><h:employee><h:title><![CDATA[<name>]]></h:title><employee id='3'><name/></employee></h:employee></team></data>"
    )
    rows = spark.createDataFrame([(1, xml), (2, "<data><employee></data>"), (3, None)], "doc_id bigint, xml string")
    found = rows.select("doc_id", staff.xml_employees(rows["xml"]).alias("e")).orderBy("doc_id").collect()
    assert [None if r["e"] is None else [tuple(e) for e in r["e"]] for r in found] == [
        [("1", "A & B", None), (None, None, "<name>"), ("3", "", None)],
        None,
        None,
    ]
    names = {r["doc_id"]: r["names"] for r in staff.xml_element_names_job(spark, mid_dir).collect()}
    counts = {r["doc_id"]: r["count"] for r in staff.staff_records_job(spark, mid_dir).groupBy("doc_id").count().collect()}
    want = {n: sum(part.rpartition(":")[2] == "employee" for part in text.split("\\")) for n, text in names.items() if text}
    assert counts == {n: count for n, count in want.items() if count}
