import json

from pyspark.sql import functions as F

from streamtables.plans import bank_balance as bb
from tests.oracle import assert_same

RECORD_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def _txns(spark, rows):
    data = [(k, v, "bank.transactions", 0, i, None) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_DDL)


def test_hand_worked_transactions(spark):
    # made-up transactions with the awkward amounts and times
    rows = [
        ("a", '{"amount":10,"time":"2024-01-01T00:00:05Z"}'),
        ("a", '{"amount":-3,"time":"2024-01-01T00:00:01Z"}'),
        ("a", '{"amount":2.9,"time":"2024-01-01T00:00:06.120999Z"}'),
        ("a", '{"amount":"7","time":"2024-01-01T00:00:07Z"}'),
        ("b", '{"amount":1,"time":"1969-12-31T00:00:00Z"}'),
        ("b", '{"time":"2024-01-01T00:00:08Z"}'),
        ("b", '{"amount":1,"time":"2024-01-01"}'),
        (None, '{"amount":5,"time":"2024-01-01T00:00:09Z"}'),
        ("c", "{broken"),
        ("c", '{"amount":true}'),
        ("c", '{"amount":null,"time":"2024-02-30T00:00:00Z"}'),
        ("c", '{"amount":null,"time":"2024-03-01T00:00:00.5+01:00"}'),
        ("c", None),
        ("d", ' {"amount": 3000000000, "time": "2026-03-01T00:00:00.123456789Z"}'),
        ("d", '{"amount":-0.5,"time":"2026-03-01T00:00:00.000Z","amount":1}'),
    ]
    decoded = bb.decode_transactions(_txns(spark, rows))
    balances = {r["key"]: (r["count"], r["amount"], r["time"]) for r in bb.bank_balance(decoded).collect()}
    assert balances == {
        "a": (4, 9, "2024-01-01T00:00:07Z"),
        "b": (1, 1, "1970-01-01T00:00:00Z"),
        "d": (1, 3000000000, "2026-03-01T00:00:00.123Z"),
    }
    reasons = {r["offset"]: r["reason"] for r in bb.transaction_rejects(decoded).collect()}
    assert reasons == {5: "no_amount", 6: "bad_time", 8: "bad_json", 9: "no_time", 10: "bad_time", 11: "bad_time", 12: "bad_json", 14: "bad_json"}
    log = bb.bank_balance_changelog(decoded, chunk_offsets=2).orderBy("key", "offset").collect()
    assert [(r["key"], r["count"], r["amount"], r["time"]) for r in log if r["key"] == "a"] == [
        ("a", 1, 10, "2024-01-01T00:00:05Z"),
        ("a", 2, 7, "2024-01-01T00:00:05Z"),
        ("a", 3, 9, "2024-01-01T00:00:06.120Z"),
        ("a", 4, 9, "2024-01-01T00:00:07Z"),
    ]
    assert json.loads(log[0]["value"]) == {"count": 1, "amount": 10, "time": "2024-01-01T00:00:05Z"}
    assert list(json.loads(log[0]["value"])) == ["count", "amount", "time"]


def test_time_zone_does_not_matter(spark):
    rows = [("a", '{"amount":1,"time":"2024-06-01T23:30:00.250Z"}')]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = bb.bank_balance(bb.decode_transactions(_txns(spark, rows))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["time"] == "2024-06-01T23:30:00.250Z"


def test_balance_matches_sql(spark, mid_dir):
    assert_same(bb.bank_balance_job(spark, mid_dir), mid_dir, bb.BANK_BALANCE_SQL)


def test_balance_on_odd_rows(spark, odd_dir):
    assert_same(bb.bank_balance_job(spark, odd_dir), odd_dir, bb.BANK_BALANCE_SQL)


def test_decode_matches_sql(spark, mid_dir):
    assert_same(bb.decode_transactions_job(spark, mid_dir), mid_dir, bb.DECODE_TRANSACTIONS_SQL)


def test_rejects_match_sql(spark, mid_dir):
    assert_same(bb.transaction_rejects_job(spark, mid_dir), mid_dir, bb.TRANSACTION_REJECTS_SQL)


def test_changelog_matches_sql(spark, mid_dir):
    assert_same(bb.bank_balance_changelog_job(spark, mid_dir), mid_dir, bb.BANK_BALANCE_CHANGELOG_SQL)


def test_changelog_small_chunks_equal_one_chunk(spark, mid_dir):
    def changelog(chunk):
        decoded = bb.typed_transactions(bb.read_transactions(spark, mid_dir))
        return {tuple(r) for r in bb.bank_balance_changelog(decoded, chunk_offsets=chunk).collect()}

    assert changelog(7) == changelog(1 << 40)


def test_changelog_last_rows_equal_balances(spark, mid_dir):
    log = bb.bank_balance_changelog(bb.typed_transactions(bb.read_transactions(spark, mid_dir)))
    last = log.groupBy("key").agg(F.max_by(F.struct("count", "amount", "time"), F.struct("partition", "offset")).alias("b")).select("key", "b.*")
    balances = bb.bank_balance(bb.typed_transactions(bb.read_transactions(spark, mid_dir)))
    assert {tuple(r) for r in last.collect()} == {tuple(r) for r in balances.collect()}


def test_envelope_wrap_round_trip(spark, mid_dir):
    wrapped = {r["key"]: json.loads(r["value"]) for r in bb.envelope_wrap_job(spark, mid_dir).collect()}
    balances = {r["key"]: r for r in bb.bank_balance_job(spark, mid_dir).collect()}
    assert wrapped.keys() == balances.keys()
    for key, message in wrapped.items():
        assert [f["field"] for f in message["schema"]["fields"]] == ["count", "amount", "time"]
        assert message["schema"]["optional"] is False
        b = balances[key]
        assert message["payload"] == {"count": b["count"], "amount": b["amount"], "time": b["time"]}


def test_time_text_in_daylight_saving_gap(spark):
    # 02:30 on 2024-03-10 does not exist in New York local time
    rows = [("a", '{"amount":1,"time":"2024-03-10T02:30:00.007Z"}'), ("b", '{"amount":1,"time":"1969-07-20T20:17:40Z"}')]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["key"]: r["time"] for r in bb.bank_balance(bb.decode_transactions(_txns(spark, rows))).collect()}
        steps = {r["key"]: r["time"] for r in bb.bank_balance_changelog(bb.decode_transactions(_txns(spark, rows))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {"a": "2024-03-10T02:30:00.007Z", "b": "1970-01-01T00:00:00Z"}
    assert steps == got


def test_format_epoch_millis_matches_python(spark):
    import datetime as dt

    from streamtables.functions.time import format_epoch_millis

    samples = [0, 1, 999, 1000, 86_399_999, 86_400_000, 1_709_251_199_999, 4_102_444_800_123, 951_782_400_000]
    df = spark.createDataFrame([(m,) for m in samples], "ms bigint")
    got = {r["ms"]: r["t"] for r in df.select("ms", format_epoch_millis(F.col("ms")).alias("t")).collect()}
    for m in samples:
        d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m)
        text = d.strftime("%Y-%m-%dT%H:%M:%S") + (f".{m % 1000:03d}" if m % 1000 else "") + "Z"
        assert got[m] == text
