import itertools
import json
import unicodedata

import duckdb

from streamtables.plans import tweets as tw
from tests.oracle import assert_same

RECORD_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def _tweets(spark, values):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    rows = [(None, v, "tweets.raw", 0, i, base + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_DDL)


def test_follower_rules(spark):
    # made-up statuses covering each follower-count shape
    values = [
        '{"id_str":"1","user":{"followers_count":1001}}',
        '{"id_str":"2","user":{"followers_count":1000}}',
        '{"id_str":"3","user":{"followers_count":"1500"}}',
        '{"id_str":"4","user":{"followers_count":1000.9}}',
        '{"id_str":"5","user":{"followers_count":1001.2}}',
        '{"id_str":"6","user":{"followers_count":true}}',
        '{"id_str":"7","user":{"followers_count":"15e3"}}',
        '{"user":{"followers_count":5000}}',
        "{broken",
        "",
        None,
        '{"id_str":8,"user":null}',
        '{"delete":{"status":{"id":1,"id_str":"1"}}}',
        '{"id_str":"9","user":{"followers_count":"-2000"}}',
        '{"id_str":"10","user":{"followers_count":30000000000}}',
    ]
    fields = {r["offset"]: (r["id"], r["followers"], r["is_delete"]) for r in tw.status_fields(_tweets(spark, values)).collect()}
    assert fields[0] == ("1", 1001, False)
    assert fields[2] == ("3", 1500, False)
    assert fields[3][1] == 1000 and fields[4][1] == 1001 and fields[5][1] == 1 and fields[6][1] == 0
    assert fields[8] == (None, 0, False) and fields[9] == (None, 0, False) and fields[10] == (None, 0, False)
    assert fields[11] == (None, 0, False)
    assert fields[12] == (None, 0, True)
    assert fields[13][1] == -2000 and fields[14][1] == 30000000000
    kept = sorted(r["offset"] for r in tw.popular_tweets(_tweets(spark, values)).collect())
    assert kept == [0, 2, 4, 7, 14]


def test_status_fields_match_sql(spark, mid_dir):
    assert_same(tw.status_fields_job(spark, mid_dir), mid_dir, tw.STATUS_FIELDS_SQL)


def test_popular_tweets_match_sql(spark, mid_dir):
    assert_same(tw.popular_tweets_job(spark, mid_dir), mid_dir, tw.POPULAR_TWEETS_SQL)


def test_popular_tweets_odd(spark, odd_dir):
    assert_same(tw.popular_tweets_job(spark, odd_dir), odd_dir, tw.POPULAR_TWEETS_SQL)


def test_route_statuses_match_sql(spark, mid_dir):
    assert_same(tw.route_statuses_job(spark, mid_dir), mid_dir, tw.ROUTE_STATUSES_SQL)


def test_route_with_deletes(spark, mid_dir):
    routed = tw.route_statuses_job(spark, mid_dir, process_deletes=True)
    topics = {r["topic"]: r["count"] for r in routed.groupBy("topic").count().collect()}
    fields = tw.status_fields_job(spark, mid_dir)
    assert topics["tweets.deletes"] == fields.where("is_delete").count()


def test_upsert_documents_match_sql(spark, mid_dir):
    assert_same(tw.upsert_documents_job(spark, mid_dir), mid_dir, tw.UPSERT_DOCUMENTS_SQL)


def test_upsert_documents_odd(spark, odd_dir):
    assert_same(tw.upsert_documents_job(spark, odd_dir), odd_dir, tw.UPSERT_DOCUMENTS_SQL)


def _is_word_char(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"


def _mentions(text: str, term: str) -> bool:
    low = text.lower()
    start = low.find(term)
    while start >= 0:
        end = start + len(term)
        before_ok = start == 0 or not _is_word_char(low[start - 1])
        after_ok = end == len(low) or not _is_word_char(low[end])
        if before_ok and after_ok:
            return True
        start = low.find(term, start + 1)
    return False


def _brute_force_matches(tables_dir):
    con = duckdb.connect()
    terms = {t.strip().lower() for (t,) in con.execute(f"SELECT term FROM '{tables_dir}/track_terms.parquet' WHERE active").fetchall()}
    terms.discard("")
    records = con.execute(f"SELECT DISTINCT \"partition\", \"offset\", value FROM '{tables_dir}/tweet_log.parquet'").fetchall()
    hits = set()
    for partition, offset, value in records:
        try:
            doc = json.loads(value)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("text"), str):
            continue
        if any(_mentions(doc["text"], t) for t in terms):
            hits.add((partition, offset))
    return hits


def test_keyword_rule_on_hand_cases(spark):
    # made-up statuses around the term boundary rule
    texts = ["ZORBIC!", "#zorbic", "zorbics", "xzorbic", "love vexa++ much", "vexa+", "nim.js rocks", "nimXjs", "t*kin", "tokin", "kafo  metrics", "kafo metrics!", "lüttra", "LÜTTRA.", "snek_case", "snek_cases", "ok #ublar", "ok#ublar", "_zorbic"]
    values = [json.dumps({"id_str": str(i), "text": t}) for i, t in enumerate(texts)]
    terms = spark.createDataFrame(
        [("zorbic", True), ("vexa++", True), ("nim.js", True), ("t*kin", True), ("kafo metrics", True), (" Lüttra", True), ("snek_case", True), ("#ublar", True), ("quell", False)],
        "term string, active boolean",
    )
    got = sorted(r["offset"] for r in tw.keyword_matches(tw.status_fields(_tweets(spark, values)), terms).collect())
    want = [i for i, t in enumerate(texts) if any(_mentions(t, term.strip().lower()) for term in ["zorbic", "vexa++", "nim.js", "t*kin", "kafo metrics", " Lüttra", "snek_case", "#ublar"])]
    assert got == want
    assert want == [0, 1, 4, 6, 8, 11, 12, 13, 14, 16]


def test_filter_keywords_matches_brute_force(spark, mid_dir):
    got = {(r["partition"], r["offset"]) for r in tw.filter_keywords_job(spark, mid_dir).collect()}
    assert got == _brute_force_matches(mid_dir)


def test_any_number_of_terms_matches_like_brute_force(spark):
    # made-up terms: hundreds of symbol-only ones, and thousands of mixed ones
    symbols = ["".join(chars) for size in (2, 3) for chars in itertools.product("+-*=~^", repeat=size)][:257]
    mixed = [f"{word}{mark}{n}" for n in range(2500) for word, mark in (("ab", " "), ("x", "-"), ("", "#"), ("y", "++"))]
    texts = [f"some {term} here" for term in symbols[::9] + mixed[::977]]
    texts += [f"a{symbols[-1]}b", "x-2500", "nothing at all", "ab  7", "+", "~~~~", "AB 7!", "#12 and #99999"]
    fields = tw.status_fields(_tweets(spark, [json.dumps({"id_str": "1", "text": text}) for text in texts]))
    for terms in (symbols, symbols + mixed):
        rows = spark.createDataFrame([(term, True) for term in terms], "term string, active boolean")
        got = sorted(r["offset"] for r in tw.keyword_matches(fields, rows).collect())
        assert got == [k for k, text in enumerate(texts) if any(_mentions(text, term) for term in terms)]


def test_index_tweets(spark, mid_dir):
    hits = _brute_force_matches(mid_dir)
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT \"partition\", \"offset\", \"timestamp\", value FROM '{mid_dir}/tweet_log.parquet'").fetchall()
    latest = {}
    for partition, offset, ts, value in rows:
        if (partition, offset) not in hits:
            continue
        doc = json.loads(value)
        if not isinstance(doc.get("id_str"), str):
            continue
        pos = (ts, partition, offset)
        if doc["id_str"] not in latest or latest[doc["id_str"]][0] < pos:
            latest[doc["id_str"]] = (pos, value)
    got = {r["id"]: r["doc"] for r in tw.index_tweets_job(spark, mid_dir).collect()}
    assert got == {k: v for k, (_, v) in latest.items()}
