from pyspark.sql import functions as F

from streamtables.plans import word_count as wc
from tests.oracle import assert_same


def _lines(spark, values):
    rows = [(None, v, "lines.raw", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")


def test_token_rule_on_hand_cases(spark):
    # made-up lines covering the leading empty token, accents and separators
    cases = {
        "Red fox, red hen.": ["red", "fox", "red", "hen"],
        "#tag a_1": ["", "tag", "a_1"],
        "don't café": ["don", "t", "caf"],
        "": [""],
        "?!": [],
        "   ": [],
        "\n": [],
        "İx": ["i", "x"],
    }
    df = _lines(spark, list(cases))
    got = {r["offset"]: r["words"] for r in wc.tokenize(df).collect()}
    for i, (line, expected) in enumerate(cases.items()):
        assert got[i] == expected, line


def test_copies_and_nulls(spark):
    rows = [(None, "a b", "t", 0, 1, None), (None, "a b", "t", 0, 1, None), (None, None, "t", 0, 2, None)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    counts = {r["word"]: r["count"] for r in wc.word_count(wc.accepted_lines(df)).collect()}
    assert counts == {"a": 1, "b": 1}
    assert wc.rejected_lines(df).count() == 1


def test_word_count_matches_sql(spark, mid_dir):
    assert_same(wc.word_count_job(spark, mid_dir), mid_dir, wc.WORD_COUNT_SQL)


def test_word_count_on_odd_rows(spark, odd_dir):
    assert_same(wc.word_count_job(spark, odd_dir), odd_dir, wc.WORD_COUNT_SQL)


def test_top_words_matches_sql(spark, mid_dir):
    assert_same(wc.top_words_job(spark, mid_dir), mid_dir, wc.TOP_WORDS_SQL)


def test_unicode_words(spark, mid_dir):
    df = _lines(spark, ["don't café", "東京タワー and 🎉party", "x"])
    got = {r["word"]: r["count"] for r in wc.word_count(wc.accepted_lines(df), wc.unicode_words).collect()}
    assert got == {"don": 1, "t": 1, "café": 1, "東京タワー": 1, "and": 1, "party": 1, "x": 1}
    assert_same(wc.word_count_unicode_job(spark, mid_dir), mid_dir, wc.WORD_COUNT_UNICODE_SQL)


def test_tokenize_multiset_equals_counts(spark, mid_dir):
    toks = wc.tokenize_job(spark, mid_dir).select(F.explode("words").alias("word")).groupBy("word").count()
    counts = wc.word_count_job(spark, mid_dir)
    assert toks.exceptAll(counts.select("word", "count")).count() == 0
    assert counts.exceptAll(toks.select("word", "count")).count() == 0


def test_approx_top_words_within_error(spark, mid_dir):
    exact = {r["word"]: r["count"] for r in wc.word_count_job(spark, mid_dir).collect()}
    total = sum(exact.values())
    eps, k = 0.0005, 20
    got = {r["word"]: r["est_count"] for r in wc.approx_top_words_job(spark, mid_dir, k, eps).collect()}
    assert len(got) <= k
    for word, est in got.items():
        assert abs(est - exact[word]) <= eps * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for word, c in exact.items():
        if c > kth + 2 * eps * total:
            assert word in got


def test_approx_top_words_tight_capacity(spark, mid_dir):
    # a coarse error bound forces the summaries to evict words
    exact = {r["word"]: r["count"] for r in wc.word_count_job(spark, mid_dir).collect()}
    total = sum(exact.values())
    eps = 0.01
    got = {r["word"]: r["est_count"] for r in wc.approx_top_words_job(spark, mid_dir, 10, eps).collect()}
    for word, est in got.items():
        assert 0 <= exact[word] - est <= eps * total


def test_approx_distinct_words(spark, mid_dir):
    exact = wc.word_count_job(spark, mid_dir).agg(F.count("*").alias("d"), F.sum("count").alias("n")).first()
    got = wc.approx_distinct_words_job(spark, mid_dir).first()
    assert got["total_words"] == exact["n"]
    assert abs(got["distinct_words"] - exact["d"]) <= 0.03 * exact["d"]


def test_wire_round_trip(spark, mid_dir, scratch):
    encoded = wc.wire_encode_job(spark, mid_dir)
    sample = {bytes(r["key"]).decode(): bytes(r["value"]) for r in encoded.collect()}
    counts = {r["word"]: r["count"] for r in wc.word_count_job(spark, mid_dir).collect()}
    for word, raw in sample.items():
        assert len(raw) == 8 and int.from_bytes(raw, "big", signed=True) == counts[word]
    encoded.write.parquet(f"{scratch}/wire")
    decoded = wc.wire_decode_job(spark, f"{scratch}/wire")
    assert {r["word"]: r["count"] for r in decoded.collect()} == counts


def test_wire_bytes_edge_cases(spark):
    df = spark.createDataFrame([("", 1), ("x", 258), ("y", -1), ("z", 2**63 - 1)], "word string, count bigint")
    got = {bytes(r["key"]): bytes(r["value"]) for r in wc.wire_encode(df).collect()}
    assert got[b""] == bytes(7) + b"\x01"
    assert got[b"x"] == bytes(6) + b"\x01\x02"
    assert got[b"y"] == b"\xff" * 8
    # made-up wire records with invalid UTF-8 and a short value
    bad = spark.createDataFrame(
        [(b"\xff\xfe", bytes(8)), (b"ok", b"\x01"), (b"ok", bytes(8))], "key binary, value binary"
    )
    assert wc.wire_rejects(bad).count() == 2
    assert [tuple(r) for r in wc.wire_decode(bad).collect()] == [("ok", 0)]


def test_tokenize_matches_sql(spark, mid_dir):
    assert_same(wc.tokenize_job(spark, mid_dir), mid_dir, wc.TOKENIZE_SQL)


def test_wire_encode_matches_sql(spark, mid_dir):
    assert_same(wc.wire_encode_job(spark, mid_dir), mid_dir, wc.WIRE_ENCODE_SQL)
