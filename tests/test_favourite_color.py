from pyspark.sql import functions as F

from streamtables.plans import favourite_color as fc
from tests.oracle import assert_same

RECORD_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def _votes(spark, values):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    rows = [(None, v, "colour.votes", 0, i, base + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_DDL)


# made-up votes, clean and dirty
HAND_VOTES = ["ann,blue", "bo,GREEN", "ANN,red", "bo,yellow", "cy, red", "cy,red,extra", "nocomma", ",green", "dee,", None, ","]


def test_hand_worked_votes(spark):
    parsed = fc.parse_votes(_votes(spark, HAND_VOTES))
    votes = fc.valid_votes(parsed)
    counts = {r["color"]: r["count"] for r in fc.favourite_color(votes).collect()}
    assert counts == {"red": 2, "green": 2, "blue": 0}
    rejected = sorted(r["offset"] for r in fc.vote_rejects(parsed).collect())
    assert rejected == [8, 9, 10]
    current = {r["user"]: r["color"] for r in fc.current_votes(votes).collect()}
    assert current == {"ann": "red", "bo": "green", "cy": "red", "": "green"}
    deltas = sorted((r["offset"], r["color"], r["delta"]) for r in fc.color_deltas(votes, chunk_millis=2000).collect())
    assert deltas == [(0, "blue", 1), (1, "green", 1), (2, "blue", -1), (2, "red", 1), (5, "red", 1), (7, "green", 1)]


def test_favourite_color_matches_sql(spark, mid_dir):
    assert_same(fc.favourite_color_job(spark, mid_dir), mid_dir, fc.FAVOURITE_COLOR_SQL)


def test_favourite_color_on_odd_rows(spark, odd_dir):
    assert_same(fc.favourite_color_job(spark, odd_dir), odd_dir, fc.FAVOURITE_COLOR_SQL)


def test_current_votes_matches_sql(spark, mid_dir):
    assert_same(fc.current_votes_job(spark, mid_dir), mid_dir, fc.CURRENT_VOTES_SQL)


def test_color_deltas_matches_sql(spark, mid_dir):
    assert_same(fc.color_deltas_job(spark, mid_dir), mid_dir, fc.COLOR_DELTAS_SQL)


def test_deltas_sum_to_counts(spark, mid_dir):
    sums = {r["color"]: r["s"] for r in fc.color_deltas_job(spark, mid_dir).groupBy("color").agg(F.sum("delta").alias("s")).collect()}
    counts = {r["color"]: r["count"] for r in fc.favourite_color_job(spark, mid_dir).collect()}
    assert sums == counts
