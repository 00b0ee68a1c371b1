import json
from datetime import datetime

from pyspark.sql import functions as F

from streamtables.operators import transforms as tf
from streamtables.plans import bank_balance as bb
from streamtables.sources.generate import generate_transactions, keyed_messages

RECORD_DDL = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def test_generated_transaction_is_valid(spark):
    df = generate_transactions(spark, ["TRN-1"], 1)
    row = df.first()
    assert row["key"] == "TRN-1"
    body = json.loads(row["value"])
    assert body["name"] == "TRN-1"
    assert 0 <= body["amount"] < 100
    assert datetime.strptime(body["time"], "%Y-%m-%dT%H:%M:%SZ")


def test_generated_log_feeds_the_balance(spark):
    accounts = ["ann", "bo", "cy"]
    df = generate_transactions(spark, accounts, 300, seed=7)
    assert df.count() == 300
    again = {tuple(r) for r in generate_transactions(spark, accounts, 300, seed=7).collect()}
    assert {tuple(r) for r in df.collect()} == again
    balances = {r["key"]: r["count"] for r in bb.bank_balance(bb.decode_transactions(df)).collect()}
    assert balances == {"ann": 100, "bo": 100, "cy": 100}
    per_key = df.groupBy("key").agg(F.count_distinct("partition").alias("p")).collect()
    assert all(r["p"] == 1 for r in per_key)


def test_keyed_messages(spark):
    numbers = spark.range(10).withColumnRenamed("id", "number")
    rows = keyed_messages(numbers, "meter-", "reading ").orderBy("offset").collect()
    assert [r["key"] for r in rows] == [f"meter-{i}" for i in range(10)]
    assert rows[3]["value"] == "reading 3"


def test_record_verbs(spark):
    # made-up votes passing through the verbs of the colour job
    rows = [(None, "Ann,Red", "t", 0, 0, None), (None, "bo", "t", 0, 1, None), (None, "cy,pink", "t", 0, 2, None), (None, None, "t", 0, 3, None)]
    df = spark.createDataFrame(rows, RECORD_DDL)
    out = (
        df.transform(lambda d: tf.filter_contains(d, ","))
        .transform(lambda d: tf.select_key(d, F.lower(tf.delimited_field(F.col("value"), 0))))
        .transform(lambda d: tf.map_values(d, F.lower(tf.delimited_field(F.col("value"), 1))))
        .transform(lambda d: tf.filter_allowed(d, ["red", "green", "blue"]))
    )
    assert [(r["key"], r["value"]) for r in out.collect()] == [("ann", "red")]
    words = tf.flat_map_values(df.where("value is not null"), F.split(F.col("value"), ","), with_position=True)
    assert words.where("offset = 0").select("pos", "value").orderBy("pos").collect()[1]["value"] == "Red"
    assert tf.filter_threshold(df, F.col("offset"), 1).count() == 2
