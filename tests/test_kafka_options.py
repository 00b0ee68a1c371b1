import json

import pytest

from streamtables.sinks.kafka import kafka_rows, kafka_writer_options
from streamtables.sources.kafka import decode_kafka, kafka_options, read_kafka


def test_seek_offsets_become_json():
    # made-up broker address; nothing connects to it
    options = kafka_options("broker.invalid:9092", ["bank.transactions"], {"bank.transactions": {0: 15}})
    assert json.loads(options["startingOffsets"]) == {"bank.transactions": {"0": 15}}
    assert options["subscribe"] == "bank.transactions"


def test_writer_is_a_safe_producer():
    options = kafka_writer_options("broker.invalid:9092", "tweets.popular")
    assert options["kafka.acks"] == "all" and options["kafka.enable.idempotence"] == "true"


def test_decode_gives_the_record_schema(spark):
    raw = spark.createDataFrame(
        [(b"k", b"\xffv", "t", 0, 1, None)], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    row = decode_kafka(raw).first()
    assert row["key"] == "k" and row["value"].endswith("v") and row["offset"] == 1
    assert kafka_rows(decode_kafka(raw)).columns == ["key", "value", "topic"]


def test_missing_connector_fails_clearly(spark):
    with pytest.raises(Exception):
        read_kafka(spark, kafka_options("broker.invalid:9092", ["t"])).count()
