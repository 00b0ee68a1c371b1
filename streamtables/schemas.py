"""Schemas shared by every job."""

from pyspark.sql import types as T

# The decoded record of a topic: the columns a Kafka source yields once key and
# value are cast to text. Files of a landed topic carry exactly these columns.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

# A record is identified by where it sits in the log.
RECORD_ID = ["topic", "partition", "offset"]
