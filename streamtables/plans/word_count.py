"""Word counts over the line log.

Lines are lower-cased and split on runs of non-word characters (see
``streamtables.functions.text``); each distinct word is counted. Null lines
cannot be split and are set aside in a reject table with their record ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.text import unicode_words, words
from streamtables.functions.wire import bytes_long, bytes_text, is_long_bytes, is_utf8, long_bytes, text_bytes
from streamtables.operators.transforms import flat_map_values
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sources.records import distinct_records, read_topic_table

LINES_TABLE = "text_lines"


def accepted_lines(records: DataFrame) -> DataFrame:
    """Distinct records with a non-null line, reduced to their id and text."""
    kept = records.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "value")
    return distinct_records(kept)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Distinct records whose line is null: they count nothing."""
    nulls = records.where(F.col("value").isNull()).select("key", "topic", "partition", "offset", "timestamp")
    return distinct_records(nulls).withColumn("reason", F.lit("null_line"))


def tokens(lines: DataFrame, tokenizer=words) -> DataFrame:
    """One row per word occurrence."""
    return flat_map_values(lines.select("value"), tokenizer(F.col("value"))).toDF("word")


def word_count(lines: DataFrame, tokenizer=words) -> DataFrame:
    """``word, count`` over accepted lines. The count aggregates partially
    right after ``explode``, so frequent words leave each task as one row."""
    return tokens(lines, tokenizer).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize(lines: DataFrame) -> DataFrame:
    """Each accepted line's ordered word list, one row per record."""
    return lines.select("topic", "partition", "offset", words(F.col("value")).alias("words"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word in code point order.
    ``orderBy().limit(k)`` keeps ``k`` rows per task before merging."""
    first = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return first.select(rank.cast("int").alias("rank"), "word", "count")


def approx_top_words(lines: DataFrame, k: int = 20, eps: float = 0.0005) -> DataFrame:
    """The most frequent words with counts within ``eps * N`` (N = all word
    occurrences), from one pass with Spark's ``approx_top_k``. Its sketch of M
    tracked words is off by at most ``3.5 * N / M``; tasks merge sketches, not words."""
    tracked = max(k, math.ceil(3.5 / eps))
    found = tokens(lines).agg(F.expr(f"approx_top_k(word, {int(k)}, {tracked})").alias("top"))
    return found.select(F.inline("top")).toDF("word", "est_count")


def approx_distinct_words(lines: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct words (standard error
    ``relative_sd``) and the exact number of word occurrences, in one pass."""
    return tokens(lines).agg(
        F.approx_count_distinct("word", rsd=relative_sd).cast("bigint").alias("distinct_words"),
        F.count(F.lit(1)).alias("total_words"),
    )


def wire_encode(counts: DataFrame) -> DataFrame:
    """Word counts as wire records: UTF-8 key bytes, 8-byte big-endian value."""
    return counts.select(text_bytes(F.col("word")).alias("key"), long_bytes(F.col("count")).alias("value"))


def wire_valid(records: DataFrame) -> Column:
    """Wire records with a UTF-8 key and an 8-byte value."""
    return is_utf8(F.col("key")) & is_long_bytes(F.col("value"))


def wire_decode(records: DataFrame) -> DataFrame:
    """Well-formed wire records decoded into ``word, count``."""
    return records.where(wire_valid(records)).select(
        bytes_text(F.col("key")).alias("word"), bytes_long(F.col("value")).alias("count")
    )


def wire_rejects(records: DataFrame) -> DataFrame:
    """Wire records whose key is not UTF-8 or whose value is not 8 bytes."""
    return records.where(~wire_valid(records)).withColumn(
        "reason",
        F.when(~is_utf8(F.col("key")), F.lit("bad_utf8_key")).otherwise(F.lit("bad_long_value")),
    )


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------
# DuckDB lower-cases İ (U+0130) to a bare i; full Unicode lower-casing gives i
# followed by U+0307 COMBINING DOT ABOVE, so the SQL spells that mapping out.

# Distinct records with a line; words as ASCII runs plus the leading empty word.
WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM text_lines WHERE value IS NOT NULL
)
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '\w+')) AS word FROM lines
  UNION ALL
  SELECT '' FROM lines WHERE regexp_matches(lower(replace(value, 'İ', 'i' || chr(775))), '\A(\W+\w|\z)')
) GROUP BY word
"""

TOP_WORDS_SQL = r"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM (""" + WORD_COUNT_SQL + r""") ORDER BY count DESC, word LIMIT 20
"""

WORD_COUNT_UNICODE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM text_lines WHERE value IS NOT NULL
)
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[\pL\pM\p{Nd}_]+')) AS word FROM lines
) GROUP BY word
"""

TOKENIZE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", lower(replace(value, 'İ', 'i' || chr(775))) AS line
  FROM text_lines WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset",
  CASE WHEN regexp_matches(line, '\A(\W+\w|\z)') THEN list_concat([''], regexp_extract_all(line, '\w+'))
       ELSE regexp_extract_all(line, '\w+') END AS words
FROM lines
"""

WIRE_ENCODE_SQL = r"""
SELECT encode(word) AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM (""" + WORD_COUNT_SQL + r""")
"""


# Jobs -----------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_table(spark, tables_dir, LINES_TABLE)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word count table and the null-line rejects; return the counts."""
    run = new_run_dir(spark, "word_count")
    records = _lines(spark, tables_dir)
    write_table(rejected_lines(records), f"{run}/rejects")
    write_table(word_count(accepted_lines(records)), f"{run}/word_count")
    return read_table(spark, f"{run}/word_count")


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line record with its ordered word list."""
    return tokenize(accepted_lines(_lines(spark, tables_dir)))


def word_count_unicode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of runs of Unicode letters, marks, digits and underscore."""
    return word_count(accepted_lines(_lines(spark, tables_dir)), tokenizer=unicode_words)


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ranked, ties broken by word."""
    return top_words(word_count(accepted_lines(_lines(spark, tables_dir))), k)


def approx_top_words_job(spark: SparkSession, tables_dir: str, k: int = 20, eps: float = 0.0005) -> DataFrame:
    """Frequent words with counts within eps times the number of words."""
    return approx_top_words(accepted_lines(_lines(spark, tables_dir)), k, eps)


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words and the exact number of words."""
    return approx_distinct_words(accepted_lines(_lines(spark, tables_dir)))


def wire_encode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as wire records (UTF-8 key, 8-byte big-endian count)."""
    return wire_encode(word_count(accepted_lines(_lines(spark, tables_dir))))


def wire_decode_job(spark: SparkSession, wire_path: str) -> DataFrame:
    """Decode the wire records at ``wire_path``; malformed records go to a
    reject table beside the result."""
    run = new_run_dir(spark, "wire_decode")
    records = spark.read.schema("key binary, value binary").parquet(wire_path)
    write_table(wire_rejects(records), f"{run}/rejects")
    write_table(wire_decode(records), f"{run}/words")
    return read_table(spark, f"{run}/words")
