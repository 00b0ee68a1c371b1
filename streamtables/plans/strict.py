"""Strict runs: a job that rejects a record fails before it publishes anything."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.plans import bank_balance, favourite_color, tweets, word_count
from streamtables.session import new_run_dir
from streamtables.sinks.documents import latest_per_id
from streamtables.sinks.tables import read_table, write_table
from streamtables.sources.records import read_topic_table


class RejectedRecordError(ValueError):
    """Names one of the records that a strict job rejects, and how many there are."""

    def __init__(self, job: str, rejected: int, example: dict):
        where = ", ".join(f"{name} {example[name]}" for name in ("topic", "partition", "offset") if name in example)
        super().__init__(f"{job}: {rejected} records rejected, such as {where}: {example['reason']}")
        self.rejected = rejected


@dataclass(frozen=True)
class Outcome:
    """What a job makes of its input: its result table, and the records it rejects with ``reason``."""

    result: DataFrame
    rejects: DataFrame


def publish_strictly(job: str, outcome: Outcome, folder: str) -> str:
    """Write the result to a new ``folder``, or raise ``RejectedRecordError`` and
    write nothing if any record was rejected."""
    rejects = outcome.rejects.distinct()
    count = rejects.count()
    if count:
        raise RejectedRecordError(job, count, rejects.first().asDict())
    return write_table(outcome.result, folder)


def _balances(spark: SparkSession, tables_dir: str) -> Outcome:
    decoded = bank_balance.typed_transactions(bank_balance.read_transactions(spark, tables_dir), bank_balance.BALANCE_INPUT)
    return Outcome(bank_balance.bank_balance(decoded), bank_balance.transaction_rejects(decoded).drop("value"))


def _colours(spark: SparkSession, tables_dir: str) -> Outcome:
    parsed = favourite_color.read_votes(spark, tables_dir)
    rejects = favourite_color.vote_rejects(parsed).select("topic", "partition", "offset", "reason")
    return Outcome(favourite_color.favourite_color(favourite_color.valid_votes(parsed)), rejects)


def _words(spark: SparkSession, tables_dir: str) -> Outcome:
    lines = read_topic_table(spark, tables_dir, word_count.LINES_TABLE)
    rejects = word_count.rejected_lines(lines).select("topic", "partition", "offset", "reason")
    return Outcome(word_count.word_count(word_count.accepted_lines(lines)), rejects)


def _index(spark: SparkSession, tables_dir: str) -> Outcome:
    fields = tweets.status_fields(tweets.read_tweets(spark, tables_dir))
    matched = tweets.keyword_matches(fields, tweets.read_terms(spark, tables_dir))
    rejects = matched.where(F.col("id").isNull()).select("topic", "partition", "offset", F.lit("no_id").alias("reason"))
    return Outcome(latest_per_id(matched.where(F.col("id").isNotNull())).select("id", "doc"), rejects)


STRICT_JOBS: dict[str, Callable[[SparkSession, str], Outcome]] = {
    "bank_balance": _balances,
    "favourite_color": _colours,
    "word_count": _words,
    "index_tweets": _index,
}


def strict_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the main jobs strictly, each by itself, and report ``job, rejected,
    failed, published``."""
    run = new_run_dir(spark, "strict_jobs")
    rows = []
    for job, outcome in STRICT_JOBS.items():
        try:
            folder = publish_strictly(job, outcome(spark, tables_dir), f"{run}/{job}")
            rows.append((job, 0, False, read_table(spark, folder).count()))
        except RejectedRecordError as error:
            rows.append((job, error.rejected, True, 0))
    return spark.createDataFrame(rows, "job string, rejected bigint, failed boolean, published bigint")
