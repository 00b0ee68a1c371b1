"""Account balances over the transaction log.

A transaction is a record keyed by account whose value is JSON
``{"name", "amount", "time"}``. Grouping is by record key; ``name`` is never
used. Per account the job keeps the number of counted transactions, the sum of
their amounts and the latest of their times (never before the epoch).

Amounts: a JSON integer counts as is (64-bit), a fraction is cut toward zero,
text, a boolean or JSON null add 0 but the transaction still counts. Rejected
(counting nothing): a value that is not a JSON object, no amount, no time, or a
time not of the form ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]Z``. Records with a null key
are skipped. Transactions sent twice (new offset) count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.envelope import connect_schema, wrap
from streamtables.functions.json import amount_value, field, is_json_object, json_type, string_field, with_parsed
from streamtables.functions.time import epoch_millis, format_epoch_millis, instant_millis
from streamtables.operators.running import running_aggregates
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table
from streamtables.sources.records import distinct_records, read_topic_table

TXN_TABLE = "txn_log"

# Offsets per chunk of a running scan: a hot account's changelog is computed
# by as many tasks as it has chunks.
CHUNK_OFFSETS = 1 << 20

BALANCE_SCHEMA = T.StructType(
    [
        T.StructField("count", T.LongType(), False),
        T.StructField("amount", T.LongType(), False),
        T.StructField("time", T.StringType(), False),
    ]
)


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions, one row per input row.

    Columns: key, topic, partition, offset, value, name, amount, time (UTC
    timestamp cut to milliseconds), time_ms (epoch milliseconds), reason (why
    it is rejected, NULL when accepted) and valid (counted by the balance).
    """
    parsed = with_parsed(records)
    shaped = parsed.select(
        "*",
        is_json_object(F.col("value"), F.col("_v")).alias("_object"),
        field(F.col("_v"), "$.amount").alias("_amount"),
        field(F.col("_v"), "$.time").alias("_time"),
        string_field(F.col("_v"), "$.name").alias("name"),
    )
    timed = shaped.select(
        "*",
        instant_millis(
            F.when(json_type(F.col("_time")) == "STRING", F.try_variant_get(F.col("_time"), "$", "string"))
        ).alias("time"),
    )
    reason = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("_amount").isNull(), F.lit("no_amount"))
        .when(F.col("_time").isNull(), F.lit("no_time"))
        .when(F.col("time").isNull(), F.lit("bad_time"))
    )
    return timed.select(
        "key",
        "topic",
        "partition",
        "offset",
        "value",
        F.when(F.col("_object"), F.col("name")).alias("name"),
        F.when(F.col("_object"), amount_value(F.col("_amount"))).alias("amount"),
        F.when(F.col("_object"), F.col("time")).alias("time"),
        F.when(F.col("_object"), epoch_millis(F.col("time"))).alias("time_ms"),
        reason.alias("reason"),
        (F.col("key").isNotNull() & reason.isNull()).alias("valid"),
    )


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The typed columns a reader of the decoded log sees."""
    return decoded.select("key", "partition", "offset", "name", "amount", "time", "valid")


def transaction_rejects(decoded: DataFrame) -> DataFrame:
    """Keyed transactions the balance cannot count, with the first reason."""
    return decoded.where(F.col("key").isNotNull() & F.col("reason").isNotNull()).select(
        "key", "partition", "offset", "value", "reason"
    )


def balance_time(latest_ms) -> F.Column:
    """Latest time as text, never before the epoch."""
    return format_epoch_millis(F.greatest(latest_ms, F.lit(0).cast("bigint")))


def bank_balance(decoded: DataFrame) -> DataFrame:
    """``key, count, amount, time`` per account, from counted transactions.
    Count, sum and max combine map-side, so a hot account is pre-aggregated
    in every task before the shuffle."""
    per_key = (
        decoded.where(F.col("valid"))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("amount").alias("amount"),
            F.max("time_ms").alias("_latest"),
        )
    )
    return per_key.select("key", "count", "amount", balance_time(F.col("_latest")).alias("time"))


def balance_value(count, amount, time) -> F.Column:
    """Compact JSON of a balance, fields in the order count, amount, time."""
    return F.to_json(F.struct(count.alias("count"), amount.alias("amount"), time.alias("time")))


def bank_balance_changelog(decoded: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """The balance after every counted transaction, in (partition, offset)
    order per account, as ``key, partition, offset, count, amount, time,
    value``. Computed as a chunked running scan (see ``running_aggregates``),
    so a hot account is spread over many tasks."""
    valid = decoded.where(F.col("valid")).select("key", "partition", "offset", "amount", "time_ms")
    running = running_aggregates(
        valid,
        keys=["key"],
        order=["partition", "offset"],
        chunk=[F.col("partition"), F.floor(F.col("offset") / F.lit(chunk_offsets))],
        aggregates=[
            ("count", "count", F.lit(1)),
            ("amount_total", "sum", F.col("amount")),
            ("latest_ms", "max", F.col("time_ms")),
        ],
    )
    shaped = running.select(
        "key",
        "partition",
        "offset",
        F.col("count").cast("bigint").alias("count"),
        F.col("amount_total").cast("bigint").alias("amount"),
        balance_time(F.col("latest_ms")).alias("time"),
    )
    return shaped.withColumn("value", balance_value(F.col("count"), F.col("amount"), F.col("time")))


BALANCE_ENVELOPE_SCHEMA = connect_schema(BALANCE_SCHEMA, name="balance")


def envelope_wrap(balances: DataFrame) -> DataFrame:
    """Balances as connector messages: key, and value = compact
    ``{"schema":..,"payload":{"count":..,"amount":..,"time":..}}``."""
    body = F.struct(F.col("count"), F.col("amount"), F.col("time"))
    return balances.select("key", wrap(body, BALANCE_ENVELOPE_SCHEMA).alias("value"))


# Jobs -----------------------------------------------------------------------


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed transaction log, copies included."""
    return read_topic_table(spark, tables_dir, TXN_TABLE)


# What balances, the changelog and the reject table read of a transaction.
BALANCE_INPUT = ["key", "topic", "partition", "offset", "value", "amount", "time_ms", "reason", "valid"]


def typed_transactions(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Decoded transactions, one row per record.

    Parsing happens where the data is read; only the typed ``columns`` (all
    by default, always with the record id) and the raw value of rejected
    records travel through the de-duplication shuffle. Copies are equal rows,
    so decoding before or after de-duplication gives the same rows.
    """
    decoded = decode_transactions(records)
    narrow = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    if columns:
        narrow = narrow.select(*columns)
    return distinct_records(narrow)


def stage_decoded(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Parse the log once into a typed table of what balances, changelog and
    rejects read; every output of the run reads this table instead of
    re-parsing the log."""
    typed = typed_transactions(read_transactions(spark, tables_dir), BALANCE_INPUT)
    write_table(typed, f"{run}/decoded")
    return read_table(spark, f"{run}/decoded")


def bank_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the balance table keyed by account and the reject table."""
    run = new_run_dir(spark, "bank_balance")
    decoded = stage_decoded(spark, tables_dir, run)
    write_table(transaction_rejects(decoded), f"{run}/rejects")
    write_table(bank_balance(decoded), f"{run}/balances")
    return read_table(spark, f"{run}/balances")


def bank_balance_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one changelog record per counted transaction."""
    run = new_run_dir(spark, "bank_balance_changelog")
    decoded = stage_decoded(spark, tables_dir, run)
    write_table(transaction_rejects(decoded), f"{run}/rejects")
    write_table(bank_balance_changelog(decoded), f"{run}/changelog")
    return read_table(spark, f"{run}/changelog")


def account_statements(decoded: DataFrame) -> DataFrame:
    """Daily statements: per account and UTC day of the transactions' own time,
    their ``count`` and ``amount`` and the balance before and after. Days without
    transactions have no row. Only one row per account and day is ever ordered."""
    day = F.date_from_unix_date(F.floor(F.col("time_ms") / 86_400_000).cast("int"))
    days = decoded.where(F.col("valid")).groupBy("key", day.alias("day"))
    days = days.agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("amount"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("amount").over(earlier), F.lit(0))
    return days.withColumn("opening", opening).withColumn("closing", F.col("opening") + F.col("amount"))


def account_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily statements and the reject table."""
    run = new_run_dir(spark, "account_statements")
    decoded = stage_decoded(spark, tables_dir, run)
    write_table(transaction_rejects(decoded), f"{run}/rejects")
    return read_table(spark, write_table(account_statements(decoded), f"{run}/statements"))


def decode_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions, one row per record: key, partition, offset, name, amount, time and whether the balance counts it."""
    return decoded_view(typed_transactions(read_transactions(spark, tables_dir)))


def transaction_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only rejected records are shuffled for de-duplication."""
    decoded = decode_transactions(read_transactions(spark, tables_dir))
    rejected = decoded.where(F.col("key").isNotNull() & F.col("reason").isNotNull())
    return transaction_rejects(distinct_records(rejected.select("key", "topic", "partition", "offset", "value", "reason")))


def envelope_wrap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account balances as connector messages with an embedded schema and payload."""
    return envelope_wrap(bank_balance(typed_transactions(read_transactions(spark, tables_dir), BALANCE_INPUT)))


# The same results as SQL (DuckDB dialect) over the landed tables, for the tests ----------

# Typed transactions: amounts by JSON type, times of the accepted form only,
# and the first reason a keyed record cannot be counted.
TYPED_TRANSACTIONS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT key, topic, "partition", "offset", value FROM txn_log
), j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc
  FROM rec
), f AS (
  SELECT *, json_type(doc, '$.amount') AS amount_type, json_type(doc, '$.time') AS time_type,
    doc->>'$.time' AS time_text
  FROM j
), t AS (
  SELECT *,
    CASE WHEN time_type = 'VARCHAR' AND regexp_matches(time_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$')
      THEN try_strptime(
        regexp_extract(time_text, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})', 1) || '.' ||
        rpad(left(regexp_extract(time_text, '\.(\d{1,9})Z$', 1), 3), 3, '0'),
        '%Y-%m-%dT%H:%M:%S.%g') END AS ts
  FROM f
), typed AS (
  SELECT key, "partition", "offset", value,
    CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc->>'$.name' END AS name,
    CASE WHEN doc IS NULL OR amount_type IS NULL THEN NULL
         WHEN amount_type IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.amount')::BIGINT
         WHEN amount_type = 'DOUBLE' THEN trunc((doc->>'$.amount')::DOUBLE)::BIGINT
         ELSE 0 END AS amount,
    CASE WHEN doc IS NOT NULL THEN ts END AS time,
    CASE WHEN doc IS NULL THEN 'bad_json' WHEN amount_type IS NULL THEN 'no_amount'
         WHEN time_type IS NULL THEN 'no_time' WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM t
)
"""

DECODE_TRANSACTIONS_SQL = TYPED_TRANSACTIONS_SQL + r"""
SELECT key, "partition", "offset", name, amount, time, (key IS NOT NULL AND reason IS NULL) AS valid FROM typed
"""

BANK_BALANCE_SQL = TYPED_TRANSACTIONS_SQL + r"""
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS amount,
  replace(strftime(greatest(max(time), TIMESTAMP '1970-01-01 00:00:00'), '%Y-%m-%dT%H:%M:%S.%g'), '.000', '') || 'Z' AS time
FROM typed WHERE key IS NOT NULL AND reason IS NULL GROUP BY key
"""

BANK_BALANCE_CHANGELOG_SQL = TYPED_TRANSACTIONS_SQL + r""", r AS (
  SELECT key, "partition", "offset",
    count(*) OVER w AS count, sum(amount) OVER w AS amount,
    greatest(max(time) OVER w, TIMESTAMP '1970-01-01 00:00:00') AS latest
  FROM typed WHERE key IS NOT NULL AND reason IS NULL
  WINDOW w AS (PARTITION BY key ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, replace(strftime(latest, '%Y-%m-%dT%H:%M:%S.%g'), '.000', '') || 'Z' AS time_text FROM r
)
SELECT key, "partition", "offset", count::BIGINT AS count, amount::BIGINT AS amount, time_text AS time,
  '{"count":' || count || ',"amount":' || amount || ',"time":"' || time_text || '"}' AS value
FROM s
"""

TRANSACTION_REJECTS_SQL = TYPED_TRANSACTIONS_SQL + r"""
SELECT key, "partition", "offset", value, reason FROM typed WHERE key IS NOT NULL AND reason IS NOT NULL
"""

DOUBLE_BOOKINGS_SQL = TYPED_TRANSACTIONS_SQL + r""", c AS (
  SELECT key, amount, row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") > 1 AS again
  FROM typed WHERE key IS NOT NULL AND reason IS NULL
)
SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS amount, (count(*) FILTER (again))::BIGINT AS repeats,
  coalesce(sum(amount) FILTER (NOT again), 0)::BIGINT AS corrected_amount
FROM c GROUP BY key
"""


# Balances as a caller-defined fold ------------------------------------------

FOLD_STATE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("latest_ms", T.LongType()),
    ]
)


def balance_initial() -> tuple:
    """Empty balance: no transactions, amount 0, latest time the epoch."""
    return (0, 0, 0)


def balance_step(state: tuple, row) -> tuple:
    """Add one counted transaction to a balance."""
    count, amount, latest = state
    return (count + 1, amount + int(row.amount), max(latest, int(row.time_ms)))


def balance_merge(earlier: tuple, later: tuple) -> tuple:
    """Combine the balances of two consecutive stretches of transactions."""
    return (earlier[0] + later[0], earlier[1] + later[1], max(earlier[2], later[2]))


def fold_balances(decoded: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Balances computed by folding each account's counted transactions in
    (partition, offset) order with the balance step; chunk-parallel because
    the step has a merge."""
    from streamtables.operators.fold import fold_by_key

    valid = decoded.where(F.col("valid")).select("key", "partition", "offset", "amount", "time_ms")
    folded = fold_by_key(
        valid,
        keys=["key"],
        order=["partition", "offset"],
        initial=balance_initial,
        step=balance_step,
        state_schema=FOLD_STATE,
        merge=balance_merge,
        chunk=[F.col("partition"), F.floor(F.col("offset") / F.lit(chunk_offsets))],
    )
    return folded.select("key", "count", "amount", balance_time(F.col("latest_ms")).alias("time"))


def fold_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances per account computed with the user-fold operator."""
    return fold_balances(typed_transactions(read_transactions(spark, tables_dir), BALANCE_INPUT))
