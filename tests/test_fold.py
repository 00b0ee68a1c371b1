from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.operators.fold import fold_by_key
from streamtables.plans import bank_balance as bb
from streamtables.streaming.fold import overdrafts_stream
from tests.streams import chunk_frames, land


def test_fold_equals_balance(spark, mid_dir):
    got = {tuple(r) for r in bb.fold_by_key_job(spark, mid_dir).collect()}
    want = {tuple(r) for r in bb.bank_balance_job(spark, mid_dir).collect()}
    assert got == want


def test_fold_chunked_equals_sequential(spark, mid_dir):
    decoded = bb.typed_transactions(bb.read_transactions(spark, mid_dir))
    fine = {tuple(r) for r in bb.fold_balances(decoded, chunk_offsets=5).collect()}
    coarse = {tuple(r) for r in bb.fold_balances(bb.typed_transactions(bb.read_transactions(spark, mid_dir)), chunk_offsets=1 << 50).collect()}
    assert fine == coarse


def test_values_stay_exact_and_null_keys_are_one_group(spark):
    large = (1 << 53) + 1
    rows = [(None, 1, large), (None, 2, None), (7, 1, None), (7, 2, large), (None, 3, 1)]
    df = spark.createDataFrame(rows, "k int, pos int, n bigint")
    schema = T.StructType([T.StructField("sum", T.LongType()), T.StructField("nulls", T.IntegerType())])
    step = lambda s, r: (s[0] + (r.n or 0), s[1] + (r.n is None))
    merge = lambda a, b: (a[0] + b[0], a[1] + b[1])
    for options in ({}, {"merge": merge, "chunk": [F.col("pos")]}):
        got = fold_by_key(df, ["k"], ["pos"], lambda: (0, 0), step, schema, **options)
        assert {tuple(r) for r in got.collect()} == {(None, large + 1, 1), (7, large, 1)}


def test_overdrafts_on_a_stream_with_restarts(spark, mid_dir, scratch):
    for i, frame in enumerate(chunk_frames(spark, f"{mid_dir}/txn_log.parquet")):
        land(frame, f"{scratch}/landing", i)
        result = overdrafts_stream(spark, f"{scratch}/landing/*", f"{scratch}/work")
    want = {}
    log = bb.typed_transactions(bb.read_transactions(spark, mid_dir)).where("valid")
    for row in sorted(log.select("key", "partition", "offset", "amount").collect()):
        amount, lowest, overdrafts = want.get(row["key"], (0, 0, 0))
        now = amount + row["amount"]
        want[row["key"]] = (now, min(lowest, now), overdrafts + (amount >= 0 > now))
    assert {r["key"]: tuple(r)[1:] for r in result.collect()} == want


def test_order_sensitive_fold(spark):
    rows = [("a", 3, "c"), ("a", 1, "a"), ("b", 1, "x"), ("a", 2, "b")]
    df = spark.createDataFrame(rows, "k string, pos int, letter string")
    schema = T.StructType([T.StructField("text", T.StringType())])
    seq = fold_by_key(df, ["k"], ["pos"], lambda: ("",), lambda s, r: (s[0] + r.letter,), schema)
    assert {tuple(r) for r in seq.collect()} == {("a", "abc"), ("b", "x")}
    par = fold_by_key(
        df, ["k"], ["pos"], lambda: ("",), lambda s, r: (s[0] + r.letter,), schema,
        merge=lambda a, b: (a[0] + b[0],), chunk=[F.col("pos")],
    )
    assert {tuple(r) for r in par.collect()} == {("a", "abc"), ("b", "x")}
