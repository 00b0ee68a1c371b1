"""The chunked running scan equals a plain window, for random data and any
chunking (hypothesis-generated cases)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtables.operators.running import running_aggregates

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 2), st.integers(-50, 50), st.integers(-10**6, 10**6)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.integers(1, 7), include_current=st.booleans())
def test_chunked_scan_equals_window(spark, rows, chunk, include_current):
    data = [(k, p, o, v, t) for o, (k, p, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, partition int, offset bigint, amount bigint, t bigint")
    got = running_aggregates(
        df,
        keys=["key"],
        order=["partition", "offset"],
        chunk=[F.col("partition"), F.floor(F.col("offset") / F.lit(chunk))],
        aggregates=[("n", "count", F.lit(1)), ("s", "sum", F.col("amount")), ("hi", "max", F.col("t")), ("lo", "min", F.col("t"))],
        include_current=include_current,
    )
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy("key").orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, end)
    want = df.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.coalesce(F.sum("amount").over(w), F.lit(0)).alias("s"),
        F.max("t").over(w).alias("hi"),
        F.min("t").over(w).alias("lo"),
    )
    norm = lambda d: sorted(tuple(r) for r in d.select("key", "partition", "offset", "n", "s", "hi", "lo").collect())
    assert norm(got) == norm(want)
