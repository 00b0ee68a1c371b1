"""Connected components of a graph given as a table of links.

Every round replaces links by links to smaller nodes (large-star, then
small-star), so the graph turns into stars around the smallest node of each
component within a few rounds, however long its chains are. Each round is two
aggregations and joins whose result is written to the shared work folder; no
node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b`` of one type that can be ordered).

    The component is its smallest node. Links to oneself, repeated links and
    either direction are allowed; nodes that only link to themselves and links
    with a null are left out.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = links.where("a != b").select(high, low).distinct()
    state, rounds = None, 0
    while True:
        edges = read_table(spark, write_table(edges, f"{run}/{rounds}"))
        row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == (row["n"], row["sum"]):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state, rounds = (row["n"], row["sum"]), rounds + 1
        # large star: a node's larger neighbours link to its smallest one
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: a node and its smaller neighbours link to the smallest of them
        large = read_table(spark, write_table(large, f"{run}/{rounds}-large"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        others = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = least.select("a", F.col("m").alias("b")).union(others).distinct()
