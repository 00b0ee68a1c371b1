"""Mix sources to target weights under one token budget.

Sources form a tree, for example domain, language, source. A budget of tokens
enters at the root and is split among the children of every node by their
weights. A child cannot take more than its subtree holds (counting every
document up to ``max_epochs`` times); what it leaves is split among its
siblings first, and only what a whole family cannot use goes back to the
parent's siblings. Every leaf then fills its share from seeded epochs: whole
passes over its documents, and of the last pass the first documents in a
seeded random order, up to the share.

Everything runs as DataFrame operations. The order within a leaf is scanned in
chunks (``running_aggregates``), so one source may hold most of the corpus;
the text itself is never shuffled, since each leaf's selection comes down to
one cut-off value.

Defined results: a null level value counts as an empty one; a null or empty
text has no tokens and is taken or left by its place in the order; rows that
repeat an id are taken or left together; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.operators.running import running_aggregates
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

CHUNK_DOCUMENTS = 2_000
# the first domain counts twice; English gets four parts, German and French two each, any other language one
DOCUMENT_WEIGHTS = {"domain": {"0": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0}}


def word_tokens(text: str = "text") -> Column:
    """Tokens of a text, taken as its words between white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level, {})
    if any(not weight > 0 for weight in given.values()):
        raise ValueError("weights must be positive; filter out what should not be mixed in")
    if not given:
        return F.lit(1.0)
    pairs = chain.from_iterable((F.lit(value), F.lit(float(weight))) for value, weight in given.items())
    return F.coalesce(F.create_map(*pairs)[F.col(level)], F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float
) -> DataFrame:
    """Give each leaf (``levels``, ``capacity``) its share of ``budget`` as column ``budget``.

    Siblings are visited by capacity per weight: as long as one cannot use its
    fair part of what is left, it gets its capacity; the rest split the
    remainder by weight.
    """
    parents = None
    for depth, level in enumerate(levels):
        above = list(levels[:depth])
        nodes = leaves.groupBy(*above, level).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        nodes = nodes.withColumn("parent_budget", F.lit(float(budget))) if parents is None else nodes.join(parents, above)
        siblings = Window.partitionBy(*above, "parent_budget")
        before = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
        weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("fair", left / weight_left)
        open_part = F.when(F.col("capacity") / F.col("weight") >= F.col("fair"), F.col("fair"))
        part = F.coalesce(F.max(open_part).over(siblings) * F.col("weight"), F.col("capacity").cast("double"))
        parents = nodes.select(*above, level, F.least(F.col("capacity").cast("double"), part).alias("parent_budget"))
    return leaves.join(parents.withColumnRenamed("parent_budget", "budget"), list(levels))


def mix_sources(
    docs: DataFrame,
    *,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """Rows of ``docs`` chosen to meet the target weights, with their ``epoch`` (from 1) added.

    ``levels`` names the tree's levels from the root and how to compute them;
    ``weights`` holds relative weights by level and value (1 where none is
    given); the budget is ``budget_share`` of the corpus's tokens. No leaf
    exceeds its budget. A column called ``epoch`` in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    names = [f"_level_{name}" for name in levels]
    weights = {f"_level_{name}": values for name, values in (weights or {}).items()}
    run = new_run_dir(spark, "mixing")
    placed = docs.select(
        "*", *[F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in zip(names, levels.values())]
    )
    narrow = placed.select(*names, "doc_id", (word_tokens() if tokens is None else tokens).alias("_tokens"))
    narrow = read_table(spark, write_table(narrow, f"{run}/tokens"))

    leaves = narrow.groupBy(*names).agg(F.sum("_tokens").alias("held"), F.count("*").alias("documents"))
    leaves = leaves.withColumn("capacity", F.col("held") * max_epochs)
    total = math.floor((leaves.agg(F.sum("held")).first()[0] or 0) * budget_share)
    full = F.col("budget") >= F.col("capacity")
    shares = leaf_budgets(leaves, names, weights, total).select(
        *names,
        "documents",
        F.when(full, max_epochs).otherwise(F.floor(F.col("budget") / F.col("held"))).cast("int").alias("_whole"),
        F.when(full, 0).otherwise(F.floor(F.col("budget") % F.col("held"))).cast("bigint").alias("_rest"),
    )
    shares = read_table(spark, write_table(shares, f"{run}/shares"))

    place = F.xxhash64(F.lit(seed), F.col("_whole"), F.col("doc_id"))
    ordered = (
        narrow.join(shares.where("_rest > 0"), names)
        .groupBy(*names, "documents", "_rest", place.alias("_place"))
        .agg(F.sum("_tokens").alias("_tokens"))
    )
    fraction = F.col("_place").cast("double") / F.lit(2.0**64) + 0.5
    chunk = F.floor(fraction * F.ceil(F.col("documents") / CHUNK_DOCUMENTS))
    running = running_aggregates(ordered, names, ["_place"], [chunk], [("_sum", "sum", F.col("_tokens"))])
    cut = running.where("_sum <= _rest").groupBy(*names).agg(F.max("_place").alias("_cut"))
    chosen = shares.drop("documents", "_rest").join(cut, names, "left")
    chosen = read_table(spark, write_table(chosen, f"{run}/chosen"))

    passes = F.col("_whole") + F.when(place <= F.col("_cut"), 1).otherwise(0)
    taken = placed.join(chosen, names).withColumn("_passes", passes).where("_passes > 0")
    kept = [f"`{name}`" for name in docs.columns if name != "epoch"]
    return taken.select(*kept, F.explode(F.sequence(F.lit(1), "_passes")).alias("epoch"))


def document_levels() -> dict[str, Column]:
    """Domain, language and source of a document; sources are numbered, and each run of five is one domain."""
    number = F.expr("try_cast(regexp_extract(source, '([0-9]+)$', 1) as bigint)")
    return {"domain": F.floor(number / 5), "lang": F.col("lang"), "source": F.col("source")}


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One corpus's worth of tokens, mixed to ``DOCUMENT_WEIGHTS``, no document more than four times.

    Returns ``doc_id, lang, source, epoch``, one row per use of a document.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mixed = mix_sources(documents, levels=document_levels(), weights=DOCUMENT_WEIGHTS, max_epochs=4)
    return mixed.select("doc_id", "lang", "source", "epoch")
