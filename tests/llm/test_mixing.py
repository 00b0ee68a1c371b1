import random

import pytest
from pyspark.sql import functions as F

from streamtables.llm.mixing import leaf_budgets, mix_sources, mixing_job, word_tokens


def levels():
    return {"domain": F.col("domain"), "source": F.col("source")}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("web", "a", 10), ("web", "b", 1000), ("books", "c", 30), ("books", "d", 20), ("code", "e", 1000)],
        "domain string, source string, capacity bigint",
    )
    weights = {"domain": {"web": 2.0}, "source": {"a": 3.0}}
    budgets = {r["source"]: r["budget"] for r in leaf_budgets(leaves, ["domain", "source"], weights, 400).collect()}
    # books can use 50 of its 100, so web and code split 350 two to one; a's shortage stays with b
    assert {k: round(v, 6) for k, v in budgets.items()} == {"a": 10.0, "b": 223.333333, "c": 30.0, "d": 20.0, "e": 116.666667}


def made_docs(spark):
    rows = [(n, " ".join("w" * (1 + n % 7)), "web", "big") for n in range(3000)]
    rows += [(n, "one two three", "web", "small") for n in range(3000, 3040)]
    rows += [(n, "x " * 10, None, None) for n in range(3040, 3100)] + [(3100, None, "web", "big"), (3101, "", "web", "big")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, domain string, source string").repartition(4)


def test_each_leaf_fills_its_budget_from_epochs(spark):
    docs = made_docs(spark)
    total = 3000 * 4 - 6 + 120 + 600
    mixed = mix_sources(docs, levels=levels(), budget_share=0.2, max_epochs=3).collect()
    tokens = {}
    for row in mixed:
        tokens[row["source"]] = tokens.get(row["source"], 0) + len((row["text"] or "").split())
    budget = int(0.2 * sum(len((r["text"] or "").split()) for r in docs.collect()))
    assert abs(budget - 0.2 * total) < 20
    # the unnamed source's half of the budget is 1,272 tokens: two passes over its 600 and most of a third
    assert tokens["small"] == 360
    assert budget // 2 - 10 <= tokens[None] <= budget // 2
    assert budget // 2 - 360 - 7 <= tokens["big"] <= budget // 2 - 360
    passes = {}
    for row in mixed:
        passes.setdefault(row["doc_id"], []).append(row["epoch"])
    assert all(sorted(epochs) == list(range(1, len(epochs) + 1)) for epochs in passes.values())


def test_same_seed_same_choice_and_clashing_columns(spark):
    docs = made_docs(spark).withColumn("epoch", F.lit("x")).withColumn("documents", F.lit(1)).withColumn("_rest", F.lit(2))
    picks = [
        {r["doc_id"] for r in mix_sources(docs, levels=levels(), budget_share=0.5, seed=seed).collect()} for seed in (1, 1, 2)
    ]
    assert picks[0] == picks[1] != picks[2]
    assert mix_sources(docs.where("false"), levels=levels()).collect() == []


def test_documents_are_mixed_to_unequal_weights(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", word_tokens().alias("tokens"))
    used = mixing_job(spark, mid_dir).join(documents, "doc_id").groupBy("lang").agg(F.sum("tokens").alias("tokens"))
    tokens = {r["lang"]: r["tokens"] for r in used.collect()}
    assert tokens["en"] > 1.5 * tokens["de"] and tokens["en"] > 1.5 * tokens["fr"] and tokens["en"] > 2.5 * tokens["es"]


def shared_out(children, budget):
    """Shares of weighted capacities at the one water level that uses up the budget, found by bisection."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(held, level * weight) for held, weight in children.values()) < budget else (low, level)
    return {name: min(held, high * weight) for name, (held, weight) in children.items()}


def test_budgets_equal_those_of_a_search_for_the_water_level(spark):
    rng = random.Random(8)
    names = ["domain", "lang", "source"]
    for share in (0.0, 0.3, 0.9, 1.5):
        held = {(rng.choice("abc"), rng.choice("de"), rng.choice("fghi")): rng.choice([0, 5, 50, 50, 700, 20_000]) for _ in range(18)}
        weights = {name: {value: rng.choice([0.5, 1.0, 3.0]) for value in "adf"} for name in names}
        total = share * sum(held.values())

        def split(above, budget):
            if len(above) == 3:
                return {above: budget}
            children = {}
            for leaf, tokens in held.items():
                if leaf[: len(above)] == above:
                    value = leaf[len(above)]
                    weight = weights[names[len(above)]].get(value, 1.0)
                    children[value] = (children.get(value, (0, 0))[0] + tokens, weight)
            shares = shared_out(children, budget)
            return {leaf: part for value in children for leaf, part in split((*above, value), shares[value]).items()}

        leaves = spark.createDataFrame([(*leaf, tokens) for leaf, tokens in held.items()], "domain string, lang string, source string, capacity bigint")
        found = {(r["domain"], r["lang"], r["source"]): r["budget"] for r in leaf_budgets(leaves, names, weights, total).collect()}
        assert found == pytest.approx(split((), total), abs=1e-3)
