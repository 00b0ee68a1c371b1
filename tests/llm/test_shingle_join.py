import random
import re
from collections import Counter

import pytest

from streamtables.llm import shingle_join
from streamtables.llm.components import connected_components
from streamtables.llm.shingle_join import _shared_tokens, near_duplicate_groups


def groups_by_hand(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)}
        sets.append(runs or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and group[a] != group[b]:
                    if 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                        group[a] = group[b] = min(group[a], group[b])
                        changed = True
    return [(len(one), g) for one, g in zip(sets, group)]


def made_texts(seed):
    """Invented texts in families of near copies around the threshold, with passages shared by many."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7)))
    passage = [word() for _ in range(25)]
    texts = []
    for size in (8, 12, 40, 120, 120, 300):
        base = [word() for _ in range(size)] + (passage if rng.random() < 0.6 else [])
        for _ in range(rng.randint(3, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 45))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += ["one", "one", "One two", "one  two", "two one", "", None, texts[0], texts[0].upper(), " \t"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "options"),
    [
        (1, {"words": 4, "percent": 85}),
        (2, {"words": 4, "percent": 85, "frequent": 2, "block_tokens": 900}),
        (3, {"words": 5, "percent": 80, "frequent": 1, "block_tokens": 400}),
    ],
)
def test_groups_equal_those_of_all_pairs(spark, seed, options):
    texts = made_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = sorted(near_duplicate_groups(docs, **options).collect())
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == groups_by_hand(texts, options["words"], options["percent"])


def test_shingles_with_equal_short_tokens_lose_and_add_no_link(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "_SHORT", (1 << 9) - 1)
    texts = made_texts(4)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = sorted(near_duplicate_groups(docs, words=4, percent=85, frequent=4).collect())
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == groups_by_hand(texts, 4, 85)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d e", 1), (5, "a b c d e", 2), (None, "a b c d e", 3), (3, "a b c d e", 4), (9, None, 5)],
        "doc_id bigint, text string, component_id int",
    )
    rows = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, words=4).collect()]
    assert sorted(rows, key=str) == [(3, 2, 3), (5, 2, 3), (5, 2, 3), (9, 0, 9), (None, 2, None)]
    assert near_duplicate_groups(docs.where("false")).collect() == []


def test_components_of_long_chains_and_loops(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    links = spark.createDataFrame([*chain, (3, 2), (2, 3), (7, 7), (60, 10), (None, 4)], "a bigint, b bigint")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {2: 2, 3: 2} | {k: 10 for k in range(10, 61)}


@pytest.mark.parametrize("most", [1, 3])
def test_token_frequencies_are_equal_wherever_a_token_stands(spark, most):
    rng = random.Random(most)
    rows = [(rng.choice([7, rng.randrange(-400, 400)]), n, 5) for n in range(3_000)]
    tokens = spark.createDataFrame(rows, "token bigint, doc_id bigint, size bigint").repartition(6)
    got, found = {}, 0
    for r in _shared_tokens(tokens, most).collect():
        found += 1
        assert got.setdefault(r["token"], r["n"]) == r["n"]
    counts = Counter(token for token, _, _ in rows)
    assert {t for t, n in counts.items() if n > 1} <= set(got) and found == sum(counts[t] for t in got)
    assert all(n == most + 1 or n == counts[t] for t, n in got.items())
    assert sum(n != min(counts[t], most + 1) for t, n in got.items()) <= 2 * 8


def test_verification_grows_with_a_family_not_with_its_square(spark, monkeypatch):
    sent = []
    verify = shingle_join._verified
    monkeypatch.setattr(shingle_join, "_verified", lambda blocks, percent: sent.append(blocks.count()) or verify(blocks, percent))
    per_text = []
    for size in (200, 800):
        rng = random.Random(size)
        base = [f"w{n}" for n in range(100)]
        texts = [" ".join(base[:k] + [f"x{n}"] + base[k:]) for n in range(size) for k in [rng.randrange(100)]]
        sent.clear()
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        groups = near_duplicate_groups(docs, words=4, percent=85, block_tokens=4_000).collect()
        assert {r["component_id"] for r in groups} == {0}
        per_text.append(sum(sent) / size)
    assert per_text[1] < 1.5 * per_text[0]


def test_tokens_shared_only_with_far_larger_or_smaller_sets_are_left_out(spark):
    # made-up rows: 3,000 tokens in texts of the sizes 50, 60 and 100, and one token in very many texts
    rows = [(token, 10 * token + k, size) for token in range(3_000) for k, size in enumerate((100, 50, 60)) if k < 2 or token % 2]
    rows += [(5_000, -n, 10 + n % 90) for n in range(1, 4_001)]
    tokens = spark.createDataFrame(rows, "token bigint, doc_id bigint, size bigint").repartition(5)
    kept = {(r["token"], r["size"]) for r in _shared_tokens(tokens, 3, 80).collect() if r["doc_id"] >= 0}
    similar = {(token, size) for token in range(1, 3_000, 2) for size in (50, 60)}
    assert similar <= kept and len(kept) < 1.1 * len(similar)
    assert _shared_tokens(tokens, 3, 80).where("doc_id < 0").count() == 4_000


def test_texts_are_hashed_once_for_digests_and_screen(spark, monkeypatch):
    passes = []
    hashed = shingle_join._digests
    monkeypatch.setattr(shingle_join, "_digests", lambda *options: passes.append(hashed(*options)) or passes[-1])
    plans = []
    shared = shingle_join._shared_tokens
    monkeypatch.setattr(shingle_join, "_shared_tokens", lambda tokens, *options: plans.append(tokens) or shared(tokens, *options))
    docs = spark.createDataFrame(list(enumerate(made_texts(5))), "doc_id bigint, text string")
    near_duplicate_groups(docs, words=4, percent=85).collect()
    assert len(passes) == 1 and len(plans) == 2
    assert not any("MapInArrow" in tokens._jdf.queryExecution().optimizedPlan().toString() for tokens in plans)
