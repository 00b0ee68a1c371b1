import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from streamtables.llm.repeats import common_prefixes, remove_repeats, suffix_order


def removed_by_hand(texts, length):
    counts = Counter()
    for text in texts:
        data = (text or "").encode()
        counts.update(data[k : k + length] for k in range(len(data) - length + 1))
    results = []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if counts[data[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *gone], gone))
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        results.append((len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return results


def made_texts(seed, count=60):
    """Invented texts that share passages, repeat themselves and hold odd rows."""
    rng = random.Random(seed)
    words = ["ab", "été", "the", "n", "日本", "xyz", "-", "of"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(rng.randint(20, 90)) for _ in range(6)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(passages) * rng.randint(0, 3) + prose(rng.randint(0, 40)) for _ in range(count)]
    return [*texts, None, "", "a" * 500, "ab" * 300, texts[0], texts[0], "x", passages[0][:64], "\0" * 90]


@pytest.mark.parametrize("options", [{}, {"part_stretches": 3, "shard_bytes": 700}])
def test_removes_exactly_the_repeated_bytes(spark, options):
    texts = made_texts(len(options))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    rows = sorted(remove_repeats(docs, length=64, **options).collect())
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows]
    assert found == removed_by_hand(texts, 64)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id bigint, text string")
    rows = remove_repeats(docs, length=64).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, len(text)), (1, len(text))]
    assert remove_repeats(docs.where("false"), length=64).collect() == []


def test_suffix_order_and_common_prefixes_match_sorting():
    rng = random.Random(3)
    strings = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 40))).encode() for _ in range(30)]
    data = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    data[ends - 1] = 0
    rank = suffix_order(data, np.repeat(ends - 1, sizes))
    suffixes = [(s[k:], number) for number, s in enumerate(strings) for k in range(len(s) + 1)]
    expected = sorted(range(len(suffixes)), key=lambda k: suffixes[k])
    assert np.argsort(rank).tolist() == expected
    shared = common_prefixes(data, rank, 1000)
    for one, two in zip(expected, expected[1:]):
        a, b = suffixes[one][0], suffixes[two][0]
        assert shared[two] == next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
