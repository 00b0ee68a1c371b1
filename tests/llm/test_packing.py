import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from streamtables.llm.packing import best_fit, default_vocabulary, empty_by_exchange, pack_documents, pack_lengths


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    rng = random.Random(2)
    words = ["Thing.", "it's", "ÉTÉ", "don't", "a1b2", "日本", "ét", "(x)", "THE", "of,", "...", "İ", "ΟΔΟΣ", " b", "<|endoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>"]
    texts = [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(80)]
    texts += [None, "", "  ", "word " * 700, "same", "same"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(n, t, n) for n, t in rows], "doc_id bigint, text string, piece int").repartition(3)
    placed = pack_documents(docs, default_vocabulary(), size=128).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    found, sequences = {}, {}
    for row in placed:
        found.setdefault(row["doc_id"], {})[row["piece"]] = (row["start"], row["length"], row["ids_crc32"])
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for number, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        cut = [ids[k : k + 128] for k in range(0, len(ids), 128)]
        expected = {k: (128 * k, len(p), zlib.crc32(np.array(p, dtype="<u4").tobytes())) for k, p in enumerate(cut)}
        assert found[number] == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert pack_documents(docs.where("false"), default_vocabulary()).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_exchanges_save_sequences_and_lose_nothing(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(10, 70, size=400)
    before = best_fit(lengths, 100)
    after = empty_by_exchange([list(items) for items in before], lengths, 100)
    assert sorted(item for items in after for item in items) == list(range(400))
    assert all(lengths[items].sum() <= 100 for items in after)
    assert -(-lengths.sum() // 100) <= len(after) <= len(before)


def test_exchange_empties_a_sequence_that_best_fit_leaves():
    # longest first gives 6+2+2 (full), 5+5 (full) but also leaves two half-empty sequences for these lengths
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 3, 3, 3, 3, 3, 3, 3, 3])
    sequence, offset = pack_lengths(lengths, 61)
    assert len(set(sequence.tolist())) == -(-int(lengths.sum()) // 61)
    assert offset.min() == 0


def fewest(lengths, size):
    """The least number of sequences, by trying every choice."""
    lengths = sorted(lengths, reverse=True)

    def fits(at, rooms):
        if at == len(lengths):
            return True
        return any(fits(at + 1, rooms[:k] + (rooms[k] - lengths[at],) + rooms[k + 1 :])
                   for k in {room: k for k, room in enumerate(rooms)}.values() if rooms[k] >= lengths[at])

    return next(n for n in range(-(-sum(lengths) // size), len(lengths) + 1) if fits(0, (size,) * n))


def test_small_packings_are_nearly_always_the_best():
    rng = random.Random(7)
    excess = []
    for _ in range(120):
        lengths = [rng.randint(3, 40) for _ in range(rng.randint(4, 11))]
        sequence, _ = pack_lengths(np.array(lengths), 50)
        excess.append(len(set(sequence.tolist())) - fewest(lengths, 50))
    assert max(excess) <= 1 and sum(excess) <= 2


def test_the_search_ends_only_when_every_sequence_resists():
    rng = np.random.default_rng(3)
    lengths = rng.integers(300, 700, size=3_000)
    before = best_fit(lengths, 1_000)
    after = empty_by_exchange([list(items) for items in before], lengths, 1_000)
    assert sorted(item for items in after for item in items) == list(range(3_000)) and len(after) <= len(before)
    again = empty_by_exchange([list(items) for items in after], lengths, 1_000)
    assert len(again) == len(after)
