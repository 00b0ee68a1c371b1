import re
from collections import Counter

import pyarrow as pa

from streamtables.llm.line_frequency import rate_documents


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {k + step for k, window in enumerate(windows) if counts[window] > 1 for step in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)]


def prose(number, words=60):
    return " ".join(f"w{number}x{k}" for k in range(words))


def test_boilerplate_rejects_all_but_its_first_document(spark):
    common = prose("common", 80)
    rows = [(n, f"{prose(n)}\n{common.upper() if n % 2 else common}", "h1") for n in range(6)]
    rows += [(n, f"{prose(n, 100)}\n{common}", "h2") for n in range(10, 13)]
    rows += [(20, None, "h1"), (21, prose(21, 49), None), (22, "a b c " * 40, "h1"), (None, prose(30), "h1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumnRenamed("x", "y")
    rated = {r["doc_id"]: r for r in rate_documents(docs, max_documents=3).collect()}
    assert {n for n, r in rated.items() if r["kept"]} == {0, 10, 11, 12, None}
    assert {n for n, r in rated.items() if r["base_failed"]} == {20, 21, 22}
    assert rated[1]["words_left"] == 60 and rated[0]["words_left"] == 140
    assert rate_documents(docs.where("false")).collect() == []


def test_boilerplate_is_cut_out_of_the_texts(spark):
    rows = [(n, f"Share  This page\n\n{prose(n)}\nshare this PAGE\nend {n}", "h") for n in range(5)] + [(None, "share this page\nown words", "h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rated = {r["doc_id"]: r for r in rate_documents(docs, max_documents=3).collect()}
    assert rated[0]["text"] == rows[0][1] and rated[None]["text"] == "own words"
    assert [rated[n]["text"] for n in range(1, 5)] == [f"\n{prose(n)}\nend {n}" for n in range(1, 5)]
    assert all(r["words_left"] == len(r["text"].split()) for r in rated.values())


def test_repeated_rows_count_as_one_document(spark):
    common = prose("common", 30)
    rows = [(n, f"{prose(n, 70)}\n{common}", "h") for n in (1, 2, 3, 4, 4)] + [(n, f"{prose(n)}\nrare line", "h") for n in (5, 6)] + [(6, f"{prose(n)}\nrare line", "h") for n in (7, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    rated = rate_documents(docs, max_documents=3).collect()
    assert len(rated) == len(rows) and all(r["kept"] for r in rated)
    assert sorted((r["doc_id"], r["words_left"]) for r in rated) == [(1, 100), (2, 70), (3, 70), (4, 70), (4, 70), (5, 62), (6, 62), (6, 62), (6, 62)]
