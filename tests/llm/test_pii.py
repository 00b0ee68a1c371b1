import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from streamtables.llm.pii import KINDS, find_personal_data, pii_job, redact, spans_by_form

FORMS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: luhn(re.sub("[^0-9]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def luhn(digits):
    if not 16 <= len(digits) <= 19:
        return False
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        double = digit * 2 if place % 2 else digit
        total += double - 9 if double > 9 else double
    return total % 10 == 0


def by_plain_patterns(text):
    return [(k, *m.span()) for k, (form, fits) in enumerate(FORMS) for m in re.finditer(form, text) if fits(m[0])]


# the numbers and addresses are made up for the test
PIECES = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111111111111112", "+49 (30) 1234-567", "+1", " ", "-", "é", "text"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text("0123456789.@+- ()aZ", max_size=8), max_size=12).map("".join))
def test_spans_by_form_equal_plain_patterns(text):
    assert spans_by_form(text) == by_plain_patterns(text)


def test_long_texts_take_linear_time():
    for text in ("9" * 200_000, "a" * 200_000 + "@", "+1" * 100_000, "1." * 100_000, "a@" * 100_000):
        spans_by_form(text)


def contexts():
    """Invented texts in which 'call me' leads to phone numbers, some without their usual form."""
    rows = [f"please call me +49 30 55501{k:02d} soon" for k in range(30)]
    rows += ["please call me 030 5559 9887 soon", "the price is 030 5559 9887 today", "the count of 1234567 is +49 30 5550199 ok"]
    return rows + [f"the count of {k} things" for k in range(40)] + [None, ""]


def test_contexts_of_seeds_reveal_unseen_numbers(spark):
    rows = list(enumerate(contexts()))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(rows)
    more = {number: [(KINDS[s["kind"]], rows[number][1][s["start"] : s["end"]]) for s in r["found"]] for number, r in found.items()}
    assert {number: spans for number, spans in more.items() if spans} == {n: [("phone", "030 5559 9887")] for n in (30, 31)}


def test_found_numbers_lead_to_further_contexts(spark):
    # invented numbers: 'call me' has seeds, 'fax to' only numbers found after it, 'ring at' only those found after 'fax to'
    local = [f"030 5559 98{k}" for k in range(10, 22)]
    texts = [f"please call me +49 30 55501{k:02d} soon" for k in range(30)]
    texts += [f"please call me {number} soon" for number in local[:4]]
    texts += [f"send a fax to {number} now" for number in local[:8]]
    texts += [f"or ring at {number} now" for number in local[4:]]
    texts += [local[11], f"order {local[11]} things", "order 030 5559 9899 things"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["found"]] for r in find_personal_data(docs).collect()}
    assert found == {n: [number for number in local if number in text] for n, text in enumerate(texts)}


def test_redaction_keeps_columns_and_counts_characters(spark):
    text = "write to ann@example.org or 10.0.0.1"
    docs = spark.createDataFrame([(1, text, 36, 7), (1, "other", 5, 8), (None, None, None, 9)], "doc_id int, text string, n_chars int, kind int")
    rows = redact(docs, find_personal_data(docs)).orderBy("kind").collect()
    assert [tuple(r) for r in rows] == [(1, "write to <EMAIL> or <IP>", 24, 7), (1, "other", 5, 8), (None, None, None, 9)]
    assert redact(docs.where("false"), find_personal_data(docs.where("false"))).collect() == []


def test_columns_of_any_name_and_texts_full_of_addresses(spark):
    # made-up addresses
    text = " ".join(f"write to u{n}@example.org or 12-34-56-{n:05d} now" for n in range(30_000))
    rows = [(1, text, "a", 2, "b"), (2, None, "c", 3, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id string, _key int, _spans string")
    masked = {r["doc_id"]: r for r in redact(docs, find_personal_data(docs)).collect()}
    assert masked[1]["text"].count("<EMAIL>") == 30_000 and "@" not in masked[1]["text"]
    assert masked[1]["_id"] == "a" and tuple(masked[2]) == rows[1]


def test_documents_count_every_span_of_each_kind(spark, tmp_path):
    # the numbers and addresses are made up for the test
    email, ip, card, phone = "a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+49 (30) 1234-567"
    texts = [f"{phone}, {phone}, {email}", f"é𝄞 {ip} / {email} / {ip} / {email} / {ip}", f"{card}; {card}", f"{phone} x {card} x {ip} x {email}", "none", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in pii_job(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        spans = by_plain_patterns(text or "")
        assert [rows[number][f"n_{kind}"] for kind in KINDS] == [sum(k == s[0] for s in spans) for k in range(4)]
        listed = ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)
        assert rows[number]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
