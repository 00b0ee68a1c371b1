"""The token rule against an independent Python implementation, on random
text mixing ASCII, accents, punctuation, white space, CJK and emoji."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtables.functions.text import unicode_words, words

ALPHABET = list("abcXYZ019_ ,.!?#'-\t\n") + ["é", "É", "ß", "İ", "ﬁ", "東", "京", "🎉", "«", "…", "́"]
ASCII_WORD = re.compile(r"[A-Za-z0-9_]+")
LEADING_EMPTY = re.compile(r"\A(?:[^A-Za-z0-9_]+[A-Za-z0-9_]|\Z)")


def expected_words(line: str) -> list[str]:
    lowered = line.lower()
    found = ASCII_WORD.findall(lowered)
    return ([""] + found) if LEADING_EMPTY.match(lowered) else found


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=30))
def test_words_match_python_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["w"]) for r in df.select("i", words(F.col("line")).alias("w")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected_words(line), repr(line)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=20))
def test_unicode_words_never_empty(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for r in df.select(unicode_words(F.col("line")).alias("w")).collect():
        assert all(w != "" for w in r["w"])
