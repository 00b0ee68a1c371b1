"""Tokens of free text.

``words`` follows the line splitter of the classic stream word count: the text
is lower-cased, then split on runs of non-word characters, where word
characters are ASCII letters, digits and underscore (Java's ``\\w``). Trailing
empty tokens vanish, but a line that starts with separators keeps one leading
empty token, and an empty line is one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII word characters: letters, digits and underscore.
WORD_PATTERN = r"\w+"
# A line gets one leading empty token when it is empty, or when separators are
# followed by a word character.
LEADING_EMPTY_PATTERN = r"\A(?:\W+\w|\z)"
# Runs of Unicode letters (L), marks (M), decimal digits (Nd) and underscore.
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"


def lowercase(text: Column) -> Column:
    """Lower-case by full Unicode rules without locale (İ becomes i and a
    combining dot above)."""
    return F.lower(text)


def words(text: Column) -> Column:
    """Ordered ``ARRAY<STRING>`` of the line's tokens, lower-cased."""
    lowered = lowercase(text)
    found = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    return F.when(
        lowered.rlike(LEADING_EMPTY_PATTERN), F.concat(F.array(F.lit("")), found)
    ).otherwise(found)


def unicode_words(text: Column) -> Column:
    """Ordered lower-cased runs of Unicode letters, marks, digits and
    underscore; never an empty token."""
    return F.regexp_extract_all(lowercase(text), F.lit(UNICODE_WORD_PATTERN), 0)
