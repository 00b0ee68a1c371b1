"""Tracked-term matching in free text.

A term matches when it occurs literally (no wildcards) in the lower-cased
text, with no Unicode letter, decimal digit or underscore directly before or
after the occurrence: for ``zorbic``, ``ZORBIC!`` and ``#zorbic`` match while
``zorbics`` and ``xzorbic`` do not. Terms are trimmed of white space and
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamtables.functions.text import lowercase

# Characters that may not touch a matched term.
WORD_CHAR_CLASS = r"[\p{L}\p{Nd}_]"
WORD_RUN_PATTERN = WORD_CHAR_CLASS + "+"
SYMBOL_PATTERN = r"[^\p{L}\p{Nd}_\s]"
_NOT_BEFORE = r"(?<!" + WORD_CHAR_CLASS + r")"
_NOT_AFTER = r"(?!" + WORD_CHAR_CLASS + r")"


def normalize_term(term: Column) -> Column:
    """Trimmed of white space and lower-cased; empty terms become NULL."""
    trimmed = F.regexp_replace(term, r"^\s+|\s+$", "")
    return F.when(trimmed != "", lowercase(trimmed))


def term_pattern_column(term: Column) -> Column:
    """The boundary regex of one term, built per row (for candidate checks)."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(_NOT_BEFORE), quoted, F.lit(_NOT_AFTER))


def matches_term(text: Column, term: Column) -> Column:
    """True when the text mentions the (per-row) ``term``."""
    return F.coalesce(F.regexp_like(lowercase(text), term_pattern_column(term)), F.lit(False))


def anchors(text: Column) -> Column:
    """Distinct places that a term can be recognised by in the lower-cased text:
    its longest runs of letters, digits and underscore, and its single symbols."""
    return F.array_distinct(F.regexp_extract_all(lowercase(text), F.lit(WORD_RUN_PATTERN + "|" + SYMBOL_PATTERN), 0))


def anchor(term: Column) -> Column:
    """The first run of letters, digits and underscore of a normalised term, or
    the first symbol of a term without any. Wherever the term occurs by the
    boundary rule, this is one of the text's ``anchors``, so it is an exact join
    key for candidate texts."""
    run = F.regexp_extract(term, WORD_RUN_PATTERN, 0)
    return F.when(run != "", run).otherwise(F.regexp_extract(term, SYMBOL_PATTERN, 0))
