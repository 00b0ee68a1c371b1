"""Fields of JSON payloads, read by path with exact JSON types.

Values are parsed once with ``try_parse_json`` into a ``VARIANT``; a malformed
document, a duplicate field name or an empty string gives SQL NULL instead of
failing the job. ``schema_of_variant`` of a single field tells a JSON number
from a string that looks like one, which a text extractor such as
``get_json_object`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space that may precede a document.
_JSON_SPACE = " \t\r\n"

# Variant types of JSON numbers that cast to a 64-bit integer (decimals and
# doubles are cut toward zero).
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTION_TYPES = ("DOUBLE", "FLOAT")

# Text that counts as a number where a number is expected: decimal digits
# with an optional sign, nothing else.
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_json(raw: Column) -> Column:
    """``VARIANT`` of a JSON text, NULL for null, empty or malformed text."""
    return F.try_parse_json(raw)


def with_parsed(df: DataFrame, raw: str = "value", alias: str = "_v") -> DataFrame:
    """``df`` plus ``alias``, the parsed ``VARIANT`` of column ``raw``.

    The parse is produced by a one-row ``inline`` (a Generate node). Catalyst
    pushes filters through projections by inlining their expressions, so a
    later filter on a parsed field would otherwise parse every document a
    second time inside the pushed-down filter; it never pushes a predicate on
    a generated column below its Generate, so each document is parsed once.
    """
    parsed = F.inline(F.array(F.struct(parse_json(F.col(raw)).alias(alias))))
    return df.select("*", parsed)


def json_type(variant: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT,
    DECIMAL(p,s), DOUBLE, BOOLEAN or VOID (JSON null); NULL when absent."""
    return F.schema_of_variant(variant)


def field(variant: Column, path: str) -> Column:
    """The variant at ``path``; SQL NULL when the path is absent, VOID-typed
    when it holds JSON null."""
    return F.try_variant_get(variant, path, "variant")


def is_json_object(raw: Column, variant: Column) -> Column:
    """True when the text parsed and its top level is an object."""
    return variant.isNotNull() & F.startswith(F.ltrim(raw, F.lit(_JSON_SPACE)), F.lit("{"))


def is_object_field(variant: Column, path: str) -> Column:
    """True when the field at ``path`` is a JSON object."""
    return F.coalesce(F.startswith(json_type(field(variant, path)), F.lit("OBJECT")), F.lit(False))


def string_field(variant: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else NULL."""
    value = field(variant, path)
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, *_FRACTION_TYPES) | F.startswith(kind, F.lit("DECIMAL"))


def followers_count(variant: Column) -> Column:
    """``user.followers_count`` as a 64-bit integer, 0 when missing or unusable."""
    return long_or_default(variant, "$.user.followers_count")


def long_or_default(variant: Column, path: str, default: int = 0) -> Column:
    """A 64-bit integer read leniently at ``path``: JSON integers as they are,
    fractions cut toward zero, text of signed decimal digits parsed, true as 1;
    ``default`` for anything else (absent, null, other text, objects)."""
    value = field(variant, path)
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    number = (
        F.when(_is_number(kind), F.try_variant_get(value, "$", "bigint"))
        .when(kind == "STRING", F.when(text.rlike(SIGNED_DIGITS_PATTERN), text.try_cast("bigint")))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)))
    )
    return F.coalesce(number, F.lit(default)).cast("bigint")


def is_delete_notice(raw: Column, variant: Column) -> Column:
    """A feed message that is an object with a top-level ``delete`` object."""
    return is_json_object(raw, variant) & is_object_field(variant, "$.delete")


def amount_value(value: Column) -> Column:
    """A transaction amount: integers exact in 64 bits, fractions cut toward
    zero; text, booleans, JSON null and other shapes add 0. NULL only when the
    field is absent."""
    kind = json_type(value)
    number = F.when(_is_number(kind), F.try_variant_get(value, "$", "bigint"))
    return F.when(value.isNotNull(), F.coalesce(number, F.lit(0)).cast("bigint"))
