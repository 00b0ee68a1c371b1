"""Column functions: each takes and returns a ``Column`` and runs inside
whole-stage code generation, except ``xml_element_names`` (an Arrow-batched
pandas UDF, since Spark has no streaming XML walker)."""
from streamtables.functions.json import (
    amount_value,
    field,
    followers_count,
    is_delete_notice,
    is_json_object,
    json_type,
    long_or_default,
    parse_json,
    string_field,
    with_parsed,
)
from streamtables.functions.keywords import anchor, anchors, matches_term, normalize_term
from streamtables.functions.text import lowercase, unicode_words, words
from streamtables.functions.time import epoch_millis, format_epoch_millis, instant_millis, millis_text
from streamtables.functions.wire import bytes_long, bytes_text, long_bytes, text_bytes
from streamtables.functions.xml import xml_element_names

__all__ = [
    "lowercase",
    "words",
    "unicode_words",
    "parse_json",
    "with_parsed",
    "field",
    "is_json_object",
    "json_type",
    "string_field",
    "long_or_default",
    "followers_count",
    "is_delete_notice",
    "amount_value",
    "millis_text",
    "instant_millis",
    "epoch_millis",
    "format_epoch_millis",
    "text_bytes",
    "long_bytes",
    "bytes_text",
    "bytes_long",
    "normalize_term",
    "anchor",
    "anchors",
    "matches_term",
    "xml_element_names",
]
