"""Element names of XML documents, in document order.

Spark's XPath functions return values of one constant path and fail on a
malformed document, so this walks each document with the standard library's
expat parser inside an Arrow-batched pandas UDF: every start tag adds a
backslash and the qualified name as written (namespace prefix kept).
Attributes, text, comments, CDATA, processing instructions and the XML
declaration add nothing. A null or malformed document gives NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def _names(document):
    if document is None:
        return None
    from xml.parsers import expat

    parts: list[str] = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda name, attributes: parts.append("\\" + name)
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return "".join(parts)


EMPLOYEE_SCHEMA = ArrayType(StructType([StructField(name, StringType()) for name in ("employee_id", "name", "title")]))


def _employees(document):
    """The employee elements of a document by start tag; None if it is null or malformed."""
    if document is None:
        return None
    from xml.parsers import expat

    found: list[dict] = []
    path: list[tuple[str, dict | None]] = []  # open elements, with the employee each one is
    texts: list[tuple[int, dict, str, list[str]]] = []  # open name and title elements, whose text is gathered

    def start(name, attributes):
        local = name.rpartition(":")[2]
        employee = path[-1][1] if path else None
        if employee is not None and local in ("name", "title") and local not in employee["seen"]:
            employee["seen"].add(local)
            texts.append((len(path), employee, local, []))
        made = None
        if local == "employee":
            made = {"employee_id": attributes.get("id"), "name": None, "title": None, "seen": set()}
            found.append(made)
        path.append((local, made))

    def end(name):
        path.pop()
        if texts and texts[-1][0] == len(path):
            _, employee, field, parts = texts.pop()
            employee[field] = "".join(parts)

    def characters(data):
        for _, _, _, parts in texts:
            parts.append(data)

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return [{k: employee[k] for k in ("employee_id", "name", "title")} for employee in found]


@pandas_udf(EMPLOYEE_SCHEMA)
def _employee_rows(documents: pd.Series) -> pd.Series:
    return pd.Series([_employees(document) for document in documents], dtype=object)


def xml_employees(document: Column) -> Column:
    """The ``employee`` elements at any depth, whatever their namespace prefix,
    with their ``id`` attribute and the text of their first ``name`` and
    ``title`` child; NULL for a null or malformed document."""
    return _employee_rows(document)


@pandas_udf(StringType())
def _element_names(documents: pd.Series) -> pd.Series:
    return documents.map(_names, na_action="ignore").astype(object).where(documents.notna(), None)


def xml_element_names(document: Column) -> Column:
    """``\\name`` for every element, root first, depth first, by start tag."""
    return _element_names(document)
