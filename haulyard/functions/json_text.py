"""Strict JSON parsing and validation.

Spark's parsers accept single quotes and ignore trailing content after the first value. That would
let malformed records pass as valid, so these functions return null for them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    struct,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_ARRAY_PATTERN = (
    rf"^\s*\[\s*(?:{STRING_PATTERN}(?:\s*,\s*{STRING_PATTERN})*+)?\s*\]\s*\z"
)


def is_single_value(text: Column) -> Column:
    """Check whether the text, wrapped in brackets, is a one-element array; null if malformed."""
    return json_array_length(concat(lit("["), text, lit("]"))) == 1


def parse_with_sentinel(text: Column, data_type: str) -> Column:
    """Parse the text into a struct of `content` and a trailing sentinel field, `closed`.

    No trailing content is valid in both an object and an array, so the text is exactly one value
    if the parser reaches the sentinel and `is_single_value` is also true.
    """
    return from_json(
        _wrap_with_sentinel(text),
        f"content {data_type}, closed boolean",
        STRICT_JSON_OPTIONS,
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit('{"content":'), text, lit(',"closed":true}'))


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object. Never returns null."""
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"}
    parsed = from_json(
        _wrap_with_sentinel(text), "closed boolean, broken string", options
    )
    is_valid = parsed == struct(lit(True), lit(None).cast("string"))
    return coalesce(
        text.rlike(r"^\s*\{") & is_valid & is_single_value(text), lit(False)
    )


def object_keys(text: Column) -> Column:
    """Return the distinct top-level keys of a valid JSON object, or null for any other input."""
    return when(is_object(text), array_distinct(json_object_keys(text)))


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings, returning null for any other input."""
    return when(
        text.rlike(_STRING_ARRAY_PATTERN),
        from_json(text, "array<string>", STRICT_JSON_OPTIONS),
    )
