"""Parse and serialize JSON objects using a declared list of fields.

Field names are case-sensitive, single quotes are accepted, and undeclared fields are ignored.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get_json_object,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
)

_CORRUPT_RECORD_COLUMN = "_unparsed"
_PARSER_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


class JsonField(NamedTuple):
    """Mapping from a JSON key to a DataFrame column. Values are read as strings by default."""

    name: str
    column: str
    is_integer: bool = False


def parse_object(document: Column, fields: Sequence[JsonField]) -> Column:
    """Parse a JSON document into a struct of `fields`, followed by the corrupt record column.

    The corrupt record column holds the raw text if the document is not a valid object. Integers
    are read as variants so that a type mismatch only invalidates that field.
    """
    field_ddls = [
        f"`{field.name}` {'variant' if field.is_integer else 'string'}"
        for field in fields
    ]
    return from_json(
        document,
        ", ".join([*field_ddls, f"{_CORRUPT_RECORD_COLUMN} string"]),
        _PARSER_OPTIONS,
    )


def is_object(document: Column, corrupt_record: Column) -> Column:
    """Check for a valid JSON object. False for null, blank or truncated input, arrays and scalars."""
    return corrupt_record.isNull() & document.isNotNull() & document.rlike(r"^\s*\{")


def may_contain(document: Column, substring: str) -> Column:
    """Cheaply prefilter before parsing. False only if no string in the JSON contains `substring`."""
    return document.contains(substring) | document.contains("\\")


def extract_field(document: Column, parsed_value: Column, field: JsonField) -> Column:
    """Build the output column for `field` from its value in the `parse_object` struct."""
    return (
        as_integer(parsed_value)
        if field.is_integer
        else _preserve_number_literal(document, field.name, parsed_value)
    )


def _preserve_number_literal(
    document: Column, field_name: str, value: Column
) -> Column:
    """Restore an unquoted decimal that the parser normalized, such as version 6.10 read as 6.1.

    Numbers under this key are quoted at every nesting level, then the top-level one is extracted.
    Reusing the key's quote character makes a match inside a string value harmless.
    """
    pattern = rf"""((["']){re.escape(field_name)}\2\s*:\s*)(-?\d[\d.eE+-]*)"""
    quoted_json = regexp_replace(document, pattern, "$1$2$3$2")
    may_be_normalized = (
        value.contains(".")
        & document.rlike(pattern)
        & value.try_cast("double").isNotNull()
    )
    return coalesce(
        when(may_be_normalized, get_json_object(quoted_json, f"$['{field_name}']")),
        value,
    )


def as_integer(value: Column) -> Column:
    """Convert a variant to an int, or null unless it is a JSON integer that fits in 32 bits."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )


def members(document: Column) -> Column:
    """Parse the top-level fields into a map of name to variant. Null for anything but an object."""
    return from_json(document, "map<string, variant>", _PARSER_OPTIONS)


def json_type(sql_type: Column) -> Column:
    """Map a SQL type reported by `schema_of_variant` to its JSON type name."""
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.isNotNull(), "number")
    )


def encode_object(fields: Sequence[JsonField]) -> Column:
    """Serialize the fields' columns to compact JSON in declaration order, omitting nulls."""
    record = struct(*[col(field.column).alias(field.name) for field in fields])
    return to_json(record, {"ignoreNullFields": "true"})
