"""Strict parsers for messages that should contain exactly one JSON object.

Spark's JSON parsers stop after the first value and ignore trailing content. To detect this, a
sentinel field, ``CLOSING_MEMBER``, is inserted before the final brace. A parser finds it at the
top level only if the first object is complete and extends to the end of the text.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    transform,
    try_parse_json,
    when,
)

from topuplens.functions.columns import first_bytes

# Both names are random per process and never persisted, so message fields can't collide with them.
CLOSING_MEMBER = f"c{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = f"b{secrets.token_hex(8)}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_SPACE = r"[ \t\n\r]*+"
_LAST_BRACE = rf"\}}{_SPACE}\z"
_EMPTY_OBJECT = rf"^{_SPACE}\{{{_SPACE}{_LAST_BRACE}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_FRACTION = r"-?(?:0|[1-9][0-9]*+)[.][0-9]++(?:[eE][+-]?[0-9]++)?"
_UP_TO_FRACTION = (
    rf'\G((?:{_STRING}|[^":]++|:(?!{_SPACE}{_FRACTION}))*+:{_SPACE})({_FRACTION})'
)


def _quote_fractions(text: Column) -> Column:
    """Quote fractional field values so that ``from_json`` does not round them through doubles.

    This does not affect JSON validity. Most messages have no fractional values and are not copied.
    """
    has_fraction = text.contains(".") & text.rlike(f":{_SPACE}{_FRACTION}")
    return when(
        has_fraction, regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
    ).otherwise(text)


def _append_closing_member(text: Column) -> Column:
    """Append the sentinel field; null without a final brace. Typical messages skip the regex."""
    sentinel_suffix = f'"{CLOSING_MEMBER}":true}}'
    use_fast_path = text.startswith('{"') & text.endswith("}")
    without_brace = first_bytes(text, octet_length(text) - 1)
    return (
        when(use_fast_path, concat(without_brace, lit("," + sentinel_suffix)))
        .when(text.rlike(_EMPTY_OBJECT), "{" + sentinel_suffix)
        .when(
            text.rlike(_LAST_BRACE),
            regexp_replace(text, _LAST_BRACE, "," + sentinel_suffix),
        )
    )


def parse_json_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of strings.

    Validate the result with :func:`is_complete_object`. Numbers keep their original digits.
    """
    fields_ddl = ", ".join(
        f"`{name}` string" for name in (*field_names, _CORRUPT_RECORD_COLUMN)
    )
    schema = f"{fields_ddl}, {CLOSING_MEMBER} boolean"
    # Bind the text with its sentinel to a lambda argument so it is evaluated only once.
    prepared_json = transform(array(_append_closing_member(text)), _quote_fractions)[0]
    return from_json(prepared_json, schema, _STRICT_JSON)


def is_complete_object(parsed: Column) -> Column:
    """Check whether :func:`parse_json_fields` parsed exactly one complete object. Never null."""
    return parsed[CLOSING_MEMBER].isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_json_map(text: Column) -> Column:
    """Parse top-level fields into a map of variants. Only objects yield ``CLOSING_MEMBER``."""
    return try_parse_json(_append_closing_member(text)).try_cast("map<string,variant>")


def json_type_name(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema.isNull() | (variant_schema == "VOID"), "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )
