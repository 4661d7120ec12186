"""Strict, type-aware parsing of JSON lines with `from_json`.

By default, `from_json` ignores trailing content after the first value on a line, and parses both
`12` and `"12"` into the same value for a string field.

Parsing as a variant distinguishes the two, but fails on objects with duplicate keys. To parse
arbitrary objects, every string literal, including keys, is therefore given a one-letter prefix
first. The JSON type of a value parsed as a string can then be inferred from its first character.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

STRING_PREFIX = "s"

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_FIRST = secrets.token_hex(8)
_LAST = secrets.token_hex(8)
_CORRUPT_RECORD_COLUMN = "unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_json_strict(line: Column, data_type: DataType) -> Column:
    """Parse a JSON line, returning null unless it contains exactly one value of `data_type`.

    The line is wrapped as the first of two entries in an object. The sentinel keys are random, so
    the input cannot spoof them, and trailing content either adds an entry or ends the object early.
    """
    wrapped = concat(
        lit(f'{{"entries":{{"{_FIRST}":'), line, lit(f',"{_LAST}":null}}}}')
    )
    wrapper_schema = (
        StructType()
        .add("entries", MapType(StringType(), data_type))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = map_keys(parsed["entries"]) == lit([_FIRST, _LAST])
        return when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull() & has_expected_keys,
            parsed["entries"][_FIRST],
        )

    # Bind the result to a lambda variable so it is parsed once despite being referenced three times.
    return transform(
        array(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def variant_as_string(value: Column) -> Column:
    """Return a variant's string value, or null if it has another type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_prefixed(line: Column, data_type: DataType) -> Column:
    """Prepend `STRING_PREFIX` to every key and string, then parse with `parse_json_strict`."""
    return parse_json_strict(
        regexp_replace(line, _STRING_LITERAL, f'"{STRING_PREFIX}$1"'), data_type
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a value that `parse_json_prefixed` parsed as a string."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def prefixed_as_string(value: Column) -> Column:
    """Strip the prefix from a key or string value, returning null for other JSON types."""
    return when(
        value.startswith(STRING_PREFIX), substr(value, lit(len(STRING_PREFIX) + 1))
    )


def prefixed_as_number(value: Column) -> Column:
    """Cast a number from `parse_json_prefixed` to double, returning null for other JSON types."""
    # A number that overflows a double is rendered as "Infinity", including the quotes.
    return when(json_type(value) == "number", btrim(value, lit('"')).cast("double"))
