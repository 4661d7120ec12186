"""Strict parsers for line-delimited CSV and JSON feeds.

Files are read as text and parsed with `from_csv` and `from_json`. Unlike the built-in file
readers, this preserves malformed lines verbatim and rejects values such as `1.5d`, or a number in
a string field, instead of coercing them.

Both parsers replace the `line` column with the schema's columns and `MALFORMED_REASON`, which
holds the raw line if parsing fails and is null otherwise. Blank lines are skipped.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    from_csv,
    is_variant_null,
    left,
    length,
    lit,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tripmill.functions.json_text import parse_json_strict, variant_as_string
from tripmill.sources.files import QUOTE_ESCAPE_OPTIONS

LineParser = Callable[[DataFrame, StructType], DataFrame]

MALFORMED_REASON = "malformed_line"

# Formats that raw values must match before they are cast.
INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|[+-]?inf(inity)?)"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
CSV_TIMESTAMP_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
ISO_TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d(:\d\d(\.\d+)?)?"
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'

_JSON_STRING_TYPES = (StringType, DateType, TimestampType, TimestampNTZType)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `line` column. LF and CRLF end a line; a bare CR does not."""
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return spark.read.text(path, lineSep="\n").select(stripped_line.alias("line"))


def parse_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines that escape quotes by doubling them, skipping header lines.

    A line must have exactly the schema's fields, each either empty (null) or valid for its type.
    """
    line = col("line")
    string_schema = ", ".join(f"`{name}` string" for name in schema.names)
    data_lines_df = _drop_blank_lines(lines).filter(line != ",".join(schema.names))
    parsed_df = data_lines_df.withColumn(
        "_text", from_csv(line, string_schema, QUOTE_ESCAPE_OPTIONS)
    )
    raw_fields = {name: col("_text")[name] for name in schema.names}
    typed_fields = [
        _strict_cast(raw_fields[f.name], f.dataType, CSV_TIMESTAMP_PATTERN).alias(
            f.name
        )
        for f in schema
    ]
    typed_df = parsed_df.withColumn("_record", struct(*typed_fields))
    is_well_formed = _full_match(
        line, f"{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(schema) - 1}}}"
    )
    all_casts_succeeded = _all_of(
        raw_value.isNull() | col("_record")[name].isNotNull()
        for name, raw_value in raw_fields.items()
    )
    malformed_line = when(~(is_well_formed & all_casts_succeeded), line).alias(
        MALFORMED_REASON
    )
    return typed_df.select(*lines.drop("line").columns, "_record.*", malformed_line)


def parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines that each contain one JSON object, nested to any depth.

    Field names must match exactly. Missing fields become null and fields not in the schema are
    ignored, but a type mismatch marks the line as malformed.
    """
    line = col("line")
    raw = col("_raw")
    record = col("_record")
    typed_df = (
        _drop_blank_lines(lines)
        .withColumn("_raw", parse_json_strict(line, _get_raw_json_type(schema)))
        .withColumn("_record", _cast_raw_value(raw, schema))
    )
    is_valid = raw.isNotNull() & _is_lossless_cast(raw, record, schema)
    malformed_line = when(~is_valid, line).alias(MALFORMED_REASON)
    return typed_df.select(*lines.drop("line").columns, "_record.*", malformed_line)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(btrim("line", lit(" \t\r")) != "")


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _strict_cast(text: Column, data_type: DataType, timestamp_pattern: str) -> Column:
    """Cast `text` to `data_type`, returning null if its format is invalid or the cast fails."""
    patterns_by_type = {
        IntegralType: INTEGER_PATTERN,
        FractionalType: NUMBER_PATTERN,
        DateType: DATE_PATTERN,
        TimestampNTZType: timestamp_pattern,
    }
    for type_class, pattern in patterns_by_type.items():
        if isinstance(data_type, type_class):
            return when(_full_match(text, pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def _get_raw_json_type(data_type: DataType) -> DataType:
    """Return the type to parse JSON with. `from_json` is already strict except for strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _get_raw_json_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_get_raw_json_type(data_type.elementType))
    if isinstance(data_type, _JSON_STRING_TYPES):
        return VariantType()
    if data_type.typeName() in (
        "long",
        "integer",
        "short",
        "byte",
        "double",
        "float",
        "boolean",
    ):
        return data_type
    raise TypeError(f"a JSON feed can't declare the type {data_type.simpleString()}")


def _cast_raw_value(raw: Column, data_type: DataType) -> Column:
    """Recursively cast a raw value to `data_type`. Variants that can't be cast become null."""
    if isinstance(data_type, StructType):
        fields = [
            _cast_raw_value(raw[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(raw.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            raw, lambda element: _cast_raw_value(element, data_type.elementType)
        )
    if isinstance(data_type, _JSON_STRING_TYPES):
        return _strict_cast(variant_as_string(raw), data_type, ISO_TIMESTAMP_PATTERN)
    return raw


def _is_lossless_cast(raw: Column, value: Column, data_type: DataType) -> Column:
    """Check whether `_cast_raw_value` preserved every non-null value in `raw`."""
    if isinstance(data_type, StructType):
        return _all_of(
            _is_lossless_cast(raw[f.name], value[f.name], f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_checks = zip_with(
            raw, value, lambda r, v: _is_lossless_cast(r, v, data_type.elementType)
        )
        return raw.isNull() | ~array_contains(element_checks, False)
    if isinstance(data_type, _JSON_STRING_TYPES):
        return value.isNotNull() | raw.isNull() | is_variant_null(raw)
    return lit(True)
