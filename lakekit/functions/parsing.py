"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace, drop decimal places and parse `2024` as a date. A load must not
change data silently, so a string is cast only if it matches the expected format for the type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    timestamp_add,
    try_parse_json,
    try_to_binary,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakekit.functions.text import full_match
from lakekit.functions.times import moment

BOOLEAN_PATTERN = "(?i:true|false)"
INTEGER_PATTERN = "-?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

NESTED_TYPES = (ArrayType, MapType, StructType)


def _pattern_for_type(data_type: DataType) -> str:
    timestamp_pattern = rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
    match data_type:
        case BooleanType():
            return BOOLEAN_PATTERN
        case IntegralType() | DecimalType(scale=0):
            return INTEGER_PATTERN
        case DecimalType(scale=scale):
            return rf"{INTEGER_PATTERN}(?:\.[0-9]{{1,{scale}}})?"
        case FractionalType():
            return rf"{INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity"
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType():
            return timestamp_pattern
        case TimestampType():
            return timestamp_pattern + "(?:Z|[-+][0-9]{2}:[0-9]{2})?"
    raise ValueError(f"Text cannot be read as {data_type.simpleString()}")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is null, malformed or out of range.

    Nested values are parsed from JSON and binary values from base64, matching the export format.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BinaryType):
        return try_to_binary(text, lit("base64"))
    if isinstance(data_type, NESTED_TYPES):
        return try_parse_json(text).try_cast(data_type)
    return when(
        full_match(text, _pattern_for_type(data_type)), text.try_cast(data_type)
    )


def parse_time(text: Column, data_type: DataType, pattern: str) -> Column:
    """Parse a date or timestamp using a Spark datetime pattern, returning null if it does not match."""
    if isinstance(data_type, TimestampType):
        return try_to_timestamp(text, lit(pattern))
    # Parse as UTC to avoid daylight saving gaps in the session time zone.
    utc_timestamp = try_to_timestamp(concat(text, lit("|Z")), lit(f"{pattern}|X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), moment("1970-01-01")
    ).cast(data_type)
