"""CSV dialect settings and parsing expressions."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from lakekit.functions.parsing import parse_as, parse_time
from lakekit.lake.details import Metadata, declared_schema

# Maps supported Spark reader options (lowercased) to `CsvFormat` fields.
_OPTION_TO_FIELD = {
    "sep": "separator",
    "delimiter": "separator",
    "quote": "quote",
    "nullvalue": "null_value",
    "dateformat": "date_format",
    "timestampformat": "timestamp_format",
    "timestampntzformat": "timestamp_format",
}


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):X}}}"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect, RFC 4180 by default. `missing_header` is the header line to prepend to headerless files."""

    separator: str = ","
    quote: str = '"'
    null_value: str = ""
    date_format: str | None = None
    timestamp_format: str | None = None
    missing_header: str | None = None

    @classmethod
    def of(cls, metadata: Metadata | None) -> "CsvFormat":
        """Build a format from a table's reader `options`. Raises `ValueError` for unsupported options."""
        if (metadata or {}).get("format", "csv") != "csv":
            raise ValueError(f"Delimited text cannot be read as {metadata['format']}")
        options = {
            key.lower(): str(value)
            for key, value in (metadata or {}).get("options", {}).items()
        }
        fields = {
            field: options.pop(key)
            for key, field in _OPTION_TO_FIELD.items()
            if key in options
        }
        separator = fields.get("separator", cls.separator)
        quote = fields.get("quote", cls.quote)
        if (
            len(separator) != 1
            or len(quote) != 1
            or len({separator, quote, "\r", "\n"}) < 4
        ):
            raise ValueError(
                "The reader options `sep` and `quote` must be two different characters"
            )
        allowed = {
            "header": ("true", "false"),
            "escape": (quote,),
            "multiline": ("true",),
            "encoding": ("utf-8",),
        }
        if unsupported := {
            key: value
            for key, value in options.items()
            if value.lower() not in allowed.get(key, ())
        }:
            raise ValueError(f"These reader options cannot be honoured: {unsupported}")
        if options.get("header", "").lower() == "false":
            if (schema := declared_schema(metadata)) is None:
                raise ValueError(
                    "The reader options say that there is no header, so a `schema` must name the columns"
                )
            quoted_names = (
                quote + name.replace(quote, 2 * quote) + quote for name in schema.names
            )
            fields["missing_header"] = separator.join(quoted_names)
        return cls(**fields)

    @property
    def record_pattern(self) -> str:
        """Regex matching one record, up to the next unquoted LF or CRLF. Empty lines do not match and are skipped."""
        q = _escape_regex_char(self.quote)
        return rf"(?:[^{q}\r\n]++|\r(?!\n|\z)|{q}[^{q}]*+{q}?+)++"

    @property
    def rest_of_quoted_record_pattern(self) -> str:
        q = _escape_regex_char(self.quote)
        return rf"\A[^{q}]*+{q}?+(?:[^{q}\n]++|{q}[^{q}]*+{q}?+)*+\n?"

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""
        q = _escape_regex_char(self.quote)
        s = _escape_regex_char(self.separator)

        def unquote_field(field: Column) -> Column:
            unquoted = regexp_replace(field, rf"\A{q}|{q}({q})|{q}\z", "$1")
            return when(field.startswith(self.quote), unquoted).otherwise(field)

        terminated_record = concat(record, lit(self.separator))
        raw_fields = regexp_extract_all(
            terminated_record, lit(rf"({q}(?:[^{q}]++|{q}{q})*+{q}|[^{s}]*+){s}"), 1
        )
        # Java's split has a fast path that bypasses the regex engine for one literal or backslash-escaped character.
        split_fields = split(
            record,
            self.separator if self.separator.isalnum() else "\\" + self.separator,
        )
        return when(
            record.contains(self.quote), transform(raw_fields, unquote_field)
        ).otherwise(split_fields)

    def value(self, text: Column, data_type: DataType) -> Column:
        """Parse `text` as `data_type`, returning null for null or invalid input."""
        timestamp_formats = dict.fromkeys(
            [TimestampType, TimestampNTZType], self.timestamp_format
        )
        pattern = {DateType: self.date_format, **timestamp_formats}.get(type(data_type))
        return (
            parse_time(text, data_type, pattern)
            if pattern
            else parse_as(text, data_type)
        )
