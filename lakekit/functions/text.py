"""Text matching, normalization and hashing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    sha2,
    translate,
    trim,
    when,
)

from lakekit.functions.columns import as_column

MIN_PHONE_DIGITS = 7


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_hidden_segment(path: Column | str) -> Column:
    """Check whether any segment of a `/`-separated path starts with an underscore or a dot."""
    return as_column(path).rlike(r"(?:\A|/)[_.]")


def normalize_email(email: Column | str) -> Column:
    """Trim and ASCII-lowercase an email address. Return null for placeholders without an `@`."""
    return when(as_column(email).contains("@"), ascii_lower(trim(email)))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null if too few digits remain to identify a person."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def salted_hash(value: Column | str, salt: str) -> Column:
    """Return the hex SHA-256 of `<salt>:<value>` as a deterministic pseudonym. Nulls are preserved."""
    return sha2(concat(lit(f"{salt}:"), as_column(value).cast("string")), 256)
