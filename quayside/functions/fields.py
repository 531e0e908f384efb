"""Parse string fields into typed values.

Spark's casts are lenient: they trim whitespace, allow exponents in decimals and accept partial dates.
To detect such format drift in a feed, values must match a strict pattern before they are cast.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    substring,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from quayside.spec import Field

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_FLOAT_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "float": _FLOAT_PATTERN,
    "double": _FLOAT_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def fully_matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def missing_as_null(text: Column, null_tokens: tuple[str, ...]) -> Column:
    return when(~text.isin(*_literals(null_tokens)), text) if null_tokens else text


@cache
def _literals(texts: tuple[str, ...]) -> list[Column]:
    return [lit(text) for text in texts]


def parse(text: Column, field: Field) -> Column:
    """Parse a string as the field's type. Return null if it does not match the declared format or is out of range."""
    if field.is_text:
        return text
    if field.format:
        return _parse_timestamp_ntz(text, field.format).cast(field.type)
    return when(
        fully_matches(text, _PATTERNS[field.type.partition("(")[0]]),
        text.try_cast(field.type),
    )


def restore_zero_padded_code(text: Column, width: int) -> Column:
    """Restore a zero-padded code that was stored as a float: ``4120.0`` becomes ``04120``, and ``nan`` becomes null."""
    digits = substring(text, 1, length(text) - 2)
    padded = lpad(digits, greatest(length(digits), lit(width)), "0")
    return when(fully_matches(text, r"[0-9]++\.0"), padded).when(text != "nan", text)


def _parse_timestamp_ntz(text: Column, pattern: str) -> Column:
    # Parse as UTC, since the value may fall in a daylight saving gap in the session time zone.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND",
        unix_micros(utc_timestamp),
        lit("1970-01-01").cast("timestamp_ntz"),
    )
