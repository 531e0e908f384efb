"""Parse and serialize delimited lines.

A field that starts with a double quote extends to its closing quote, and embedded quotes are escaped
by doubling. Quotes anywhere else are literal. Lines are read as text and split here because Spark's
CSV reader silently repairs malformed quoting and assumes the same column order in every file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)

from quayside.functions.fields import fully_matches


def split_line(line: Column, delimiter: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    delimiter_pattern = delimiter if delimiter.isalnum() else f"\\{delimiter}"
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    field = (
        rf'("[^"]*+(?:""[^"]*+)*+"|(?!")[^{delimiter_pattern}]*+){delimiter_pattern}'
    )
    terminated_line = concat(line, lit(delimiter))
    return when(~line.contains('"'), split(line, delimiter_pattern)).when(
        fully_matches(terminated_line, f"(?:{field})++"),
        transform(regexp_extract_all(terminated_line, lit(field)), _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def join_fields(fields: Iterable[Column], delimiter: str) -> Column:
    """Join fields into a delimited line, quoting only where needed. Line breaks are replaced with spaces."""
    return concat_ws(delimiter, *(_quote(field, delimiter) for field in fields))


def _quote(field: Column, delimiter: str) -> Column:
    text = translate(coalesce(field, lit("")), "\r\n", "  ")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.contains(delimiter) | text.contains('"'), quoted).otherwise(text)
