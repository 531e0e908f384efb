"""Parse the lines of delimited files into records, regardless of where the lines are stored.

Blank lines are ignored. The first non-blank line is the header, which must list exactly the feed's
columns, in upper case and in any order. Otherwise the entire file is rejected.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    split,
    trim,
    when,
)

from quayside.functions.delimited import split_line
from quayside.functions.planning import evaluated_once
from quayside.outcomes import MALFORMED
from quayside.spec import FeedSpec

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

FILE_TYPES = {"feed": "string", "batch_date": "date", "file_name": "string"}
FILE_KEY = list(FILE_TYPES)
FILE_VALIDATION_TYPES = {
    "status": "string",
    "missing_columns": "int",
    "extra_columns": "int",
    "records": "bigint",
}
FILE_VALIDATION_COLUMNS = list(FILE_VALIDATION_TYPES)

OK = "OK"
NO_RECORDS = "NO_RECORDS"
WRONG_HEADER = "WRONG_HEADER"
EMPTY = "EMPTY"
ABSENT = "ABSENT"
REJECTED_STATUSES = (WRONG_HEADER, EMPTY)


class LineSource(ABC):
    """Base class for reading the delivered files of a set of feeds."""

    feeds: Sequence[FeedSpec]

    @property
    @abstractmethod
    def files(self) -> DataFrame:
        """One row per file, with the columns in ``FILE_KEY`` and ``FILE_VALIDATION_COLUMNS``."""

    @abstractmethod
    def lines(self, feeds: Sequence[FeedSpec]) -> DataFrame:
        """Return one row per record: ``FILE_KEY``, its line number, ``line_text`` and the header's ``positions``."""

    def record_counts(self) -> dict[str, int]:
        """Return the record count for each feed."""
        counts_by_feed = dict(self.files.groupBy("feed").sum("records").collect())
        return {spec.name: counts_by_feed.get(spec.name, 0) for spec in self.feeds}

    def fields(self, feeds: Sequence[FeedSpec]) -> DataFrame:
        """Parse each line into ``fields`` in file order, or null if the encoding, quoting or field count is invalid."""
        parsed_fields = build_per_feed_column(
            feeds,
            lambda spec: spec.delimiter,
            lambda sep: split_line(col("line_text"), sep),
        )
        valid_fields = expr(
            "IF(size(fields) = size(positions) AND is_valid_utf8(line_text), fields, NULL)"
        )
        return (
            self.lines(feeds)
            .withColumn("fields", parsed_fields)
            .withColumn("fields", evaluated_once(valid_fields))
        )

    def records(self, spec: FeedSpec) -> DataFrame:
        """Return a feed's records as string columns. Malformed records have ``defect`` and ``line_text`` instead."""
        lines_df = self.fields([spec])
        return lines_df.selectExpr(
            *(
                column
                for column in lines_df.columns
                if column not in ("feed", "line_text", "fields", "positions")
            ),
            *(
                f"fields[positions[{index}]] AS `{column}`"
                for index, column in enumerate(spec.columns)
            ),
            f"IF(fields IS NULL, '{MALFORMED}', NULL) AS defect",
            "IF(fields IS NULL, make_valid_utf8(line_text), NULL) AS line_text",
        )


def build_per_feed_column(
    feeds: Sequence[FeedSpec],
    get_setting: Callable[[FeedSpec], Hashable],
    build_expr: Callable[[Any], Column] = lit,
) -> Column:
    """Apply ``build_expr`` to the setting of each row's feed. Feeds with the same setting share one expression."""
    feeds_by_setting = defaultdict(list)
    for spec in feeds:
        feeds_by_setting[get_setting(spec)].append(spec.name)
    if len(feeds_by_setting) == 1:
        return build_expr(next(iter(feeds_by_setting)))
    return coalesce(
        *(
            when(col("feed").isin(names), build_expr(value))
            for value, names in feeds_by_setting.items()
        )
    )


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def is_file_rejected() -> Column:
    return col("status").isin(*REJECTED_STATUSES)


def validate_headers(files_df: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Add ``FILE_VALIDATION_COLUMNS`` and ``positions``, derived from each file's ``header`` and ``line_count``.

    ``positions`` holds the zero-based index of each declared column in the file.
    """
    header = regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")
    header_columns = build_per_feed_column(
        feeds, lambda spec: spec.delimiter, lambda sep: split_line(header, sep)
    )
    expected_columns = split(
        build_per_feed_column(feeds, lambda spec: ",".join(spec.columns).upper()), ","
    )
    return (
        # Treat a header with malformed quoting as a single unknown column.
        files_df.withColumns(
            {
                "names": coalesce(header_columns, array(header)),
                "expected": expected_columns,
            }
        )
        .selectExpr(
            *files_df.columns,
            "transform(expected, name -> int(array_position(names, name)) - 1) AS positions",
            "size(array_except(expected, names)) AS missing_columns",
            "IF(header IS NULL, 0, size(names) - size(array_intersect(expected, names))) AS extra_columns",
        )
        .selectExpr(
            "*",
            "IF(missing_columns + extra_columns = 0, line_count - 1, 0) AS records",
            f"""CASE WHEN header IS NULL THEN '{EMPTY}'
                     WHEN missing_columns + extra_columns > 0 THEN '{WRONG_HEADER}'
                     WHEN line_count = 1 THEN '{NO_RECORDS}'
                     ELSE '{OK}' END AS status""",
        )
        .drop("header", "line_count")
    )
