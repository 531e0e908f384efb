"""Read feed files from date directories: ``<root>/<yyyymmdd>/<name>``.

A delivery too large for one writer may be a directory with the file's name that contains ``part-<n>``
files. These are read as one logical file, ordered by part number.

Spark reads a large file as multiple splits, and a line number depends on all preceding splits, so files
are scanned twice. The first scan counts the lines in each split and finds the headers. The second adds
each line's index within its split to the line count of the preceding splits. Lines are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    to_date,
    url_decode,
    when,
)

from quayside.filesystem import PathStatus, FileSystem, glob_escape
from quayside.frames import empty_frame, local_frame, union_all
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize
from quayside.session import clone_session
from quayside.sources.lines import (
    BYTE_ORDER_MARK,
    FILE_KEY,
    FILE_TYPES,
    FILE_VALIDATION_COLUMNS,
    OK,
    LineSource,
    is_blank,
    validate_headers,
)
from quayside.spec import FeedSpec

# Captures the date, file name and optional part number from a file URI.
FILE_PATH_PATTERN = r"/([0-9]{8})/([^/]+)(?:/part-([0-9]+)[^/]*)?$"

_SPLIT_KEY = ["feed", "path", "split_start"]
_SCAN_TYPES = {
    "feed": "string",
    "path": "string",
    "path_bytes": "bigint",
    "split_start": "bigint",
    "line_text": "string",
    "line_bytes": "int",
    "arrival": "bigint",
    "place": "bigint",
}


@dataclass(frozen=True)
class DeliveredFile:
    feed: str
    batch_date: date
    folder: str
    name: str
    entry: PathStatus | None = None

    @property
    def key(self) -> tuple[str, date, str]:
        return self.feed, self.batch_date, self.name

    @property
    def has_no_bytes(self) -> bool:
        return self.entry is not None and self.entry.size == 0

    @property
    def stamp(self) -> str:
        """Fingerprint of the file's size and modification time, used to detect changes."""
        return f"{self.entry.size}@{self.entry.modified}"


def list_delivery_dates(
    spark: SparkSession, root: str, first: date | None = None, last: date | None = None
) -> list[date]:
    """Return the dates that have a directory under ``root``, between ``first`` and ``last`` inclusive."""
    fs = FileSystem(spark, root)
    if not fs.exists(root):
        raise FileNotFoundError(f"there is no delivery folder {root}")
    dates = (
        date.fromisoformat(name)
        for name in fs.names(root)
        if re.fullmatch("[0-9]{8}", name)
    )
    return [
        batch_date
        for batch_date in dates
        if (first or date.min) <= batch_date <= (last or date.max)
    ]


def list_expected_dates(
    spark: SparkSession, root: str, first: date | None, last: date | None
) -> list[date]:
    """Return every date in the range, delivered or not. Fall back to ``list_delivery_dates`` if it is open-ended."""
    delivery_dates = list_delivery_dates(spark, root, first, last)
    return (
        [first + timedelta(days) for days in range((last - first).days + 1)]
        if first and last
        else delivery_dates
    )


def format_file_pattern(spec: FeedSpec, batch_date: date) -> str:
    return spec.file_pattern.format(date=f"{batch_date:%Y%m%d}", feed=spec.name)


def find_files(
    spark: SparkSession, root: str, spec: FeedSpec, dates: Iterable[date]
) -> list[DeliveredFile]:
    """Return the files that match the feed's file name pattern for the given dates."""
    fs = FileSystem(spark, root)
    files = []
    for batch_date in dates:
        folder = f"{root.rstrip('/')}/{batch_date:%Y%m%d}"
        matches = fs.matches(folder, format_file_pattern(spec, batch_date))
        files += [
            DeliveredFile(spec.name, batch_date, folder, name, status)
            for name, status in matches.items()
        ]
    # A leading "." or "_" marks an upload in progress, and Spark ignores such files.
    return [file for file in files if not file.name.startswith((".", "_"))]


def read_folder(
    spark: SparkSession,
    root: str,
    feeds: Sequence[FeedSpec],
    first: date | None = None,
    last: date | None = None,
) -> FileSource:
    """Read all of the feeds' files under ``root``, optionally limited to a date range."""
    dates = list_delivery_dates(spark, root, first, last)
    return read_files(
        spark,
        feeds,
        [file for spec in feeds for file in find_files(spark, root, spec, dates)],
    )


def read_files(
    spark: SparkSession, feeds: Sequence[FeedSpec], files: Sequence[DeliveredFile]
) -> FileSource:
    # Pin minPartitionNum, or split size depends on the number of live executors and could differ between the two scans.
    read_session = clone_session(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    scans = {
        spec: _scan_lines(
            spark,
            read_session,
            spec,
            [file for file in files if file.feed == spec.name],
        )
        for spec in feeds
    }
    empty_files = [
        (file.feed, file.batch_date, file.name) for file in files if file.has_no_bytes
    ]
    return FileSource(
        scans, local_frame(spark, empty_files, FILE_TYPES) if empty_files else None
    )


def _scan_lines(
    spark: SparkSession,
    read_session: SparkSession,
    spec: FeedSpec,
    files: Sequence[DeliveredFile],
) -> DataFrame:
    """Read each line with its split metadata and its row index within the task (``place``).

    The counter increments only when evaluated, so blank lines get a null index and leave no gaps. Files
    are split using the settings of ``read_session``, but the result is bound to ``spark``.
    """
    if not files:
        return empty_frame(spark, _SCAN_TYPES)
    raw_df = read_session.read.text(
        [glob_escape(f"{file.folder}/{file.name}") for file in files], lineSep="\n"
    ).selectExpr(
        f"'{spec.name}' AS feed",
        "_metadata.file_path AS path",
        "_metadata.file_size AS path_bytes",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "octet_length(value) + 1 AS line_bytes",
        "monotonically_increasing_id() AS arrival",
    )
    lines_df = raw_df.withColumn(
        "place", when(~is_blank(col("line_text")), row_index_in_task())
    )
    return empty_frame(spark, _SCAN_TYPES).union(lines_df)


def row_index_in_task() -> Column:
    """Return the zero-based row index within the current task."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


class FileSource(LineSource):
    """Line source with one file scan per feed. ``empty_files_df`` lists zero-byte files, which scans omit."""

    def __init__(
        self,
        scans: Mapping[FeedSpec, DataFrame],
        empty_files_df: DataFrame | None = None,
    ):
        self.feeds = list(scans)
        self._scans = scans
        splits_df = _count_lines_per_split(union_all(scans.values()))
        if empty_files_df is not None:
            splits_df = splits_df.unionByName(empty_files_df, allowMissingColumns=True)
        self._splits = materialize(
            validate_headers(_add_split_offsets(splits_df), self.feeds)
        )

    @property
    def files(self) -> DataFrame:
        return self._splits.filter("opens_file").select(
            *FILE_KEY, *FILE_VALIDATION_COLUMNS
        )

    @property
    def checksums(self) -> DataFrame:
        """Same as ``files``, plus a ``checksum`` of each file's lines."""
        return self._splits.filter("opens_file").select(
            *FILE_KEY, *FILE_VALIDATION_COLUMNS, "checksum"
        )

    def lines(self, feeds: Sequence[FeedSpec]) -> DataFrame:
        non_blank_df = union_all(self._scans[spec] for spec in feeds).filter(
            "place IS NOT NULL"
        )
        line_number_sql = """IF(place - first_place BETWEEN 0 AND split_lines - 1,
                       lines_before + place - first_place,
                       raise_error(concat(path, ' changed while it was being read')))"""
        return (
            lookup_join(non_blank_df, self._splits, _SPLIT_KEY)
            .withColumn("num_ligne", expr(line_number_sql))
            .filter(f"num_ligne > 0 AND coalesce(status = '{OK}', true)")
            .select(*FILE_KEY, "num_ligne", "line_text", "positions")
        )


def _count_lines_per_split(lines_df: DataFrame) -> DataFrame:
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        count("place").alias("split_lines"),
        F.min("place").alias("first_place"),
        min_by("line_text", "place").alias("first_line"),
        min_by("place", "arrival").isNull().alias("opens_blank"),
        expr(
            "IF(split_start = 0, max(path_bytes), 0) - sum(line_bytes) AS unread_bytes"
        ),
        F.sum(F.hash("line_text")).alias("checksum"),
    )
    return splits_df.withColumns(
        {
            "batch_date": to_date(
                regexp_extract("path", FILE_PATH_PATTERN, 1), "yyyyMMdd"
            ),
            # Spark returns percent-encoded paths. Escape "+" first, or url_decode would turn it into a space.
            "file_name": url_decode(
                replace(
                    regexp_extract("path", FILE_PATH_PATTERN, 2), lit("+"), lit("%2B")
                )
            ),
            "piece": regexp_extract("path", FILE_PATH_PATTERN, 3).try_cast("bigint"),
        }
    )


def _add_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Add the line offset and file-level metadata to each split. The window has one row per split, not per line."""
    file_window = Window.partitionBy(*FILE_KEY).orderBy("piece", "path", "split_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The line reader strips the byte-order mark (BOM), so a BOM-only first line looks blank. Detect the BOM by
    # size: the file is three bytes longer than its lines, or two if it has no trailing newline.
    has_bom = F.sum("unread_bytes").over(full_window).isin(2, 3)
    bom_only_header = when(
        has_bom & F.first("opens_blank").over(full_window), BYTE_ORDER_MARK
    )
    offsets_df = splits_df.withColumns(
        {
            "opens_file": row_number().over(file_window) == 1,
            "lines_before": coalesce(
                F.sum("split_lines").over(preceding_window), lit(0)
            ),
            "line_count": F.sum("split_lines").over(full_window),
            "checksum": coalesce(F.sum("checksum").over(full_window), lit(0)),
            "header": coalesce(
                bom_only_header,
                F.first("first_line", ignorenulls=True).over(full_window),
            ),
        }
    )
    return offsets_df.drop("first_line", "piece", "opens_blank", "unread_bytes")
