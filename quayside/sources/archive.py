"""Delivered files archived in a table, one row per line.

An archive has ``feed``, ``batch_date``, ``file_name``, ``line_text`` and a ``line_id`` that increases
within each file. It can be inspected in place, or restored to files and reloaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, when, xxhash64

from quayside.filesystem import FileSystem
from quayside.operators.hot_keys import HotKeys, get_max_group_rows
from quayside.operators.joins import MAX_SALTED_KEYS, salted_lookup
from quayside.scratch import materialize
from quayside.sources.lines import (
    FILE_KEY,
    FILE_VALIDATION_COLUMNS,
    OK,
    LineSource,
    is_blank,
    validate_headers,
)
from quayside.spec import FeedSpec

ARCHIVE_TYPES = {
    "line_id": "bigint",
    "batch_date": "date",
    "feed": "string",
    "file_name": "string",
    "line_text": "string",
}


class ArchiveSource(LineSource):
    """Line source for the archived files of the given feeds. Each record's ``line_id`` becomes its ``record_id``."""

    def __init__(self, archive_df: DataFrame, feeds: Sequence[FeedSpec]):
        self.feeds = feeds
        self._archive = archive_df
        non_blank_line_id = when(~is_blank(col("line_text")), col("line_id"))
        files_df = (
            _filter_by_feeds(archive_df, feeds)
            .groupBy(*FILE_KEY)
            .agg(
                count(non_blank_line_id).alias("line_count"),
                F.min(non_blank_line_id).alias("header_id"),
                min_by("line_text", non_blank_line_id).alias("header"),
            )
        )
        self._files = materialize(validate_headers(files_df, feeds))

    @property
    def files(self) -> DataFrame:
        return self._files.select(*FILE_KEY, *FILE_VALIDATION_COLUMNS)

    @cached_property
    def _large_files(self) -> HotKeys:
        large_files_df = self._files.filter(
            col("records") > get_max_group_rows(self._files.sparkSession)
        )
        hash_rows = (
            large_files_df.orderBy(desc("records"))
            .select(xxhash64(*FILE_KEY))
            .take(MAX_SALTED_KEYS)
        )
        return HotKeys(FILE_KEY, [row[0] for row in hash_rows], identity=["line_id"])

    def lines(self, feeds: Sequence[FeedSpec]) -> DataFrame:
        non_blank_df = _filter_by_feeds(self._archive, feeds).filter(
            ~is_blank(col("line_text"))
        )
        valid_files_df = self._files.filter(col("status") == OK)
        records_df = salted_lookup(
            non_blank_df, valid_files_df, FILE_KEY, self._large_files, "inner"
        ).filter("line_id > header_id")
        return records_df.selectExpr(
            *FILE_KEY, "line_id AS record_id", "line_text", "positions"
        )


def restore_files(archive_df: DataFrame, feeds: Sequence[FeedSpec], root: str) -> None:
    """Restore the feeds' archived lines as UTF-8 files in date directories under ``root``.

    Lines are range-partitioned evenly. A file that spans several partitions becomes a directory of part files.
    """
    lines_df = _filter_by_feeds(archive_df, feeds).selectExpr(
        "concat(date_format(batch_date, 'yyyyMMdd'), '/', file_name) AS file",
        "line_id",
        # Double a trailing carriage return, because readers strip one as part of the line ending.
        r"IF(endswith(line_text, '\r'), concat(line_text, '\r'), line_text) AS line_text",
    )
    writer = (
        lines_df.orderBy("file", "line_id")
        .drop("line_id")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file")
    )
    fs = FileSystem(archive_df.sparkSession, root)

    def publish_partition(staging_folder: str, partition_name: str) -> None:
        date_str, _, file_name = unquote(
            partition_name.removeprefix("file=")
        ).partition("/")
        if not file_name or "/" in file_name or file_name.startswith((".", "_")):
            raise ValueError(f"{file_name!r} cannot be the name of a delivered file")
        folder = f"{staging_folder}/{partition_name}"
        part_files = fs.names(folder)
        fs.make_folder(f"{root}/{date_str}")
        fs.publish(
            f"{folder}/{part_files[0]}" if len(part_files) == 1 else folder,
            f"{root}/{date_str}/{file_name}",
        )

    # Publish in parallel, because each rename is a copy on an object store.
    with fs.temporary_folder(
        f"{root}/_restoring"
    ) as staging_folder, ThreadPoolExecutor() as pool:
        writer.mode("append").text(staging_folder, compression="none")
        list(
            pool.map(
                partial(publish_partition, staging_folder), fs.names(staging_folder)
            )
        )


def _filter_by_feeds(archive_df: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    return archive_df.filter(col("feed").isin([spec.name for spec in feeds]))
