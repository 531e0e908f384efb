"""Discover pending deliveries and track received, rejected and missing files.

Every load writes a *receipt* for each file. Files with a matching receipt are skipped, files without one
are loaded regardless of date, and files that differ from their receipt raise an error.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_format,
    expr,
    lit,
    localtimestamp,
)

from quayside.frames import local_frame
from quayside.operators.joins import lookup_join
from quayside.operators.lineage import midnight
from quayside.operators.rejects import build_reject_log_rows
from quayside.sources.files import find_files, read_files
from quayside.sources.lines import (
    ABSENT,
    FILE_KEY,
    FILE_TYPES,
    OK,
    REJECTED_STATUSES,
    FILE_VALIDATION_TYPES,
    is_file_rejected,
)
from quayside.sources.records import number_records
from quayside.sources.store import Store
from quayside.spec import FeedSpec

log = logging.getLogger(__name__)

DELIVERY_LOG = "delivery_log"
RECEIPTS_TABLE = "loaded_files"
RECEIPT_TYPES = {
    **FILE_TYPES,
    "status": "string",
    "records": "bigint",
    "checksum": "bigint",
    "stamp": "string",
    "first_id": "bigint",
    "last_id": "bigint",
    "load_time": "timestamp_ntz",
}


class Receipt(NamedTuple):
    """Metadata for a loaded file. A file in a record table may arrive in chunks, each with its own ID range."""

    feed: str
    batch_date: date
    file_name: str
    status: str
    records: int
    checksum: int
    stamp: str = "table"
    first_id: int = -(2**63)
    last_id: int = 2**63 - 1

    @property
    def file(self) -> tuple[str, date, str]:
        return self[: len(FILE_KEY)]


class DeliveryChangedError(ValueError):
    def __init__(self, receipt: Receipt):
        feed, day, name = receipt.file
        super().__init__(
            f"{feed} of {day}: {name} differs from what was loaded; replace that date to load it"
        )


@dataclass(frozen=True)
class Delivery:
    """One feed's records, the receipts to write on load, and the source folder to record in the reject log."""

    spec: FeedSpec
    receipts: Sequence[Receipt]
    records: DataFrame
    folder: Column

    @property
    def dates(self) -> list[date]:
        return sorted({receipt.batch_date for receipt in self.receipts})

    @property
    def size(self) -> int:
        return sum(receipt.records for receipt in self.receipts)

    def load_times(self, latest: datetime | None) -> dict[date, datetime]:
        """Return each batch's load time: its midnight if after ``latest``, otherwise one second after that load."""
        times = {}
        for day in self.dates:
            is_late = latest is not None and latest >= midnight(day)
            latest = times[day] = (
                latest + timedelta(seconds=1) if is_late else midnight(day)
            )
        return times

    def rejects(self, classified: DataFrame) -> DataFrame:
        """Build the reject log rows, assigning line numbers if the records have none."""
        rejected = classified.filter("defect IS NOT NULL")
        if "num_ligne" not in classified.columns:
            id_span = max(
                receipt.last_id - receipt.first_id for receipt in self.receipts
            )
            rejected = number_records(rejected, among=self.records, id_span=id_span)
        if "_lines_before" in classified.columns:
            rejected = rejected.withColumn(
                "num_ligne", expr("num_ligne + _lines_before")
            )
        return build_reject_log_rows(rejected, self.spec, self.folder)


def receipt_rows(
    spark: SparkSession, loads: Iterable[tuple[Delivery, Mapping[date, datetime]]]
) -> DataFrame:
    """Build a DataFrame of the deliveries' receipts with their load times."""
    rows = [
        (*receipt, times[receipt.batch_date].isoformat())
        for delivery, times in loads
        for receipt in delivery.receipts
    ]
    return local_frame(spark, rows, RECEIPT_TYPES).coalesce(1)


def read_receipts(df: DataFrame) -> list[Receipt]:
    """Collect stored receipts, oldest first."""
    return [
        Receipt(*row[:-1])
        for row in sorted(df.collect(), key=lambda row: row.load_time)
    ]


class PendingFiles:
    """Files under ``root`` for the given feeds and dates that have no matching receipt.

    A previously loaded file is read only if its size or modification time differs from its receipt.
    A file that produced no records, such as a rejected file, may be redelivered with different content.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Sequence[FeedSpec],
        dates: Sequence[date],
        receipts: list[Receipt],
    ):
        self._spark, self._root = spark, root
        loaded = {receipt.file: receipt for receipt in receipts}
        found = {
            file.key: file
            for spec in feeds
            for file in find_files(spark, root, spec, dates)
        }
        candidates = [
            file
            for key, file in found.items()
            if key not in loaded or loaded[key].stamp != file.stamp
        ]
        self._source = read_files(spark, feeds, candidates)

        self._due: dict[Receipt, tuple] = {}
        for *validation_result, checksum in sorted(self._source.checksums.collect()):
            file = Row(*FILE_KEY, *FILE_VALIDATION_TYPES)(*validation_result)
            key = file[: len(FILE_KEY)]
            if key in loaded and (loaded[key].records, loaded[key].checksum) == (
                file.records,
                checksum,
            ):
                continue
            if key in loaded and loaded[key].records:
                raise DeliveryChangedError(loaded[key])
            self._due[
                Receipt(*key, file.status, file.records, checksum, found[key].stamp)
            ] = file
        if len(self._due) < len(candidates):
            self._source = read_files(
                spark, feeds, [found[receipt.file] for receipt in self._due]
            )

        present = {(feed, day) for feed, day, _ in (*found, *loaded)}
        missing_batches = [
            (spec, day)
            for spec in feeds
            for day in dates
            if (spec.name, day) not in present
        ]
        self._absent = [
            (spec.name, day, "", ABSENT, None, None, None)
            for spec, day in missing_batches
        ]
        log_file_warnings(
            [
                *(
                    file
                    for file in self._due.values()
                    if file.status in REJECTED_STATUSES
                ),
                *self._absent,
            ]
        )

    @property
    def verdicts(self) -> DataFrame:
        return self._frame(list(self._due.values()))

    def deliveries(self) -> Iterator[Delivery]:
        """Yield one delivery for each feed with pending files."""
        for spec in self._source.feeds:
            if receipts := [
                receipt for receipt in self._due if receipt.feed == spec.name
            ]:
                yield Delivery(
                    spec, receipts, self._source.records(spec), dated_folder(self._root)
                )

    def report(self, store: Store) -> None:
        """Append each pending file's validation result to the delivery log, plus a row for each missing batch."""
        if rows := [*self._due.values(), *self._absent]:
            store.append(
                DELIVERY_LOG,
                self._frame(rows).withColumn("checked_at", localtimestamp()),
            )

    def _frame(self, rows: Sequence[tuple]) -> DataFrame:
        return local_frame(
            self._spark, rows, FILE_TYPES | FILE_VALIDATION_TYPES
        ).coalesce(1)


def get_pending_delivery(
    spec: FeedSpec,
    records: DataFrame,
    origin: str,
    get_receipts: Callable[[set[date]], list[Receipt]],
) -> Delivery | None:
    """Return a delivery of the table's pending records, or None. ``origin`` is logged as their source folder.

    Records in the ID range of a loaded chunk must match that chunk exactly. All other records are pending.
    """
    incoming = _pieces(spec, records)
    loaded = defaultdict(list)
    for receipt in get_receipts({chunk.batch_date for chunk in incoming}):
        loaded[receipt.file].append(receipt)
    unchanged = {chunk for chunk in incoming if chunk in loaded[chunk.file]}
    pending = [chunk for chunk in incoming if chunk not in unchanged]
    dates = {chunk.batch_date for chunk in pending}
    records = records.filter(col("batch_date").isin(dates))

    if known_files := [
        chunk for chunk in incoming if chunk.batch_date in dates and loaded[chunk.file]
    ]:
        marked = _mark_loaded_records(records, known_files, loaded)
        for chunk in _pieces(spec, marked.filter("_is_loaded"), "_lines_before"):
            if chunk not in loaded[chunk.file]:
                raise DeliveryChangedError(chunk)
        records = marked.filter("NOT _is_loaded").drop("_is_loaded")
        pending = _pieces(spec, records, "_lines_before")
    return Delivery(spec, pending, records, lit(origin)) if pending else None


def _pieces(spec: FeedSpec, records: DataFrame, *chunk_cols: str) -> list[Receipt]:
    chunk_stats = records.groupBy("batch_date", "file_name", *chunk_cols).agg(
        count("*"),
        F.sum(F.hash(_record_number_column(records), *spec.columns)),
        F.min(_record_number_column(records)),
        F.max(_record_number_column(records)),
    )
    return [
        Receipt(
            spec.name,
            day,
            name,
            OK,
            record_count,
            checksum,
            first_id=first_id,
            last_id=last_id,
        )
        for day, name, record_count, checksum, first_id, last_id in sorted(
            chunk_stats.drop(*chunk_cols).collect()
        )
    ]


def _record_number_column(records: DataFrame) -> str:
    return "num_ligne" if "num_ligne" in records.columns else "record_id"


def _mark_loaded_records(
    records: DataFrame, files: Sequence[Receipt], loaded: Mapping[tuple, list[Receipt]]
) -> DataFrame:
    """Flag records that fall in a loaded chunk of their file, and add the line count of preceding loaded chunks."""
    rows = []
    for file in files:
        line_offset = sum(
            chunk.records
            for chunk in loaded[file.file]
            if chunk.last_id < file.first_id
        )
        ranges = [
            [chunk.first_id, chunk.last_id, chunk.records]
            for chunk in loaded[file.file]
            if chunk.last_id >= file.first_id
        ]
        rows.append((file.batch_date, file.file_name, line_offset, ranges))
    types = {
        "batch_date": "date",
        "file_name": "string",
        "_below": "bigint",
        "_pieces": "array<array<bigint>>",
    }
    id_col = _record_number_column(records)
    return lookup_join(
        records,
        local_frame(records.sparkSession, rows, types),
        ["batch_date", "file_name"],
    ).selectExpr(
        *records.columns,
        f"exists(_pieces, p -> {id_col} >= p[0] AND {id_col} <= p[1]) IS TRUE AS _is_loaded",
        f"coalesce(aggregate(_pieces, _below, (n, p) -> n + IF(p[1] < {id_col}, p[2], 0)), 0) AS _lines_before",
    )


def dated_folder(root: str) -> Column:
    """Build each record's source folder path from ``root`` and its batch date."""
    return concat(
        lit(f"{root.rstrip('/')}/"), date_format("batch_date", "yyyyMMdd"), lit("/")
    )


def log_file_warnings(files: Iterable[tuple]) -> None:
    for feed, day, name, status, *_ in files:
        log.warning("%s of %s: %s %s", feed, day, status, name)


def warn_of_refused_files(verdicts: DataFrame) -> None:
    """Log a warning for each rejected file."""
    log_file_warnings(verdicts.filter(is_file_rejected()).toLocalIterator())
