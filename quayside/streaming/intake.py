"""Streaming ingestion and validation of feed files."""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.filesystem import glob_escape
from quayside.frames import local_frame
from quayside.operators.quality import clear_valid_raw_text, validate
from quayside.operators.rejects import REJECT_TYPES, with_log_columns
from quayside.outcomes import RECORD_DEFECTS
from quayside.plans.deliveries import dated_folder
from quayside.session import ConcurrentActions
from quayside.sources.files import (
    FILE_PATH_PATTERN,
    DeliveredFile,
    FileSource,
    list_delivery_dates,
    find_files,
    format_file_pattern,
    read_files,
)
from quayside.sources.lines import (
    FILE_KEY,
    FILE_TYPES,
    FILE_VALIDATION_TYPES,
    is_file_rejected,
)
from quayside.sources.store import Change, Part, Store
from quayside.spec import FeedSpec
from quayside.streaming.runtime import MAX_FILE_AGE, start

READ_FILES = "intake_files"
QUARANTINED_RECORDS = "intake_quarantine"
QUARANTINED_FILES = "intake_refused_files"

# Limits the number of file names held per micro-batch. Remaining files go to later micro-batches.
FILES_PER_BATCH = 10_000

# The fixed schema of Spark's binary file source. Files are only opened if the content column is selected.
_LISTING = "path string, modificationTime timestamp, length long, content binary"


def valid_table_name(spec: FeedSpec) -> str:
    return f"intake_{spec.name.lower()}"


def start_intake(
    store: Store, feeds: Sequence[FeedSpec], root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Validate each new file in the date directories under ``root`` once, regardless of arrival order.

    Valid records go to a typed table per feed. Invalid records and rejected files are quarantined. Only
    the paths of new files are streamed. The batch reader then reads their contents in parallel splits.
    """
    for table in (READ_FILES, QUARANTINED_FILES):
        store.declare(
            table, {**FILE_TYPES, **FILE_VALIDATION_TYPES, "folder": "string"}
        )
    store.declare(QUARANTINED_RECORDS, REJECT_TYPES)
    lineage_types = {"batch_date": "date", "file_name": "string", "num_ligne": "bigint"}
    for spec in feeds:
        store.declare(valid_table_name(spec), lineage_types | spec.types)

    def ingest_files(paths: DataFrame) -> Change:
        new_files = _find_new_files(store, paths, root, feeds)
        source = read_files(store.spark, feeds, new_files)
        feeds_with_files = [
            spec for spec in feeds if any(file.feed == spec.name for file in new_files)
        ]
        with ConcurrentActions(store.spark) as actions:
            futures = [
                actions.start(_route_records, store, source, spec, root)
                for spec in feeds_with_files
            ]
            file_results = source.files.withColumn("folder", dated_folder(root))
            parts = store.route(
                file_results,
                {
                    QUARANTINED_FILES: is_file_rejected(),
                    READ_FILES: ~is_file_rejected(),
                },
            )
        return Change(
            add=parts + [part for future in futures for part in future.result()]
        )

    reader = store.spark.readStream.format("binaryFile").schema(_LISTING)
    reader = reader.options(maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=FILES_PER_BATCH)
    paths = reader.load(f"{glob_escape(root)}/{'[0-9]' * 8}/[!._]*").select("path")
    return [start(paths, store, "intake", ingest_files, interval)]


def _read_processed_files(store: Store) -> DataFrame:
    return store.read(READ_FILES).unionByName(store.read(QUARANTINED_FILES))


def _find_new_files(
    store: Store, paths: DataFrame, root: str, feeds: Sequence[FeedSpec]
) -> list[DeliveredFile]:
    """Return the unprocessed feed files in ``paths``.

    A multipart file is read in full when its first part is seen, and skipped for later parts.
    Zero-byte files trigger a micro-batch but are missing from its paths, so they are listed separately.
    """
    dates = list_delivery_dates(store.spark, root)
    listed_files = (
        file for spec in feeds for file in find_files(store.spark, root, spec, dates)
    )
    empty_files = {
        (file.batch_date, file.name): file.entry
        for file in listed_files
        if file.has_no_bytes
    }
    file_keys = paths.select(
        to_date(
            nullif(regexp_extract("path", FILE_PATH_PATTERN, 1), lit("")), "yyyyMMdd"
        ).alias("batch_date"),
        regexp_extract("path", FILE_PATH_PATTERN, 2).alias("file_name"),
    )
    candidate_files = file_keys.dropna().union(
        local_frame(store.spark, list(empty_files), dict(file_keys.dtypes))
    )
    new_files = candidate_files.join(
        _read_processed_files(store), file_keys.columns, "left_anti"
    )
    return [
        DeliveredFile(
            spec.name,
            day,
            f"{root.rstrip('/')}/{day:%Y%m%d}",
            name,
            empty_files.get((day, name)),
        )
        for day, name in sorted(set(new_files.collect()))
        for spec in feeds
        if fnmatchcase(name, format_file_pattern(spec, day))
    ]


def _route_records(
    store: Store, source: FileSource, spec: FeedSpec, root: str
) -> list[Part]:
    records = with_log_columns(
        clear_valid_raw_text(validate(source.records(spec), spec), spec),
        spec,
        dated_folder(root),
    )
    is_valid = col("defect").isNull()
    return store.route(
        records, {valid_table_name(spec): is_valid, QUARANTINED_RECORDS: ~is_valid}
    )


def build_intake_report(store: Store) -> DataFrame:
    """Return one row per processed file, with its rejection status and record counts by defect."""
    defect_counts = (
        store.read(QUARANTINED_RECORDS)
        .selectExpr(
            "lb_nom_flux AS feed",
            "date(dt_rejet) AS batch_date",
            "lb_nom_fichier AS file_name",
            "cd_motif",
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("bad"),
            *(count_if(col("cd_motif") == d).alias(d.lower()) for d in RECORD_DEFECTS),
        )
    )
    files = _read_processed_files(store).join(defect_counts, FILE_KEY, "left").fillna(0)
    valid_count = (col("records") - col("bad")).alias("valid_records")
    return files.select(
        *FILE_KEY,
        is_file_rejected().alias("refused"),
        *map(str.lower, RECORD_DEFECTS),
        valid_count,
    )
