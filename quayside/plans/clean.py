"""Extract and transform a feed's files into staging, without merging into the target table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quayside.operators.duplicates import screen
from quayside.operators.lineage import stamp
from quayside.operators.quality import clear_valid_raw_text
from quayside.operators.rejects import REJECT_TYPES, with_log_columns
from quayside.plans.deliveries import dated_folder, warn_of_refused_files
from quayside.scratch import scratch_scope
from quayside.session import ConcurrentActions
from quayside.sources.files import read_folder
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec


def staging_table(spec: FeedSpec) -> str:
    return f"staging_{spec.name.lower()}"


def staging_tables(spec: FeedSpec) -> list[str]:
    """Return the staging table names for clean rows, rejects and file validation results."""
    return [staging_table(spec) + suffix for suffix in ("", "_rejects", "_files")]


def clean_files(
    staging: Store,
    root: str,
    spec: FeedSpec,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Overwrite the feed's staging table with its clean rows, and return all records with their ``defect``.

    The staging table has the target table's schema. Rejects and file validation results go to
    two separate tables. Referential integrity and key conflict checks are deferred to the load.
    """
    clean_table, rejects_table, files_table = tables = staging_tables(spec)
    staging.declare(clean_table, spec.table_types)
    staging.declare(rejects_table, REJECT_TYPES)
    with scratch_scope(staging.spark), ConcurrentActions(staging.spark) as actions:
        source = read_folder(staging.spark, root, [spec], start_date, end_date)
        files_future = actions.start(staging.write, files_table, source.files)
        warnings_future = actions.start(warn_of_refused_files, source.files)
        records = clear_valid_raw_text(
            screen(source.records(spec), spec, source.record_counts()[spec.name]), spec
        )
        rows = stamp(with_log_columns(records, spec, dated_folder(root)), spec)
        parts = staging.route(
            rows, {clean_table: col("defect").isNull(), rejects_table: lit(True)}
        )
        warnings_future.result()
    staging.commit(
        Change(add=parts + files_future.result(), remove=staging.parts(*tables))
    )
    return staging.read_parts(parts, dict(records.dtypes))
