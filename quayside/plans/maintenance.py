"""Jobs that initialize, purge or repair a store. Readers see the old tables until the new ones are fully written."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.filesystem import FileSystem
from quayside.frames import local_frame
from quayside.functions.fields import restore_zero_padded_code
from quayside.functions.logic import differs
from quayside.operators.audit import count_rows
from quayside.operators.history import (
    activate_latest_version,
    compact,
    deduplicate_stored_rows,
    roll_back,
)
from quayside.operators.lineage import midnight
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import ledger
from quayside.plans.clean import staging_tables
from quayside.plans.deliveries import RECEIPTS_TABLE
from quayside.plans.fact_keys import keys_table
from quayside.session import map_concurrently
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec

log = logging.getLogger(__name__)


def create_tables(
    store: Store,
    feeds: Sequence[FeedSpec],
    seed_data: Mapping[str, DataFrame] | None = None,
) -> None:
    """Create or replace the feed tables and reject log, then copy in any ``seed_data``, keyed by table name."""
    _reset_loads(store, feeds)
    store.create(ledger.get_table_schemas(feeds))
    if seed_data:
        store.commit(Change(add=store.write_all(seed_data)))


def import_tables(store: Store, feeds: Sequence[FeedSpec], folder: str) -> None:
    """Create or replace the tables from a folder's ``<table>.parquet`` data, which is read in place and never modified.

    Tables missing from the folder start empty.
    """
    schemas = ledger.get_table_schemas(feeds)
    fs = FileSystem(store.spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    _reset_loads(store, feeds)
    paths = {table: f"{folder.rstrip('/')}/{table}.parquet" for table in schemas}
    store.create(
        schemas,
        existing={table: path for table, path in paths.items() if fs.exists(path)},
    )


def purge_tables(
    store: Store, feeds: Sequence[FeedSpec], targets: Collection[str] | None = None
) -> DataFrame:
    """Truncate the ``targets`` (by default, all feed tables and the reject log) and return a per-table report.

    A table's previous snapshots and staging copies are purged too. Files written by this run are deleted
    from storage and reported as ``freed_bytes``. The ``leftover_files`` from other runs must be deleted by
    the store's administrator. Imported data files are never modified.
    """
    tables = ledger.get_table_schemas(feeds)
    targets = tables if targets is None else targets
    if unknown := set(targets) - set(tables):
        raise ValueError(f"there are no tables {sorted(unknown)} to purge")

    def get_row_counts() -> dict[str, int]:
        return dict(
            count_rows({table: store.read(table) for table in tables}).collect()
        )

    counts_before = get_row_counts()
    _reset_loads(
        store,
        [spec for spec in feeds if spec.table in targets],
        with_rejects=REJECT_TABLE in targets,
    )
    related_tables = {spec.table: _related_tables(spec) for spec in feeds}
    freed = {
        table: store.free(*related_tables.get(table, [table])) for table in targets
    }
    report = [
        (
            table,
            counts_before[table] - remaining,
            remaining,
            *freed.get(table, (0, 0))[::-1],
        )
        for table, remaining in get_row_counts().items()
    ]
    metric_columns = ("deleted_rows", "remaining_rows", "leftover_files", "freed_bytes")
    return local_frame(
        store.spark,
        report,
        {"table_name": "string", **dict.fromkeys(metric_columns, "bigint")},
    )


def _related_tables(spec: FeedSpec) -> list[str]:
    """Return the names of the feed's table and the tables holding copies of its rows or keys."""
    return [
        spec.table,
        ledger.auxiliary_table(spec),
        keys_table(spec),
        *staging_tables(spec),
    ]


def _reset_loads(
    store: Store, feeds: Sequence[FeedSpec], with_rejects: bool = True
) -> None:
    """Remove the feeds' rows, receipts and load markers so that they can be reloaded."""
    tables = [table for spec in feeds for table in _related_tables(spec)] + [
        REJECT_TABLE
    ] * with_rejects
    parts_to_remove = store.parts(*tables) + ledger.loaded_parts(
        store, RECEIPTS_TABLE, feeds
    )
    store.commit(
        Change(remove=parts_to_remove),
        *(Change(marks=ledger.build_load_marker(spec, {})) for spec in feeds),
    )


def repair_flags(store: Store, spec: FeedSpec) -> DataFrame:
    """Ensure each dimension key has exactly one active row, and return the rows with their ``previous_flag``."""
    repaired = ledger.rewrite_table(
        store, spec, activate_latest_version(store.read(spec.table), spec)
    )
    change_counts = repaired.selectExpr(
        "count_if(bl_ligne_active > previous_flag) AS activated",
        "count_if(bl_ligne_active < previous_flag) AS expired",
    ).first()
    log.info(
        "%s: %d rows activated, %d expired",
        spec.name,
        change_counts.activated,
        change_counts.expired,
    )
    store.commit(Change(marks={f"repaired/{spec.name}": change_counts.asDict()}))
    return repaired


def compact_table(store: Store, spec: FeedSpec) -> DataFrame:
    """Merge consecutive identical dimension versions, and return the rows with their ``merged_rows`` count."""
    return ledger.rewrite_table(store, spec, compact(store.read(spec.table), spec))


def deduplicate_table(store: Store, spec: FeedSpec) -> DataFrame:
    """Deduplicate a fact table, and return the remaining rows with their ``copies`` count."""
    return ledger.rewrite_table(
        store, spec, deduplicate_stored_rows(store.read(spec.table), spec)
    )


def restore_codes(store: Store, spec: FeedSpec, column: str, width: int) -> DataFrame:
    """Restore ``width``-digit codes that were stored as floats, and return the changed rows with their ``stored_code``.

    Otherwise, each would create a spurious version the next time its key is delivered.
    """
    stored = store.read(spec.table)
    restored = stored.withColumns(
        {
            "stored_code": col(column),
            column: restore_zero_padded_code(col(column), width),
        }
    )
    return ledger.rewrite_table(store, spec, restored).filter(
        differs(col(column), col("stored_code"))
    )


def roll_back_tables(store: Store, feeds: Sequence[FeedSpec], cutoff: datetime) -> None:
    """Roll back the feeds' loads at or after ``cutoff`` in one commit, so that their batches can be reloaded.

    Facts stored in per-batch parts are dropped or retained without being scanned.
    """

    def prepare_rollback(spec: FeedSpec) -> Change:
        load_times = ledger.load_times(store, spec)
        rollback_dates = {day for day, ts in load_times.items() if ts >= cutoff}
        if partial_dates := sorted(
            day for day in rollback_dates if midnight(day) < cutoff
        ):
            raise ValueError(
                f"{spec.name}: some of {partial_dates[0]} came late, after the cutoff; roll that date back too"
            )
        batch_parts = set(ledger.batch_parts(store, spec.table, spec, load_times))
        shared_parts = [
            part for part in store.parts(spec.table) if part not in batch_parts
        ]
        return Change(
            add=store.write(
                spec.table,
                roll_back(store.read(spec.table, shared_parts), spec, cutoff),
            ),
            remove=shared_parts
            + ledger.get_batch_exclusive_parts(store, spec, rollback_dates),
            marks=ledger.build_load_marker(
                spec,
                {
                    day: ts
                    for day, ts in load_times.items()
                    if day not in rollback_dates
                },
            ),
        )

    store.commit(*map_concurrently(store.spark, prepare_rollback, feeds))
