"""Root cause analysis and reprocessing for orphans: records whose parent keys are missing."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from quayside.frames import union_all
from quayside.operators.batches import delivery_order, find_hot_record_keys
from quayside.operators.compare import find_missing_from_snapshot
from quayside.operators.duplicates import deduplicate_records
from quayside.operators.lineage import to_table_rows
from quayside.operators.merge import accepted, get_accepted_keys, check
from quayside.operators.orphans import trace_root_causes, get_root_cause_candidates
from quayside.operators.parents import known_keys, reject_orphans, compute_release_dates
from quayside.operators.quality import valid_records
from quayside.operators.rejects import (
    REJECT_TABLE,
    REJECT_TYPES,
    parse_logged_records,
    with_reason,
)
from quayside.outcomes import ORPHAN
from quayside.plans.load import get_known_parent_keys
from quayside.scratch import materialize, scratch_scope
from quayside.session import ConcurrentActions, map_concurrently
from quayside.sources.lines import LineSource
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec

log = logging.getLogger(__name__)


def unreadable_table(spec: FeedSpec) -> str:
    return f"unreadable_{spec.name.lower()}"


def released_table(spec: FeedSpec) -> str:
    return f"released_{spec.name.lower()}"


def holding_table(spec: FeedSpec) -> str:
    return f"holding_{spec.name.lower()}"


def _read_parent_keys(store: Store, spec: FeedSpec) -> dict[str, DataFrame]:
    return {
        parent.name: known_keys(store.read(parent.table), parent)
        for parent in spec.parents
    }


def find_root_causes(store: Store, spec: FeedSpec, source: LineSource) -> DataFrame:
    """Count the orphans that loading ``source`` would produce in a feed, grouped by root cause record.

    The source must include all ancestors of the feed, ordered parents first. Nothing is loaded.
    """
    record_counts = source.record_counts()
    futures: dict[str, Future[DataFrame]] = {}

    def classify_feed(feed: FeedSpec) -> DataFrame:
        records = source.records(feed)
        parent_keys = get_known_parent_keys(
            store,
            feed,
            {parent.name: futures[parent.name].result() for parent in feed.parents},
        )
        return materialize(
            get_root_cause_candidates(
                records, feed, parent_keys, record_counts[feed.name]
            )
        )

    with ConcurrentActions(store.spark) as actions:
        for feed in source.feeds:
            futures[feed.name] = actions.start(classify_feed, feed)
    return trace_root_causes(
        spec, {feed: futures[feed.name].result() for feed in source.feeds}
    )


def replay_orphans(store: Store, spec: FeedSpec, load_time: datetime) -> DataFrame:
    """Append orphaned facts from the reject log whose parents are now active, and return the appended rows.

    Records are revalidated and existing keys are skipped, so replay is idempotent. Log rows that
    cannot be parsed into a complete record are quarantined in a separate table.
    """
    if spec.is_dimension:
        raise ValueError(
            f"{spec.name}: replaying old records could hide newer versions of a dimension"
        )
    orphans = with_reason(store.read(REJECT_TABLE)).filter(
        f"lb_nom_flux = '{spec.name}' AND reason = '{ORPHAN}'"
    )
    parsed = materialize(parse_logged_records(orphans, spec))
    records = parsed.filter("readable").select(
        lit(load_time.date()).alias("batch_date"),
        col("lb_nom_fichier").alias("file_name"),
        col("num_ligne_rejet").alias("num_ligne"),
        *spec.columns,
    )
    validated = check(
        records,
        spec,
        _read_parent_keys(store, spec),
        find_hot_record_keys(records, spec),
    )
    resolved = deduplicate_records(
        accepted(reject_orphans(validated)).select(*records.columns)
    )
    quarantine_table = unreadable_table(spec)
    load_times = {load_time.date(): load_time}
    new_parts = store.write_all(
        {
            spec.table: to_table_rows(
                find_missing_from_snapshot(resolved, spec, store.read(spec.table)),
                spec,
                load_times,
            ),
            quarantine_table: parsed.filter("NOT readable").select(*REJECT_TYPES),
        }
    )
    store.commit(Change(add=new_parts, remove=store.parts(quarantine_table)))
    if unreadable_count := store.read(quarantine_table).count():
        log.warning(
            "%s: %d logged orphans cannot be read; see the table %s",
            spec.name,
            unreadable_count,
            quarantine_table,
        )
    return store.read(
        spec.table, [part for part in new_parts if part.table == spec.table]
    )


def hold_early_records(
    store: Store, spec: FeedSpec, deliveries: Mapping[FeedSpec, DataFrame]
) -> DataFrame:
    """Hold records that arrive before a parent, and return them with their ``release_date``.

    ``deliveries`` contains the records of the feed and its parents. They are evaluated together with records
    pending from previous runs. Records whose parents have arrived are appended to the released table, partitioned
    by release date; the rest stay in the holding table. Resubmitted records are counted once.
    """

    def get_dated_parent_keys(parent: FeedSpec) -> tuple[str, DataFrame]:
        incoming_keys = get_accepted_keys(
            deliveries[parent], parent, _read_parent_keys(store, parent)
        )
        return parent.name, materialize(
            known_keys(store.read(parent.table), parent, incoming_keys)
        )

    released = released_table(spec)
    holding = holding_table(spec)
    watermark_key = f"held/{spec.name}"
    incoming = valid_records(deliveries[spec], spec)
    for table in (released, holding):
        store.declare(
            table, {**dict(incoming.dtypes), "release_date": "date", "wait_days": "int"}
        )
    join_keys = ["batch_date", *delivery_order(incoming)]
    new_records = incoming.join(
        store.read(released).union(store.read(holding)), join_keys, "left_anti"
    )
    # A pending record's parent was still missing as of the latest date processed by a previous run.
    watermark = lit(store.marks.get(watermark_key)).cast("date")
    pending = store.read(holding).select(
        *incoming.columns, date_add(watermark, 1).alias("not_before")
    )
    records = pending.unionByName(new_records, allowMissingColumns=True)

    with scratch_scope(store.spark):
        parent_keys = dict(
            map_concurrently(store.spark, get_dated_parent_keys, spec.parents)
        )
        held = deduplicate_records(
            compute_release_dates(
                records, spec, parent_keys, find_hot_record_keys(records, spec)
            )
        )
        release_date = col("release_date")
        parts = store.route(
            held,
            {released: release_date.isNotNull(), holding: release_date.isNull()},
            by=release_date,
        )
    batch_dates = union_all(df.select("batch_date") for df in deliveries.values())
    new_watermark = batch_dates.select(
        greatest(F.max("batch_date"), watermark).cast("string")
    ).first()[0]
    store.commit(
        Change(
            add=parts, remove=store.parts(holding), marks={watermark_key: new_watermark}
        )
    )
    return store.read_parts(parts, dict(held.dtypes))
