"""Classify incoming records and merge them into the target table.

Multiple batches are classified in one pass, with the same result as loading them sequentially. A
dimension record is compared only with its key's accepted record from the previous batch, or with the
target rows if there is none. A fact is new on its key's first date, unless the key is already in the target.

Duplicates, conflicts and earlier versions all share a key, so one shuffle covers every comparison.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from quayside.frames import conform_to_schema, estimated_rows
from quayside.operators.batches import delivery_order, find_hot_record_keys
from quayside.operators.duplicates import reject_conflicts, reject_duplicates
from quayside.operators.grouping import KeyGroups, by_key
from quayside.operators.hot_keys import HotKeys
from quayside.operators.joins import lookup_join
from quayside.operators.lineage import stamp
from quayside.operators.parents import KnownKeys, mark_orphans, reject_orphans
from quayside.operators.quality import clear_valid_raw_text, validate, cast_to_schema
from quayside.outcomes import CHANGED, NEW, SUPERSEDED, UNCHANGED
from quayside.spec import REJECT_ALL, FeedSpec

# Maximum number of incoming records whose key hashes (8 bytes each) may be broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def check(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    """Run the row-level checks: cast the values and add ``defect`` and ``failed_parent``."""
    return mark_orphans(validate(records, spec), spec, parent_keys, hot_keys)


def find_defects(
    records: DataFrame, spec: FeedSpec, parent_keys: KnownKeys, size: int | None = None
) -> DataFrame:
    """Cast the records and set ``defect`` and ``failed_parent`` using the same rules as a load.

    Pass the record count as ``size`` if it is already known.
    """
    hot_keys = find_hot_record_keys(records, spec, size)
    return by_key(
        check(records, spec, parent_keys, hot_keys),
        hot_keys[spec.name],
        partial(_apply_reject_rules, spec),
    )


def classify_records(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    target_df: DataFrame,
    size: int | None = None,
    latest_only: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Apply the ``find_defects`` checks and add ``outcome``: the record's defect, or else its effect on ``target_df``.

    With ``latest_only``, a dimension key's earlier batches are marked as superseded. For a fact table,
    ``target_df`` may contain just its ``hashed_keys``, with ``buckets`` giving that table's bucket count.
    """
    candidates_df = _prefilter_stored_rows(target_df, records, spec, size)

    def classify(checked: DataFrame, groups: KeyGroups) -> DataFrame:
        flagged_df = _apply_reject_rules(spec, checked, groups)
        if spec.is_dimension:
            return _classify_versions(
                flagged_df, spec, candidates_df, groups, latest_only
            )
        return _classify_facts(flagged_df, candidates_df, groups)

    hot_keys = find_hot_record_keys(records, spec, size)
    return by_key(
        check(records, spec, parent_keys, hot_keys),
        hot_keys[spec.name],
        classify,
        buckets,
    )


def can_prefilter(size: int | None) -> bool:
    """Return whether a delivery of ``size`` records is small enough to prefilter the target by its keys."""
    return size is not None and size <= MAX_BROADCAST_KEYS


def _prefilter_stored_rows(
    target_df: DataFrame, records: DataFrame, spec: FeedSpec, size: int | None
) -> DataFrame:
    """Filter the target by the incoming key hashes if it is much larger than the delivery.

    This is typical of nightly loads, and means the full table is only scanned, not shuffled.
    """
    if not can_prefilter(size) or estimated_rows(target_df) <= 10 * size:
        return target_df
    key_hash = xxhash64(*spec.key)
    incoming_hashes_df = cast_to_schema(records, spec).select(
        key_hash.alias("_delivered")
    )
    return target_df.join(
        broadcast(incoming_hashes_df), key_hash == col("_delivered"), "left_semi"
    )


def _apply_reject_rules(
    spec: FeedSpec, checked: DataFrame, groups: KeyGroups
) -> DataFrame:
    flagged_df = reject_orphans(reject_duplicates(checked, spec, groups))
    return clear_valid_raw_text(reject_conflicts(flagged_df, spec, groups), spec)


def _classify_versions(
    records: DataFrame,
    spec: FeedSpec,
    target_df: DataFrame,
    groups: KeyGroups,
    latest_only: bool,
) -> DataFrame:
    values = f"struct({', '.join(f'`{column}`' for column in spec.tracked_columns or spec.key)})"
    # A record matches every active row for its key if it equals both their minimum and maximum.
    bounds = {"_least": expr(f"min({values})"), "_greatest": expr(f"max({values})")}
    target_outcome = f"""CASE WHEN _least IS NULL THEN '{NEW}'
                              WHEN {values} <=> _least AND {values} <=> _greatest THEN '{UNCHANGED}'
                              ELSE '{CHANGED}' END"""
    compared_df = groups.beside(
        records, target_df.filter("bl_ligne_active = 1"), **bounds
    ).selectExpr(
        "* EXCEPT (_least, _greatest)",
        f"{target_outcome} AS outcome",
        f"IF(defect IS NULL, NULL, xxhash64({', '.join(delivery_order(records))})) AS _aside",
    )

    # Rejected records get their own window partitions, so even a hot key has at most one record per batch here.
    date_window = Window.partitionBy(*groups.columns, "_aside").orderBy("batch_date")
    if latest_only:
        adjacent = lead(lit(True))
        adjacent_outcome = f"'{SUPERSEDED}'"
    else:
        adjacent = lag(expr(values))
        adjacent_outcome = f"IF({values} <=> _other, '{UNCHANGED}', '{CHANGED}')"
    outcome = expr(f"coalesce(defect, IF(_other IS NULL, outcome, {adjacent_outcome}))")
    windowed_df = compared_df.withColumn("_other", adjacent.over(date_window))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_change = F.max(when(is_appended(), col("batch_date"))).over(unbounded_window)
    return (
        windowed_df.withColumn("outcome", outcome)
        .withColumn("_last_change", last_change)
        .drop("_aside", "_other")
    )


def _classify_facts(
    records: DataFrame, target_df: DataFrame, groups: KeyGroups
) -> DataFrame:
    first_seen_df = groups.within(
        records, _first_seen=expr("min(IF(defect IS NULL, batch_date, NULL))")
    )
    return groups.beside(first_seen_df, target_df, _is_stored=lit(True)).selectExpr(
        "* EXCEPT (_first_seen, _is_stored)",
        f"coalesce(defect, IF(_is_stored OR _first_seen < batch_date, '{UNCHANGED}', '{NEW}')) AS outcome",
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that have no defect."""
    return records.filter("defect IS NULL")


def get_accepted_keys(
    records: DataFrame, spec: FeedSpec, parent_keys: KnownKeys
) -> DataFrame:
    """Return the keys and batch dates of the records a load would accept. The result may contain duplicates.

    Most conflict policies keep one record per valid key, so conflict resolution can be skipped for them.
    """
    if spec.conflict_policy == REJECT_ALL:
        flagged_df = find_defects(records, spec, parent_keys)
    else:
        flagged_df = reject_orphans(
            check(records, spec, parent_keys, find_hot_record_keys(records, spec))
        )
    return accepted(flagged_df).select(*spec.key, "batch_date")


def rows_to_append(
    classified_df: DataFrame, spec: FeedSpec, load_times: Mapping[date, datetime]
) -> DataFrame:
    """Return the new and changed records in the table schema, plus ``batch_date``."""
    with_lineage_df = stamp(classified_df.filter(is_appended()), spec, load_times)
    return conform_to_schema(with_lineage_df, spec.table_types, keep=["batch_date"])


def is_appended() -> Column:
    return col("outcome").isin(NEW, CHANGED)


def expire_versions(
    target_df: DataFrame, spec: FeedSpec, keys_df: DataFrame
) -> DataFrame:
    """Mark all rows for the given keys as inactive, leaving the rest unchanged. The keys must be distinct."""
    flags_df = keys_df.select(*spec.key, lit(0).alias("_flag"))
    updated_df = lookup_join(target_df, flags_df, spec.key).withColumn(
        "bl_ligne_active", coalesce("_flag", "bl_ligne_active")
    )
    return updated_df.drop("_flag")


def append_versions(
    target_df: DataFrame,
    spec: FeedSpec,
    classified_df: DataFrame,
    load_times: Mapping[date, datetime],
) -> DataFrame:
    """Append new and changed records to the dimension (SCD Type 2). Only a key's latest version stays active."""
    active_flag = expr("int(batch_date = _last_change)")
    versions_df = stamp(
        classified_df.filter(is_appended()), spec, load_times
    ).withColumn("bl_ligne_active", active_flag)
    updated_df = expire_versions(
        target_df, spec, versions_df.filter("bl_ligne_active = 1")
    )
    return updated_df.unionByName(conform_to_schema(versions_df, spec.table_types))
