"""Compare incoming records with a stored table without loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, min_by, struct, when

from quayside.functions.logic import all_labels, differs
from quayside.operators.batches import find_hot_record_keys
from quayside.operators.duplicates import deduplicate_records
from quayside.operators.history import scan
from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import lookup_join, salted_lookup
from quayside.operators.key_filter import build_shared_key_filter
from quayside.operators.ordering import last_per_group
from quayside.operators.parents import key_text
from quayside.operators.quality import valid_records, validate, cast_to_schema
from quayside.outcomes import CHANGED, NEW, UNCHANGED
from quayside.scratch import materialize
from quayside.spec import FeedSpec

# Suffixes that distinguish a column's incoming value from its stored value.
DELIVERED_SUFFIX = "_fichier"
STORED_SUFFIX = "_table"


def _add_column_suffix(
    rows: DataFrame, columns: Sequence[str], suffix: str
) -> DataFrame:
    return rows.withColumnsRenamed({column: column + suffix for column in columns})


def find_missing_from_snapshot(
    records: DataFrame, spec: FeedSpec, snapshot: DataFrame
) -> DataFrame:
    """Return the records whose key is not in the snapshot."""
    return lookup_join(
        records, snapshot.select(*spec.key).distinct(), spec.key, "left_anti"
    )


def join_active_rows(records: DataFrame, spec: FeedSpec, table: DataFrame) -> DataFrame:
    """Join each record to every active row with the same key, whether or not their values differ."""
    active = _add_column_suffix(
        scan(table, spec.columns, active_only=True), spec.attributes, STORED_SUFFIX
    )
    return lookup_join(
        _add_column_suffix(records, spec.attributes, DELIVERED_SUFFIX),
        active,
        spec.key,
        "inner",
    )


def select_changed(
    records: DataFrame,
    spec: FeedSpec,
    table: DataFrame,
    condition: Column,
    reads: Sequence[str] | None = None,
) -> DataFrame:
    """Return all records of each key and batch where any pair of record and active row satisfies ``condition``.

    The condition uses the column names of ``join_active_rows``. Listing the attributes it references in
    ``reads`` reduces both sides to their distinct values first. A semi join tests pairs without emitting them.
    """
    reads = list(spec.attributes if reads is None else reads)
    batch_key = [*spec.key, "batch_date"]
    incoming = _add_column_suffix(
        records.select(*batch_key, *reads).distinct(), reads, DELIVERED_SUFFIX
    )
    stored = _add_column_suffix(
        scan(table, [*spec.key, *reads], active_only=True).distinct(),
        reads,
        STORED_SUFFIX,
    )
    changed_keys = (
        lookup_join(incoming, stored, spec.key, "left_semi", where=condition)
        .select(*batch_key)
        .distinct()
    )
    return lookup_join(records, changed_keys, batch_key, "left_semi")


def plan_merge(incoming: DataFrame, spec: FeedSpec, table: DataFrame) -> DataFrame:
    """Add the merge ``action``, ``changed_columns`` and ``rows_to_expire``, evaluating each record independently."""
    # A value equals all active values if it equals their min and max. The struct stops nulls from being ignored.
    values = {column: struct(column) for column in spec.tracked_columns}
    ranges = (
        array(F.min(value), F.max(value)).alias(f"_range_{column}")
        for column, value in values.items()
    )
    active = (
        table.filter("bl_ligne_active = 1")
        .groupBy(*spec.key)
        .agg(count("*").alias("_active_rows"), *ranges)
    )
    is_matched = col("_active_rows").isNotNull()
    change_flags = {
        c: is_matched & differs(col(f"_range_{c}"), array(value, value))
        for c, value in values.items()
    }
    any_changed = col("changed_columns") != ""
    return (
        incoming.join(active, list(spec.key), "left")
        .withColumn("changed_columns", all_labels(change_flags))
        .select(
            *incoming.columns,
            when(~is_matched, NEW)
            .when(any_changed, CHANGED)
            .otherwise(UNCHANGED)
            .alias("action"),
            "changed_columns",
            when(any_changed, col("_active_rows")).otherwise(0).alias("rows_to_expire"),
        )
    )


def find_ignored_corrections(
    records: DataFrame, spec: FeedSpec, table: DataFrame
) -> DataFrame:
    """Return the clean records whose key exists in the table but whose values match none of its rows.

    An insert-only load drops these silently. Each record gets its key's latest row as the struct
    ``stored``, and the ``changed_columns`` that differ from that row.
    """
    # Few keys are ever resent, so filter both sides to those keys before shuffling full rows.
    typed = cast_to_schema(records.withColumn("_sent", struct("*")), spec)
    key_filter = build_shared_key_filter(
        typed,
        table,
        [col(column).try_cast(spec.table_types[column]) for column in spec.key],
    )
    candidates = materialize(key_filter(typed).select("_sent.*"))
    # Force a sort-merge join: estimated from compressed file sizes, millions of keys would look small enough to broadcast.
    incoming_keys = (
        cast_to_schema(candidates, spec).select(*spec.key).distinct().hint("merge")
    )
    matched = materialize(
        salted_lookup(
            key_filter(table),
            incoming_keys,
            spec.key,
            find_hot_keys(table, spec.key)[0],
            "left_semi",
        )
    )
    latest = last_per_group(matched, spec.key, spec.version_order)
    stored = latest.select(*spec.key, struct(*spec.attributes).alias("stored"))
    hot_keys = find_hot_record_keys(candidates, spec)[spec.name]
    resent = deduplicate_records(
        salted_lookup(
            valid_records(candidates, spec), stored, spec.key, hot_keys, "inner"
        )
    )
    corrections = lookup_join(
        resent, matched.select(*spec.columns).distinct(), spec.columns, "left_anti"
    )
    changed_columns = all_labels(
        {
            column: differs(col(column), col("stored")[column])
            for column in spec.attributes
        }
    )
    return corrections.withColumn("changed_columns", changed_columns)


def find_versions_to_expire(
    classified: DataFrame, spec: FeedSpec, table: DataFrame
) -> DataFrame:
    """Return the active rows that changed records expire, with the date ``expired_on`` and file ``expired_by``."""
    first_changes = (
        classified.filter(col("outcome") == CHANGED)
        .groupBy(*spec.key)
        .agg(
            F.min("batch_date").alias("expired_on"),
            min_by("file_name", "batch_date").alias("expired_by"),
        )
    )
    return lookup_join(
        table.filter("bl_ligne_active = 1"), first_changes, spec.key, "inner"
    )


def find_undelivered_keys(
    records: DataFrame, spec: FeedSpec, table: DataFrame
) -> DataFrame:
    """Return the active keys with no valid record, and the count of invalid records whose raw key matches each."""
    string_key = struct(
        *(col(column).cast("string").alias(column) for column in spec.key)
    )
    validated = validate(records.withColumn("_spelled", string_key), spec)
    record_key = when(col("defect").isNull(), string_key).otherwise(col("_spelled"))
    incoming_keys = validated.select(record_key.alias("_key"), "defect")
    active_keys = table.filter("bl_ligne_active = 1").select(
        string_key.alias("_key"), "dt_insertion"
    )
    return (
        active_keys.unionByName(incoming_keys, allowMissingColumns=True)
        .groupBy("_key")
        .agg(
            count("defect").alias("invalid_records"),
            F.max("dt_insertion").alias("last_loaded"),
            expr("bool_or(dt_insertion IS NULL AND defect IS NULL) AS delivered"),
        )
        .filter("last_loaded IS NOT NULL AND NOT delivered")
        .select("_key.*", "invalid_records", "last_loaded")
        .select(key_text(spec).alias("business_key"), "invalid_records", "last_loaded")
    )
