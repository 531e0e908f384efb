"""Diagnose orphan records: rank missing parents, suggest corrections and trace root causes."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from quayside.frames import union_all
from quayside.operators.batches import delivery_order, find_hot_record_keys
from quayside.operators.duplicates import deduplicate_records
from quayside.operators.joins import lookup_join
from quayside.operators.merge import check, find_defects
from quayside.operators.parents import (
    KnownKeys,
    failed_value,
    key_text,
    has_parent_reference,
    reject_orphans,
)
from quayside.outcomes import DUPLICATE, MALFORMED, ORPHAN
from quayside.scratch import materialize
from quayside.spec import FeedSpec

NOT_DELIVERED = "NOT_DELIVERED"

_PARENT_REF_COLUMNS = ["parent", "code"]


def _explode_parent_refs(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Explode each record into one row per referenced ``parent``, with the foreign key value as ``code``."""
    parent_refs = (
        struct(
            lit(parent.name).alias("parent"),
            when(has_parent_reference(parent), key_text(parent)).alias("code"),
        )
        for parent in spec.parents
    )
    return records.select("*", inline(array(*parent_refs))).filter("code IS NOT NULL")


def _union_parent_codes(spec: FeedSpec, parent_keys: KnownKeys) -> DataFrame:
    return union_all(
        parent_keys[parent.name].select(
            lit(parent.name).alias("parent"), key_text(parent).alias("code")
        )
        for parent in spec.parents
    )


def rank_missing_parents(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    amount: Column,
    top_n: int,
) -> DataFrame:
    """Return each parent's ``top_n`` missing codes by blocked record count, with the sum of ``amount``."""
    ref_stats_df = (
        _explode_parent_refs(records, spec)
        .groupBy(*_PARENT_REF_COLUMNS)
        .agg(
            count("*").alias("blocked_records"),
            F.sum(amount).alias("blocked_amount"),
            F.min("batch_date").alias("first_batch"),
        )
    )
    rank_window = Window.partitionBy("parent").orderBy(desc("blocked_records"), "code")
    missing_df = ref_stats_df.join(
        _union_parent_codes(spec, parent_keys), _PARENT_REF_COLUMNS, "left_anti"
    )
    return missing_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def suggest_codes(
    records: DataFrame, spec: FeedSpec, parent_keys: KnownKeys
) -> DataFrame:
    """Match each record's unknown codes to parent keys that differ only in padding or case.

    ``candidates`` is the number of matches, and ``suggested_code`` is the matching key if there is exactly one.
    """
    normalized = translate(trim("code"), string.ascii_lowercase, string.ascii_uppercase)
    codes_df = _union_parent_codes(spec, parent_keys)
    candidates_df = codes_df.groupBy("parent", normalized.alias("_folded")).agg(
        count("*").alias("_n"), F.min("code").alias("_key")
    )
    unmatched_df = lookup_join(
        _explode_parent_refs(records, spec), codes_df, _PARENT_REF_COLUMNS, "left_anti"
    )
    return lookup_join(
        unmatched_df.withColumn("_folded", normalized),
        candidates_df,
        ["parent", "_folded"],
    ).select(
        *unmatched_df.columns,
        coalesce("_n", lit(0)).alias("candidates"),
        when(col("_n") == 1, col("_key")).alias("suggested_code"),
    )


def get_root_cause_candidates(
    records: DataFrame, spec: FeedSpec, parent_keys: KnownKeys, record_count: int
) -> DataFrame:
    """Return the records that a root cause trace can start from or reach, with ``defect`` and ``failed_parent``."""
    if spec.is_dimension:
        is_excluded = col("defect").isin(MALFORMED, DUPLICATE)
        candidates_df = find_defects(records, spec, parent_keys, record_count).filter(
            col("defect").isNull() | ~is_excluded
        )
    else:
        checked_df = check(
            records,
            spec,
            parent_keys,
            find_hot_record_keys(records, spec, record_count),
        )
        orphans_df = checked_df.filter("defect IS NULL AND failed_parent IS NOT NULL")
        value_columns = ["batch_date", *spec.columns, "defect", "failed_parent"]
        candidates_df = reject_orphans(
            deduplicate_records(
                orphans_df.select(*delivery_order(records), *value_columns)
            )
        )
    key_columns = dict.fromkeys(
        [*spec.key, *(column for parent in spec.parents for column in parent.key)]
    )
    return candidates_df.select(
        "batch_date", *delivery_order(records), *key_columns, "defect", "failed_parent"
    )


def trace_root_causes(
    spec: FeedSpec, candidates: Mapping[FeedSpec, DataFrame]
) -> DataFrame:
    """Count the feed's ``orphans`` by root cause: ``root_feed``, ``root_key`` and ``cause``.

    ``candidates`` maps the feed and all its ancestors to their ``get_root_cause_candidates`` output. Each
    orphan is traced to its failed parent's latest record as of the batch date. If that record is also an
    orphan, the trace continues from it. Orphans are pre-aggregated into counts per code and date.
    """
    latest_df = materialize(
        union_all(
            _collect_latest_records(candidates[feed], feed)
            for feed in candidates
            if feed != spec
        )
    )
    traces_df = (
        candidates[spec]
        .filter(col("defect") == ORPHAN)
        .groupBy(
            col("failed_parent").alias("root_feed"),
            failed_value(spec).alias("root_key"),
            "batch_date",
        )
        .agg(count("*").alias("orphans"), lit(ORPHAN).alias("cause"))
    )
    for _ in range(max(_ancestor_depths(spec))):
        traces_df = _trace_to_parent(traces_df, latest_df)
    return traces_df.groupBy("root_feed", "root_key", "cause").agg(
        F.sum("orphans").alias("orphans")
    )


def _ancestor_depths(spec: FeedSpec) -> Iterator[int]:
    yield 0
    for parent in spec.parents:
        yield 1 + max(_ancestor_depths(parent))


def _collect_latest_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Collect each key's latest record per batch date into the array ``last``, sorted by date descending."""
    record = struct(
        "batch_date",
        *delivery_order(records),
        "defect",
        "failed_parent",
        failed_value(spec).alias("failed_value"),
    )
    return (
        records.filter(has_parent_reference(spec))
        .groupBy(key_text(spec).alias("root_key"), "batch_date")
        .agg(F.max(record).alias("record"))
        .groupBy(lit(spec.name).alias("root_feed"), "root_key")
        .agg(sort_array(collect_list("record"), asc=False).alias("last"))
    )


def _trace_to_parent(traces_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Advance each unresolved trace (cause is still ORPHAN) one level up the feed hierarchy."""
    parent_record = f"IF(cause = '{ORPHAN}', get(filter(last, record -> record.batch_date <= batch_date), 0), NULL)"
    parent_is_orphan = f"found.defect = '{ORPHAN}'"
    return (
        lookup_join(traces_df, latest_df, ["root_feed", "root_key"])
        .withColumn("found", expr(parent_record))
        .selectExpr(
            f"IF({parent_is_orphan}, found.failed_parent, root_feed) AS root_feed",
            f"IF({parent_is_orphan}, found.failed_value, root_key) AS root_key",
            "found.batch_date",
            "orphans",
            f"IF(cause = '{ORPHAN}', coalesce(found.defect, '{NOT_DELIVERED}'), cause) AS cause",
        )
    )
