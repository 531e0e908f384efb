"""Deduplicate records and resolve key conflicts within a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from quayside.operators.batches import delivery_order, find_hot_record_keys
from quayside.operators.grouping import KeyGroups, by_key
from quayside.operators.ordering import earliest, with_running_columns, position
from quayside.operators.quality import valid_records, validate, cast_to_schema
from quayside.outcomes import DUPLICATE, KEY_CONFLICT
from quayside.spec import KEEP_ALL, KEEP_FIRST, KEEP_LAST, REJECT_ALL, FeedSpec


def _place(records: DataFrame) -> str:
    return f"struct({', '.join(delivery_order(records))})"


def _aggregate_valid(agg_function: str, value_expr: str) -> Column:
    return expr(f"{agg_function}(IF(defect IS NULL, {value_expr}, NULL))")


def _mark_rejected(
    records: DataFrame, condition: str, reason: str, temp_columns: Sequence[str]
) -> DataFrame:
    return records.withColumn(
        "defect", expr(f"coalesce(defect, IF({condition}, '{reason}', NULL))")
    ).drop(*temp_columns)


def reject_duplicates(
    validated: DataFrame, spec: FeedSpec, groups: KeyGroups
) -> DataFrame:
    """Set ``defect`` on every valid record that duplicates an earlier record in its batch."""
    marked = groups.mark_first(
        validated, ["batch_date", *spec.attributes, "defect"], delivery_order(validated)
    )
    return _mark_rejected(marked, "NOT _is_first", DUPLICATE, ["_is_first"])


def _with_conflict_columns(
    records: DataFrame, groups: KeyGroups
) -> tuple[DataFrame, dict[str, str]]:
    """Return the records with aggregates per key and batch, and each conflict policy's SQL keep condition."""
    sort_key = _place(records)
    annotated = groups.within(
        records,
        ["batch_date"],
        _first=_aggregate_valid("min", sort_key),
        _last=_aggregate_valid("max", sort_key),
        variants=_aggregate_valid("count", "1"),
    )
    return annotated, {
        KEEP_FIRST: f"{sort_key} = _first",
        KEEP_LAST: f"{sort_key} = _last",
        REJECT_ALL: "variants = 1",
    }


def reject_conflicts(
    records: DataFrame, spec: FeedSpec, groups: KeyGroups
) -> DataFrame:
    """Set ``defect`` on the otherwise valid records that the feed's conflict policy rejects, per key and batch."""
    if spec.conflict_policy == KEEP_ALL:
        return records
    annotated, keep_conditions = _with_conflict_columns(records, groups)
    return _mark_rejected(
        annotated,
        f"NOT ({keep_conditions[spec.conflict_policy]})",
        KEY_CONFLICT,
        ["_first", "_last", "variants"],
    )


def compare_policies(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the clean records with the ``variants`` count per key and batch, and whether each policy keeps them."""

    def add_policy_flags(validated: DataFrame, groups: KeyGroups) -> DataFrame:
        annotated, keep_conditions = _with_conflict_columns(
            reject_duplicates(validated, spec, groups).filter("defect IS NULL"), groups
        )
        return annotated.selectExpr(
            "*",
            *(
                f"{condition} AS kept_by_{policy}"
                for policy, condition in keep_conditions.items()
            ),
        )

    valid = (
        validate(records, spec)
        .filter("defect IS NULL")
        .select(*records.columns, "defect")
    )
    return by_key(
        valid, find_hot_record_keys(records, spec)[spec.name], add_policy_flags
    ).drop("defect", "_first", "_last")


def screen(records: DataFrame, spec: FeedSpec, size: int | None = None) -> DataFrame:
    """Return all records cast to the schema, with ``defect`` set on invalid records and in-batch duplicates."""
    hot_keys = find_hot_record_keys(records, spec, size)[spec.name]
    return by_key(
        validate(records, spec),
        hot_keys,
        lambda df, groups: reject_duplicates(df, spec, groups),
    )


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Keep the first of each set of valid records that differ only by their position in the batch.

    This needs only an aggregation, so a record sent a billion times is shuffled once per task. A filter
    on values treats all duplicates alike, so apply selective filters first.
    """
    dedup_columns = [
        column for column in df.columns if column not in delivery_order(df)
    ]
    # The aggregation sorts its input. Keys share long prefixes, so a leading hash makes the sort much faster.
    deduplicated = df.groupBy(xxhash64(*dedup_columns), *dedup_columns).agg(
        expr(f"min({_place(df)}) AS _first")
    )
    return deduplicated.select(*dedup_columns, "_first.*").select(*df.columns)


def clean_records(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the records that pass ``screen``, for callers that do not need the rejects."""
    return deduplicate_records(
        valid_records(records, spec).select(
            "batch_date", *delivery_order(records), *spec.columns
        )
    )


def number_copies(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the valid records with ``copy_number`` and ``first_record_id`` per group of in-batch duplicates."""
    dedup_columns = ["batch_date", *spec.columns]
    numbered = with_running_columns(
        valid_records(records, spec).withColumn("_hash", xxhash64(*dedup_columns)),
        ["_hash", *dedup_columns],
        delivery_order(records),
        {"first_record_id": earliest(col("record_id")), "copy_number": position()},
        sized_by=cast_to_schema(records, spec).select("batch_date", *spec.key),
    )
    return numbered.drop("_hash")
