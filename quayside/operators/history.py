"""Query and repair tables that track history with only a load time and an active flag.

Tables are not assumed to be consistent: a key may have zero or several active rows, versions that share
a load time, and exact duplicates. ``FeedSpec.version_order`` determines which row is later.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    xxhash64,
)

from quayside.functions.logic import differs
from quayside.operators.joins import lookup_join
from quayside.operators.lineage import wall_clock_literal
from quayside.operators.ordering import (
    following,
    with_running_columns,
    last_per_group,
    position,
    previous,
    running_total,
)
from quayside.scratch import materialize
from quayside.spec import FeedSpec

# Columns added by ``build_validity_periods`` that locate a version in its key's history.
PERIOD_COLUMNS = ("version_number", "valid_from", "valid_to")


def scan(
    table: DataFrame, columns: Sequence[str], active_only: bool = False
) -> DataFrame:
    """Select ``columns``, optionally from active rows only. Projection and filter are pushed down to the file scan."""
    return (table.filter("bl_ligne_active = 1") if active_only else table).select(
        *columns
    )


def get_current_rows(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return the latest active row for each key."""
    return last_per_group(
        table.filter("bl_ligne_active = 1"), spec.key, spec.version_order
    )


def versions(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return one row per key and load time, keeping the last in version order."""
    return last_per_group(table, [*spec.key, "dt_insertion"], spec.version_order[1:])


def build_validity_periods(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return numbered versions, each valid from its load time until the key's next load time (exclusive)."""
    periods = with_running_columns(
        versions(table, spec),
        spec.key,
        ["dt_insertion"],
        {"version_number": position(), "valid_to": following(col("dt_insertion"))},
        sized_by=table,
    )
    return periods.selectExpr(
        *spec.columns,
        "version_number",
        "dt_insertion AS valid_from",
        "valid_to",
        "valid_to IS NULL AND bl_ligne_active = 1 AS is_current",
    )


def build_change_log(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return one row per changed attribute of each version, with the old and new values as strings."""
    lag_columns = {"_before": previous(struct(*spec.attributes))}
    change_structs = ", ".join(
        f"named_struct('column_name', '{c}', 'old_value', string(_before.`{c}`), 'new_value', string(`{c}`))"
        for c in spec.attributes
    )
    return (
        with_running_columns(
            versions(table, spec),
            spec.key,
            ["dt_insertion"],
            lag_columns,
            sized_by=table,
        )
        .filter("_before IS NOT NULL")
        .selectExpr(
            *spec.key,
            "dt_insertion AS changed_at",
            f"inline(array({change_structs}))",
            "lb_nom_fichier",
        )
        .filter(differs(col("old_value"), col("new_value")))
    )


def build_month_end_snapshots(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return each key's values at every month end, from its first load to the table's last load."""
    monthly = table.withColumn(
        "_month", trunc(col("dt_insertion").cast("date"), "month")
    )
    last_month = monthly.agg(F.max("_month")).scalar()
    # There is one row per key and month, so the number of months bounds the window and sequence sizes.
    next_change = lead("_month").over(Window.partitionBy(*spec.key).orderBy("_month"))
    return (
        last_per_group(monthly, [*spec.key, "_month"], spec.version_order)
        .withColumn("_until", add_months(next_change, -1))
        .withColumn("_until", coalesce("_until", last_month))
        .selectExpr(
            "explode(sequence(_month, _until, INTERVAL 1 MONTH)) AS month",
            *spec.columns,
        )
        .selectExpr("last_day(month) AS month_end", *spec.columns)
    )


def activate_latest_version(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Mark only the latest row of each key as active, and keep the old flag as ``previous_flag``."""
    # Identical rows can only be distinguished by an id. The ids are nondeterministic, so materialize them.
    with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
    latest = with_ids.groupBy(*spec.key).agg(
        F.max(struct(*spec.version_order, "_row")).alias("_last")
    )
    return (
        with_ids.join(latest.selectExpr("_last._row", "1 AS _flag"), "_row", "left")
        .withColumns(
            {
                "previous_flag": col("bl_ligne_active"),
                "bl_ligne_active": coalesce("_flag", lit(0)),
            }
        )
        .select(*df.columns, "previous_flag")
    )


def compact(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Collapse each run of consecutive rows with equal business values into its first row.

    That row is active if any row in the run was, and ``merged_rows`` is the number of rows in the run.
    """
    values = struct(*spec.columns)
    order_by = spec.version_order
    distinct_rows = table.groupBy(*spec.table_columns).agg(count("*").alias("_copies"))
    with_previous = with_running_columns(
        distinct_rows, spec.key, order_by, {"_before": previous(values)}, sized_by=table
    )
    flagged = with_previous.withColumn(
        "_starts_run", differs(values, col("_before")).cast("int")
    ).drop("_before")
    runs = (
        with_running_columns(
            flagged,
            spec.key,
            order_by,
            {"_run": running_total(col("_starts_run"))},
            sized_by=table,
        )
        .groupBy(*spec.key, "_run")
        .agg(
            F.min(struct(*order_by))
            .withField("bl_ligne_active", F.max("bl_ligne_active"))
            .alias("_first"),
            F.sum("_copies").alias("merged_rows"),
        )
    )
    return runs.select(*spec.key, "_first.*", "merged_rows").select(
        *spec.table_columns, "merged_rows"
    )


def roll_back(table: DataFrame, spec: FeedSpec, cutoff: datetime) -> DataFrame:
    """Return the table without the rows loaded at or after ``cutoff``.

    For a dimension, the latest remaining row of each affected key becomes its active row.
    """
    is_rolled_back = col("dt_insertion") >= wall_clock_literal(cutoff)
    remaining = table.filter(~is_rolled_back)
    if not spec.is_dimension:
        return remaining
    affected_keys = table.filter(is_rolled_back).select(*spec.key).distinct()
    restored = activate_latest_version(
        lookup_join(remaining, affected_keys, spec.key, "left_semi"), spec
    ).drop("previous_flag")
    return lookup_join(remaining, affected_keys, spec.key, "left_anti").unionByName(
        restored
    )


def deduplicate_stored_rows(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Deduplicate on all business columns, keeping the earliest loaded row and the number of ``copies``."""
    lineage_columns = [
        column for column in spec.version_order if column not in spec.columns
    ]
    groups = table.groupBy(xxhash64(*spec.columns), *spec.columns).agg(
        F.min(struct(*lineage_columns)).alias("_first"), count("*").alias("copies")
    )
    return groups.select(*spec.columns, "_first.*", "copies").select(
        *spec.table_columns, "copies"
    )
