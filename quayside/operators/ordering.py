"""Ordered window functions that scale to groups of any size.

A window processes each group in a single task, but a group may be a file with billions of lines or a
catch-all client. ``with_running_columns`` splits large groups into contiguous slices and runs the window
on each slice. State is carried between slices through a small table with one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from quayside.functions.planning import evaluated_once
from quayside.operators.hot_keys import (
    find_hot_keys,
    get_max_group_rows,
    hash_sample_condition,
)
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

# Caps the size of the two broadcast tables. Larger inputs get longer slices rather than more slices.
MAX_SLICE_BOUNDARIES = 131_071


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed per slice and then combined."""

    within: Callable[[WindowSpec], Column]
    """Computes the value within a single slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into one summary value, given the sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the other slices' summaries."""
    combine: Callable[[Column, Column], Column] = coalesce


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_so_far(window)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_before(window)),
        combine=lambda slice_value, carryover: slice_value
        + coalesce(carryover, lit(0)),
    )


def position() -> RunningAggregate:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_total(lit(1))


def earliest(value: Column) -> RunningAggregate:
    """Get the value from the first row of the group. The value must not be null."""
    return RunningAggregate(
        within=lambda window: first(value).over(_so_far(window)),
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda summary, window: first(summary).over(_so_far(window)),
        combine=lambda slice_value, carryover: coalesce(carryover, slice_value),
    )


def previous(value: Column) -> RunningAggregate:
    """Get the value from the previous row, like ``lag``. Wrap nullable values in a struct."""
    return RunningAggregate(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carried=lambda summary, window: lag(summary).over(window),
    )


def following(value: Column) -> RunningAggregate:
    """Get the value from the next row, like ``lead``. Wrap nullable values in a struct."""
    return RunningAggregate(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carried=lambda summary, window: lead(summary).over(window),
    )


def with_running_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``group_by`` and ordered by ``order_by``.

    Ties stay in the same slice, so ``order_by`` should be unique within a group. Group sizes are
    estimated first, and a plain window is used if no group is large. If ``df`` is expensive, pass a
    cheaper DataFrame as ``sized_by`` so that ``df`` is computed only once. ``sized_by`` must contain some
    of the grouping columns, with at least as many rows as ``df`` for each of their values. ``largest``
    is an optional upper bound on group size; estimation is skipped if it is within the row limit.
    """
    sizing_df = df if sized_by is None else sized_by
    hot_keys = None
    if largest is None or largest > get_max_group_rows(df.sparkSession):
        (hot_keys,) = find_hot_keys(
            sizing_df, [column for column in group_by if column in sizing_df.columns]
        )
    if not hot_keys:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {name: agg.within(group_window) for name, agg in aggregates.items()}
        )
    if sized_by is not None:
        return with_running_columns(materialize(df), group_by, order_by, aggregates)

    sliced_df = _slice(df, group_by, order_by, hot_keys.condition)
    carryover_df = _compute_slice_carryover(sliced_df, group_by, order_by, aggregates)
    slice_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    combined_columns = {
        name: agg.combine(agg.within(slice_window), col(f"_carried_{name}"))
        for name, agg in aggregates.items()
    }
    joined_df = lookup_join(sliced_df, broadcast(carryover_df), [*group_by, "_slice"])
    return joined_df.withColumns(combined_columns).select(*df.columns, *aggregates)


def _slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], is_hot: Column
) -> DataFrame:
    """Add ``_slice``: the number of slice boundaries at or before the row, or null if its group has none.

    Boundaries are hash-sampled from the rows matching ``is_hot``, so their count is proportional to group size.
    """
    hot_row_count = max(df.filter(is_hot).count(), 1)
    # Slice lengths are geometrically distributed, so with this mean only about 1 in 3,000 exceeds the limit.
    num_boundaries = min(
        8 * hot_row_count // get_max_group_rows(df.sparkSession),
        MAX_SLICE_BOUNDARIES // 2,
    )
    max_boundaries = min(2 * num_boundaries + 64, MAX_SLICE_BOUNDARIES)
    sort_key = struct(*order_by)
    boundaries_df = (
        df.filter(
            is_hot
            & hash_sample_condition(
                [*group_by, *order_by], num_boundaries / hot_row_count
            )
        )
        .select(*group_by, sort_key.alias("_cut"))
        .distinct()
        .orderBy(*group_by, "_cut")
        .limit(max_boundaries)
        .groupBy(*group_by)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"), lit(0).alias("_slice"))
    )
    sliced_df = lookup_join(df, broadcast(boundaries_df), group_by)
    # Unroll the binary search so that it stays in generated code and never copies the array.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = col("_slice") + 2**bit
        reached = try_element_at("_cuts", probe) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", evaluated_once(when(reached, probe).otherwise(col("_slice")))
        )
    return sliced_df.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row of carryover values per slice of each split group, so at most two rows per boundary."""
    carryover_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    summaries_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*group_by, "_slice")
        .agg(
            *(
                agg.summary(struct(*order_by)).alias(name)
                for name, agg in carryover_aggs.items()
            )
        )
    )
    window = Window.partitionBy(*group_by).orderBy("_slice")
    return summaries_df.withColumns(
        {name: agg.carried(col(name), window) for name, agg in carryover_aggs.items()}
    )


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. Partial aggregation shuffles only one row per group per task."""
    value_columns = [
        column for column in df.columns if column not in (*group_by, *order_by)
    ]
    last_df = df.groupBy(*group_by).agg(
        F.max(struct(*order_by, *value_columns)).alias("_last")
    )
    return last_df.select(*group_by, "_last.*").select(*df.columns)
