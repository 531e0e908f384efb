"""Split a corpus into shards of nearly equal byte size using histogram sort.

Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass computes
exact byte counts between probe keys, scanning only a table of keys and sizes. If no probe is close
enough to an ideal split point, the next pass subdivides that bin. The documents are then shuffled once.
A shard may be far too large for one task, so the same search splits it into partitions, and the
histogram's row counts give each partition its starting row offset.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    try_element_at,
    when,
    xxhash64,
)

from quayside.filesystem import glob_escape
from quayside.functions.planning import evaluated_once
from quayside.llm.corpus import (
    shuffle_partitions,
    unwrap_row,
    text_or_empty,
    working_steps,
    wrap_row,
)
from quayside.scratch import materialize

# A row's sort position is its key times this range, plus a tie-breaker within the range.
_TIE_BREAK_RANGE = 2**32
_POSITION_TYPE = "decimal(38,0)"
_PART_BYTES = 2**30
# Partitions only balance the load, so their boundaries may be off by this fraction of a partition.
_PART_TOLERANCE = 0.2
_PROBES_PER_PASS = 2**16
_PROBES_PER_CUT = 64


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes: min and max position, byte size and row count."""

    low: int
    high: int
    size: int
    rows: int

    def probes(self, count: int) -> range:
        """Return about ``count`` evenly spaced positions in the bin. A key is split only if the bin has no others."""
        unit = (
            _TIE_BREAK_RANGE
            if self.low // _TIE_BREAK_RANGE < self.high // _TIE_BREAK_RANGE
            else 1
        )
        first, last = self.low // unit, self.high // unit
        step = max((last - first + 1) // (count + 1), 1)
        return range((first + step) * unit, last * unit + 1, step * unit)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Order the corpus by the bigint ``key`` and add ``size``, ``shard`` and ``slot`` (0-based index in the shard).

    A row's size is its text's UTF-8 byte length plus one, so a null text has size 1. Each shard boundary is
    within ``tolerance`` (a fraction of the shard size) of its ideal position, or else at the nearest row boundary.

    The key defaults to a hash of the text, which randomizes the order; a null key is treated as 0. Rows with the
    same key share a shard unless that would exceed the tolerance. Rows with the same id and text always do.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        xxhash64(text_or_empty()) if key is None else coalesce(key.cast("long"), lit(0))
    )
    position = (
        key.cast("decimal(20,0)") * _TIE_BREAK_RANGE
        + pmod(xxhash64("doc_id", text_or_empty()), _TIE_BREAK_RANGE)
    ).cast(_POSITION_TYPE)
    size = octet_length(text_or_empty()).cast("long") + 1
    positioned_df = docs.select(
        wrap_row(), size.alias("size"), position.alias("position")
    )
    with working_steps(docs.sparkSession):
        bins, splits = _find_split_points(
            materialize(positioned_df.drop("row")), num_shards, tolerance
        )

    partitions_per_shard = len(splits) // num_shards
    splitters = [bins[split].low for split in splits[1:] if split < len(bins)]
    cumulative_rows = list(accumulate((bin_.rows for bin_ in bins), initial=0))
    slot_offsets = [
        cumulative_rows[split] - cumulative_rows[splits[i - i % partitions_per_shard]]
        for i, split in enumerate(splits)
    ]
    partitioned_df = (
        positioned_df.withColumn("position", evaluated_once(col("position")))
        .withColumn("part", _rank_among(splitters))
        .repartitionById(len(splits), "part")
    )
    row_index = (
        row_number().over(Window.partitionBy("part").orderBy("position", "row.doc_id"))
        - 1
    )
    slot = _array_literal(slot_offsets, "long")[col("part")] + row_index
    return unwrap_row(
        partitioned_df,
        {
            "size": col("size"),
            "shard": (col("part") / partitions_per_shard).cast("int"),
            "slot": slot,
        },
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new ``path`` as ``shard=<n>/``, sorted by slot, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        glob_escape(path)
    )


def _find_split_points(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[_HistogramBin], list[int]]:
    """Return the final histogram and, for each partition, the number of bins that precede it."""
    bins = _histogram(keys_df, [])
    if not bins:
        return bins, [0] * num_shards
    total_bytes = bins[0].size
    partitions_per_shard = ceil(
        max(shuffle_partitions(keys_df.sparkSession), total_bytes / _PART_BYTES)
        / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    while True:
        byte_offsets = list(accumulate((bin_.size for bin_ in bins), initial=0))
        splits, bin_edges, unresolved = [0], set(), Counter()
        for partition in range(1, num_partitions):
            target = total_bytes * partition / num_partitions
            idx = bisect_right(byte_offsets, target) - 1
            splits.append(
                idx
                if target - byte_offsets[idx] <= byte_offsets[idx + 1] - target
                else idx + 1
            )
            bin_edges |= {bins[idx].low, bins[idx].high + 1}
            max_error = total_bytes * (
                _PART_TOLERANCE / num_partitions
                if partition % partitions_per_shard
                else tolerance / num_shards
            )
            if (
                abs(byte_offsets[splits[-1]] - target) > max_error
                and bins[idx].low < bins[idx].high
            ):
                unresolved[bins[idx]] += 1
        if not unresolved:
            return bins, splits
        probes_per_split = min(
            _PROBES_PER_CUT, max(_PROBES_PER_PASS // unresolved.total(), 2)
        )
        bins = _histogram(
            keys_df,
            sorted(
                bin_edges.union(
                    *(
                        bin_.probes(probes_per_split * n)
                        for bin_, n in unresolved.items()
                    )
                )
            ),
        )


def _histogram(keys_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    by_bin = keys_df.withColumn("cell", _rank_among(probes)).groupBy("cell")
    stats_df = by_bin.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.count("*")
    ).drop("cell")
    return sorted(_HistogramBin(*map(int, row)) for row in stats_df.collect())


def _rank_among(bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at or below the row's position, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = _array_literal(bounds, _POSITION_TYPE)

    def advance(rank: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, rank + step) <= col("position"), rank + step
        ).otherwise(rank)

    steps = [2**bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(_array_literal(steps, "int"), lit(0), advance)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build a constant array from a single literal instead of passing each element to Spark separately."""
    return F.split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
