"""As-of join of events to the dimension version that was valid at event time.

A plain range join compares an event with every version of its key, and a hot key has many of both.
Instead, each key's versions are grouped into a hierarchy of blocks, which is descended with one join
per level. An event is compared with at most ``BLOCK`` rows per join, and a single join is enough unless
some key has more versions than that. Events are never grouped, so neither hot keys nor exact
duplicates cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.scratch import materialize

BLOCK = 32


def as_of_join(
    events: DataFrame,
    periods: DataFrame,
    key: Sequence[str],
    at: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join each event to the validity period of its key that contains the timestamp ``at``.

    ``periods`` is a materialized table with ``version_number``, ``valid_from`` and ``valid_to``, as
    produced by ``build_validity_periods``. The events are sampled for hot keys first. If they are
    expensive to compute, pass their source table as ``sized_by``.
    """
    in_period = expr(
        f"valid_from <= `{at}` AND (valid_to IS NULL OR `{at}` < valid_to)"
    )
    max_versions = periods.agg(F.max("version_number")).first()[0] or 0
    block_sizes = list(
        takewhile(
            lambda size: size < max_versions, (BLOCK**level for level in count(1))
        )
    )
    (hot_keys,) = find_hot_keys(events if sized_by is None else sized_by, key)

    def join_level(df: DataFrame, intervals: DataFrame, size: int) -> DataFrame:
        return salted_lookup(
            df,
            intervals,
            [*key, "_block"],
            hot_keys,
            where=in_period,
            rows_per_key=max_versions // size,
        )

    events_with_block = events.withColumn("_block", lit(0).cast("bigint"))
    for size in reversed(block_sizes):
        joined = join_level(
            events_with_block, materialize(_later_blocks(periods, key, size)), size
        )
        events_with_block = joined.select(
            *events.columns, expr("coalesce(_inner, 0) AS _block")
        )
    periods_with_block = periods.withColumn(
        "_block", expr(f"(version_number - 1) DIV {BLOCK}")
    )
    return join_level(events_with_block, periods_with_block, 1).drop("_block")


def _later_blocks(periods: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Return the validity interval, index ``_inner`` and parent ``_block`` of each block of ``size`` versions.

    Each key's first block is implicit and omitted, which keeps nearly all keys out of the result.
    """
    return (
        periods.filter(f"version_number > {size}")
        .groupBy(*key, expr(f"(version_number - 1) DIV {size} AS _inner"))
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "version_number").alias("valid_to"),
        )
        .withColumn("_block", expr(f"_inner DIV {BLOCK}"))
    )
