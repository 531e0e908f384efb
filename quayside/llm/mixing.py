"""Mix sources to target weights using Pareto order sampling.

Based on Rosén, "On sampling with probability proportional to size" (1997). A source's target is first filled
deterministically with whole copies of all its documents. The remainder is a sample with a fixed word
count. Each document gets an inclusion probability and is ranked by random odds divided by the odds of
that probability; the sample is the prefix of lowest ranks whose total size is closest to that count.

No source is fully sorted. Sums per rank bucket locate the bucket containing the cutoff, and only that one is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from quayside.llm.corpus import (
    salted_join,
    unwrap_row,
    text_or_empty,
    working_steps,
    wrap_row,
)
from quayside.llm.words import word_count
from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import lookup_join, salted_lookup
from quayside.operators.ordering import with_running_columns, running_total
from quayside.scratch import materialize

_RANK_BUCKETS = 1024


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, ``inclusion`` and ``copies``.

    ``weights`` has one row per ``source``, with its ``weight``. A total of ``budget`` times the corpus word count
    is allocated to the sources by weight. Each target is capped at ``max_copies`` times its source's size, and
    the excess is redistributed to the others. A source with no weight or no words gets a target of 0; null is
    treated like any other source.

    ``inclusion`` is a document's probability of one extra copy beyond the guaranteed ones. Within a source it is
    proportional to ``priority`` (uniform by default), capped at 1; a null or non-positive priority ranks last.
    The sampled word count is off target by at most half the size of the document at the cutoff. Rows with the same
    id and text get the same random draw, so they count as one at the cutoff. The same ``seed`` gives the same mix.
    """
    priority = (
        lit(1.0) if priority is None else greatest(priority.cast("double"), lit(1e-30))
    )
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12) + 0.5
    ) / 2**52
    rows = docs.select(
        wrap_row(),
        "source",
        word_count("text").alias("size"),
        priority.alias("priority"),
        draw.alias("draw"),
    )
    with working_steps(docs.sparkSession) as keep:
        doc_stats = materialize(rows.drop("row"))
        (hot_keys,) = find_hot_keys(doc_stats, ["source"], identity=["draw"])

        def join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
            return salted_lookup(df, lookup, ["source"], hot_keys)

        targets = materialize(
            _compute_source_targets(doc_stats, weights, budget, max_copies)
        )
        levels = materialize(_with_inclusion_level(doc_stats, targets))
        sampling_plan = keep(
            lookup_join(
                levels,
                _find_rank_cutoffs(
                    _with_sampling_rank(join_on_source(doc_stats, levels))
                ),
                ["source"],
            )
        )

    is_sampled = expr("rank < last_rank OR rank = last_rank AND takes_last")
    added_columns = {
        name: col(name) for name in ("size", "source_size", "target", "inclusion")
    }
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    return unwrap_row(
        _with_sampling_rank(join_on_source(rows, sampling_plan)),
        {**added_columns, "copies": copies},
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of a ``mix_sources`` result ``copies`` times, numbered from 1 in ``copy``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return mixed.withColumn("copy", explode(copy_numbers))


def _compute_source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, the ``whole_copies`` in that target, and the remaining word ``quota``."""
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = lookup_join(
        sizes, weights.select("source", col("weight").cast("double")), ["source"]
    )
    sources = materialize(
        weighted.withColumn(
            "room", when(col("weight") > 0, max_copies * col("source_size"))
        )
    )
    total_words, total_capacity = (
        total or 0 for total in sources.agg(F.sum("source_size"), F.sum("room")).first()
    )
    capacities = sources.filter("room > 0").withColumns(
        {"mix": lit(True), "spare": lit(total_capacity - budget * total_words)}
    )
    level = (
        _solve_water_filling(
            capacities.withColumn("brim", expr("room / weight")), "mix"
        )
        .agg(F.max("level"))
        .first()[0]
    )
    target = when(
        col("room") > 0, least("room", col("weight") * (level or 0.0))
    ).otherwise(0.0)
    return (
        sources.select("source", "source_size", target.alias("target"))
        .withColumn(
            "whole_copies", expr("CAST(target / greatest(source_size, 1) AS int)")
        )
        .withColumn("quota", expr("target - whole_copies * source_size"))
    )


def _with_inclusion_level(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``level`` at which sampling with probability ``min(1, level * priority)`` meets the quota in expectation."""
    priority_sizes = (
        doc_stats.filter("size > 0")
        .groupBy("source", "priority")
        .agg(F.sum("size").alias("room"))
    )
    capacities = salted_join(
        materialize(priority_sizes), targets, ["source"]
    ).selectExpr(
        "source",
        "room",
        "room * priority AS weight",
        "1 / priority AS brim",
        "source_size - quota AS spare",
    )
    return lookup_join(targets, _solve_water_filling(capacities, "source"), ["source"])


def _solve_water_filling(capacities: DataFrame, group_col: str) -> DataFrame:
    """Find each group's ``level`` at which the allocations ``min(room, level * weight)`` leave ``spare`` capacity unused.

    A row is saturated once the level reaches its ``brim``. Assuming that only the rows above a given saturation
    point are unsaturated underestimates the level unless the assumption holds, so the largest candidate is the solution.
    """
    breakpoints = capacities.groupBy(
        group_col, "spare", (-col("brim")).alias("depth")
    ).agg(F.sum("room").alias("room"), F.sum("weight").alias("weight"))
    totals = {
        "open_room": running_total(col("room")),
        "open_weight": running_total(col("weight")),
    }
    candidates = with_running_columns(
        materialize(breakpoints), [group_col], ["depth"], totals
    )
    return candidates.groupBy(group_col).agg(
        expr("max((open_room - spare) / open_weight) AS level")
    )


def _with_sampling_rank(df: DataFrame) -> DataFrame:
    """Add ``inclusion`` and ``rank``. The rank is q / (1 + q) for the odds ratio q, which sorts like q but is finite."""
    with_inclusion = df.withColumn(
        "inclusion", expr("least(1D, coalesce(level, 0D) * priority)")
    )
    odds_numerator = expr("draw * (1 - inclusion)")
    odds_denominator = expr("inclusion * (1 - draw)")
    return with_inclusion.withColumn(
        "rank", odds_numerator / (odds_numerator + odds_denominator)
    )


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the ``last_rank`` that exhausts each source's quota, and whether including it gets closer to the quota."""
    for n_buckets in (_RANK_BUCKETS, _RANK_BUCKETS**2):
        ranked = ranked.withColumn("step", floor(col("rank") * n_buckets))
        ranked = lookup_join(
            ranked.drop("quota"),
            materialize(_find_quota_boundary(ranked).drop("size")),
            ["source", "step"],
            "inner",
        )
    boundary = _find_quota_boundary(ranked.withColumn("step", col("rank")))
    return boundary.selectExpr(
        "source", "step AS last_rank", "2 * quota >= size AS takes_last"
    )


def _find_quota_boundary(ranked: DataFrame) -> DataFrame:
    """Find the ``step`` that exhausts each source's quota, with its ``size`` and the ``quota`` remaining before it."""
    step_sizes = ranked.groupBy("source", "quota", "step").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("step")
    ) - col("size")
    return step_sizes.withColumn("quota", col("quota") - preceding_size).filter(
        "quota >= 0 AND quota < size"
    )
