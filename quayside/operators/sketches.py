"""Approximate profiling for deliveries too large to justify a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from quayside.operators.quality import normalize_nulls
from quayside.spec import FeedSpec

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_KLL_SIZE = 4096


def estimate_distinct_counts(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Estimate each column's per-batch and cumulative distinct counts.

    The records are scanned once. Cumulative counts come from merging the per-batch sketches.
    """
    sketches = ", ".join(
        f"named_struct('column_name', '{column}', 'sketch', hll_sketch_agg(`{column}`, {_HLL_PRECISION}))"
        for column in spec.columns
    )
    per_batch = (
        normalize_nulls(records, spec)
        .groupBy("batch_date")
        .agg(expr(f"array({sketches}) AS sketches"))
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("batch_date")
    return per_batch.select("batch_date", inline("sketches")).select(
        "batch_date",
        "column_name",
        hll_sketch_estimate("sketch").alias("distinct_in_batch"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def estimate_batch_quantiles(
    valid_df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    scale: int = 4,
) -> DataFrame:
    """Estimate percentiles per batch and column. Each estimate is an actual value from the column.

    Values are sketched as integers scaled by ``10**scale``. Converting to doubles, as
    ``approx_percentile`` does, would lose precision on large amounts and return values not in the data.
    """
    scale_factor = 10**scale
    sketches = ", ".join(
        f"named_struct('column_name', '{column}', 'sketch', "
        f"kll_sketch_agg_bigint(bigint(CAST(`{column}` AS decimal(18,{scale})) * {scale_factor}), {_KLL_SIZE}))"
        for column in columns
    )
    estimates = ", ".join(
        f"named_struct('pct', {percentile}, 'units', kll_sketch_get_quantile_bigint(sketch, {percentile / 100}D))"
        for percentile in percentiles
    )
    return (
        valid_df.groupBy("batch_date")
        .agg(count("*").alias("value_count"), expr(f"array({sketches}) AS sketches"))
        .selectExpr("batch_date", "value_count", "inline(sketches)")
        .selectExpr(
            "batch_date", "value_count", "column_name", f"inline(array({estimates}))"
        )
        .selectExpr(
            "batch_date",
            "column_name",
            "pct",
            "value_count",
            f"CAST(CAST(units AS decimal(19,0)) / {scale_factor} AS decimal(18,{scale})) AS estimate",
        )
    )


def find_frequent_values(
    records: DataFrame, spec: FeedSpec, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return the values that make up at least ``1 / inverse_support`` of a column's non-null values.

    The first pass finds candidates with a frequent-items summary of ``2 * inverse_support`` counters per
    column, which has no false negatives. The second pass counts only those candidates. In both passes,
    the shuffle size is independent of column cardinality.
    """
    normalized = normalize_nulls(records, spec).select(*columns)
    candidates = normalized.stat.freqItems(
        list(columns), support=1 / (2 * inverse_support)
    ).first()
    fields = (
        struct(
            lit(column).alias("column_name"),
            when(
                col(column).isin([item for item in items if item is not None]),
                col(column),
            ).alias("key_value"),
            col(column).isNotNull().alias("filled"),
        )
        for column, items in zip(columns, candidates)
    )
    return (
        normalized.select(inline(array(*fields)))
        .groupBy("column_name", "key_value")
        .agg(count_if("filled").alias("estimated_rows"))
        .withColumn(
            "filled_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") * inverse_support >= col("filled_rows"))
        )
    )
