"""Audit stored tables for the key uniqueness and referential integrity that loads assume."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from quayside.frames import union_all
from quayside.operators.parents import has_parent_reference
from quayside.spec import FeedSpec


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. For Parquet tables this reads only the footers."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type and non-null count, in one pass over each table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"named_struct('column_name', '{column}', 'column_position', {position}, "
            f"'data_type', '{data_type}', 'filled_rows', count(`{column}`))"
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        stats = df.selectExpr(f"array({column_structs}) AS columns")
        return stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(describe_table(name, df) for name, df in tables.items())


def find_duplicate_keys(table: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return keys with multiple rows (active rows, for a dimension) and their number of distinct ``variants``."""
    rows = table.filter("bl_ligne_active = 1") if spec.is_dimension else table
    variants = rows.groupBy(*spec.columns).count()
    key_counts = variants.groupBy(*spec.key).agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )
    return key_counts.filter("row_count > 1")


def count_foreign_key_violations(
    child_table: DataFrame, parent_spec: FeedSpec, parent_table: DataFrame
) -> DataFrame:
    """Return one row counting all child rows, those with an unknown or expired parent, and the orphan keys.

    Both sides are aggregated to one row per key before the join.
    """
    child_counts = child_table.groupBy(*parent_spec.key).count()
    parent_keys = parent_table.groupBy(*parent_spec.key).agg(
        expr("bool_or(bl_ligne_active = 1) AS active")
    )
    return (
        child_counts.join(parent_keys, list(parent_spec.key), "left")
        .withColumn("active", col("active") | ~has_parent_reference(parent_spec))
        .selectExpr(
            "coalesce(sum(count), 0) AS child_rows",
            "coalesce(sum(count) FILTER (WHERE active IS NULL), 0) AS unknown_rows",
            "coalesce(sum(count) FILTER (WHERE NOT active), 0) AS expired_rows",
            "count_if(active IS NOT TRUE) AS orphan_codes",
        )
    )


def audit_links(
    feeds: Sequence[FeedSpec], get_table: Callable[[FeedSpec], DataFrame]
) -> DataFrame:
    """Run ``count_foreign_key_violations`` for each feed's ``child_table`` and each ``parent_table`` it references."""
    relationships = [(child, parent) for child in feeds for parent in child.parents]
    if not relationships:
        raise ValueError("none of the feeds has a parent")
    return union_all(
        count_foreign_key_violations(
            get_table(child), parent, get_table(parent)
        ).selectExpr(
            f"'{child.table}' AS child_table", f"'{parent.table}' AS parent_table", "*"
        )
        for child, parent in relationships
    )
