"""Referential integrity checks against parent feeds.

A parent's *known keys* are a DataFrame with one row per key and ``known_from``, the first batch date on
which child records may reference it. This effective date lets one join validate multiple batches. Hot
foreign keys, such as a catch-all client, are salted to distribute them across the tasks of that join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    expr,
    greatest,
    lit,
    when,
)

from quayside.frames import union_all
from quayside.functions.logic import all_of, any_of, first_label
from quayside.operators.hot_keys import HotKeys
from quayside.operators.joins import salted_lookup
from quayside.outcomes import ORPHAN
from quayside.spec import FeedSpec

# Maps each parent feed's name to its known keys.
KnownKeys = Mapping[str, DataFrame]


def known_keys(
    table: DataFrame,
    spec: FeedSpec,
    *accepted_dfs: DataFrame,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Return the active keys in ``table``, plus the keys of accepted records effective from their batch date.

    An active key is treated as always known, unless ``arrivals`` gives the ``batch_date`` on which it arrived.
    """
    key_dfs = [
        table.filter("bl_ligne_active = 1").selectExpr(
            *spec.key, "DATE '0001-01-01' AS seen", "NULL AS arrived"
        )
    ]
    key_dfs += [
        df.selectExpr(*spec.key, "batch_date AS seen", "NULL AS arrived")
        for df in accepted_dfs
    ]
    if arrivals is not None:
        key_dfs.append(
            arrivals.selectExpr(*spec.key, "NULL AS seen", "batch_date AS arrived")
        )
    known_from = "IF(min(seen) = DATE '0001-01-01', coalesce(max(date(arrived)), min(seen)), min(seen)) AS known_from"
    return (
        union_all(key_dfs)
        .groupBy(*spec.key)
        .agg(expr(known_from))
        .filter("known_from IS NOT NULL")
    )


def _known_from_column(parent: FeedSpec) -> str:
    return f"_known_{parent.name}"


def _with_known_dates(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    for parent in spec.parents:
        known_dates_df = parent_keys[parent.name].withColumnRenamed(
            "known_from", _known_from_column(parent)
        )
        records = salted_lookup(
            records, known_dates_df, parent.key, hot_keys[parent.name]
        )
    return records


def has_parent_reference(parent: FeedSpec) -> Column:
    """Check that all foreign key columns are non-null. A null optional key references no parent, so it cannot fail."""
    return all_of(col(column).isNotNull() for column in parent.key)


def mark_orphans(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    """Add ``failed_parent``: the first parent whose referenced key is unknown as of the batch date, or null."""
    orphan_conditions = {
        parent.name: has_parent_reference(parent)
        & expr(f"({_known_from_column(parent)} <= batch_date) IS NOT TRUE")
        for parent in spec.parents
    }
    joined_df = _with_known_dates(records, spec, parent_keys, hot_keys)
    return joined_df.withColumn("failed_parent", first_label(orphan_conditions)).drop(
        *map(_known_from_column, spec.parents)
    )


def reject_orphans(records: DataFrame) -> DataFrame:
    """Set ``defect`` to ORPHAN for records that have a ``failed_parent`` and no other defect."""
    return records.withColumn(
        "defect", coalesce("defect", when(col("failed_parent").isNotNull(), ORPHAN))
    )


def failed_value(spec: FeedSpec) -> Column:
    """Return the foreign key value missing from ``failed_parent``. Composite keys are pipe-delimited."""
    values = [
        when(col("failed_parent") == parent.name, key_text(parent))
        for parent in spec.parents
    ]
    return coalesce(*values, lit(None).cast("string"))


def key_text(spec: FeedSpec) -> Column:
    return concat_ws("|", *spec.key)


def compute_release_dates(
    records: DataFrame,
    spec: FeedSpec,
    parent_keys: KnownKeys,
    hot_keys: Mapping[str, HotKeys],
) -> DataFrame:
    """Return records with late-arriving parents, adding ``release_date`` (when all are known) and ``wait_days``.

    Both are null if a parent never arrives. The nullable ``not_before`` column is a lower bound on the release date.
    """
    has_missing_parent = any_of(
        has_parent_reference(parent) & col(_known_from_column(parent)).isNull()
        for parent in spec.parents
    )
    release_date = when(
        ~has_missing_parent,
        greatest("batch_date", "not_before", *map(_known_from_column, spec.parents)),
    )
    return (
        _with_known_dates(records, spec, parent_keys, hot_keys)
        .select(*records.drop("not_before").columns, release_date.alias("release_date"))
        .filter("release_date IS NULL OR release_date > batch_date")
        .withColumn("wait_days", datediff("release_date", "batch_date"))
    )
