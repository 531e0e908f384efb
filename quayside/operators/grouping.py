"""Add per-key aggregates to rows under heavy skew, where one key may hold a third of the table.

Window functions need a single shuffle but send each key to one task, so they are used only for non-hot
keys. Hot keys use partial aggregation before the shuffle, followed by joins that keep their rows
distributed across tasks. A transformation is written once, against ``KeyGroups``, and runs on both paths.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, xxhash64

from quayside.frames import require_same_types
from quayside.operators.hot_keys import HotKeys, find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.scratch import materialize

_HASH_COLUMN = "_key_hash"


class KeyGroups(ABC):
    """Interface for per-key operations. Rows belong to the same group if they are equal on ``columns``."""

    def __init__(self, key: Sequence[str]):
        self.key = list(key)
        # Spark's fast sort compares an eight-byte prefix. Keys tend to share that prefix, so put a hash first.
        self.columns = [_HASH_COLUMN, *key]

    @abstractmethod
    def within(
        self, rows: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Add aggregates over the rows that share each row's key and ``group_by`` columns."""

    @abstractmethod
    def beside(
        self, rows: DataFrame, table: DataFrame, **aggregates: Column
    ) -> DataFrame:
        """Aggregate ``table`` by key and left join the result to ``rows``. Unmatched keys get nulls."""

    def mark_first(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add ``_is_first``, which flags the first row by ``order_by`` for each key and ``group_by`` value."""
        sort_key = struct(*order_by)
        annotated = self.within(rows, group_by, _first=F.min(sort_key))
        return annotated.withColumn("_is_first", sort_key == col("_first")).drop(
            "_first"
        )


class _WindowGroups(KeyGroups):
    """Window-based implementation for rows already partitioned by ``columns``. They are not shuffled again."""

    def within(
        self, rows: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(*self.columns, *group_by)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def beside(
        self, rows: DataFrame, table: DataFrame, **aggregates: Column
    ) -> DataFrame:
        require_same_types(rows, table, self.key)
        hashed = (
            table if _HASH_COLUMN in table.columns else _with_key_hash(table, self.key)
        )
        return rows.join(
            _aggregate_by(hashed, self.columns, aggregates), self.columns, "left"
        )

    def mark_first(
        self, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        # The rows are sorted anyway, and row_number is cheaper than comparing sort keys.
        window = Window.partitionBy(*self.columns, *group_by).orderBy(*order_by)
        return rows.withColumn("_is_first", row_number().over(window) == 1)


class _JoinGroups(KeyGroups):
    """Join-based implementation for the materialized rows of hot keys and DataFrames derived from them."""

    def __init__(self, hot_keys: HotKeys, hot_rows: DataFrame):
        super().__init__(hot_keys.key)
        self._hot, self._written = hot_keys, hot_rows

    def within(
        self, rows: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        group_key = [*self.key, *group_by]
        aggregated = _aggregate_by(
            _with_key_hash(rows, group_key), [_HASH_COLUMN, *group_key], aggregates
        ).drop(_HASH_COLUMN)
        return self._join(
            rows, aggregated.dropna("all", subset=list(aggregates)), group_key
        )

    def beside(
        self, rows: DataFrame, table: DataFrame, **aggregates: Column
    ) -> DataFrame:
        return self._join(
            rows,
            _aggregate_by(table.filter(self._hot.condition), self.key, aggregates),
            self.key,
        )

    def _join(
        self, rows: DataFrame, aggregated: DataFrame, join_key: Sequence[str]
    ) -> DataFrame:
        (hot_groups,) = find_hot_keys(
            self._written, join_key, identity=self._hot.identity
        )
        # Materialize the aggregates so Spark knows their size. They are usually small enough to broadcast.
        return salted_lookup(rows, materialize(aggregated), join_key, hot_groups)


def hashed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Select the columns that ``by_key`` partitions by. A table bucketed by them is joined without being shuffled."""
    return _with_key_hash(rows, key).select(_HASH_COLUMN, *key)


def _with_key_hash(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumn(_HASH_COLUMN, xxhash64(*columns))


def _aggregate_by(
    rows: DataFrame, group_key: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return rows.groupBy(*group_key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def by_key(
    rows: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, KeyGroups], DataFrame],
    num_buckets: int | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to non-hot and hot keys, and union the results.

    The transform must only combine rows that are equal on ``hot_keys.key``. If it reads a bucketed
    table of ``hashed_keys``, pass that table's bucket count as ``num_buckets``.
    """
    hashed = _with_key_hash(rows, hot_keys.key)
    window_groups = _WindowGroups(hot_keys.key)
    partitioning = (
        [num_buckets, *window_groups.columns] if num_buckets else window_groups.columns
    )
    result = transform(
        hashed.filter(~hot_keys.condition).repartition(*partitioning), window_groups
    )
    if hot_keys:
        hot_rows = materialize(hashed.filter(hot_keys.condition))
        result = result.unionByName(
            transform(hot_rows, _JoinGroups(hot_keys, hot_rows))
        )
    return result.drop(_HASH_COLUMN)
