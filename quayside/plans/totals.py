"""Aggregate tables that are updated incrementally, without rescanning their source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from quayside.scratch import materialize
from quayside.sources.store import Change, Part, Store


@dataclass(frozen=True)
class SummaryTable:
    """A table of ``line_count`` and ``measures`` summed by ``group``, whose first column is a date or timestamp.

    The table is partitioned by month, so a late-arriving row only rewrites its own partition.
    """

    table: str
    group: Mapping[str, str]
    measures: Mapping[str, str]

    def read(self, store: Store, parts: list[Part] | None = None) -> DataFrame:
        store.declare(
            self.table, {**self.group, "line_count": "bigint", **self.measures}
        )
        return store.read(self.table, parts)

    def add(self, store: Store, df: DataFrame) -> Change:
        """Merge ``df`` into the affected monthly partitions, and return the change for the caller to commit.

        ``df`` must have the table's columns. Rows with negated values retract previously added rows.
        """
        month = trunc(col(next(iter(self.group))).cast("date"), "month")
        deltas = materialize(self._summed(df), reader=store.spark)
        months = (
            deltas.select(month.alias("month"))
            .distinct()
            .selectExpr("string(month)")
            .collect()
        )
        if not months:
            return Change()
        affected_parts = store.parts(self.table, labels=[row[0] for row in months])
        merged = self._summed(
            deltas.unionByName(self.read(store, affected_parts))
        ).filter("line_count != 0")
        return Change(
            add=store.write(self.table, merged, by=month), remove=affected_parts
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.group).agg(
            *(F.sum(name).alias(name) for name in ("line_count", *self.measures))
        )
