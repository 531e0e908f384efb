"""Detect hot keys: keys with too many rows for a single task.

Detection is based on a sample. It only selects the execution strategy for those keys, so every row
is still processed and the result is the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    desc,
    expr,
    lit,
    posexplode,
    rand,
    row_number,
    xxhash64,
)

GROUP_ROWS_SETTING = "spark.quayside.groupRows"
DEFAULT_GROUP_ROWS = 100_000

# Hot keys are inlined in the query as literals. Above this limit, all keys are treated as hot.
MAX_HOT_KEYS = 10_000

# Expected sample count for a key at the row limit. A key is hot if it exceeds half this count, so
# a key at twice the limit is missed with a probability of about 1 in 10**15.
_SIGHTINGS = 40


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``key``, most frequent first. The ``identity`` columns identify individual rows."""

    key: Sequence[str]
    hashes: Sequence[int] = ()
    identity: Sequence[str] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def condition(self) -> Column:
        """Predicate that matches hot-key rows in any DataFrame with the key columns."""
        if not 0 < len(self.hashes) <= MAX_HOT_KEYS:
            return lit(bool(self))
        columns = ", ".join(f"`{column}`" for column in self.key)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )

    def busiest(self, number: int) -> HotKeys:
        return replace(self, hashes=self.hashes[: min(number, MAX_HOT_KEYS)])


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows of one group that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def hash_sample_condition(columns: Sequence[str], fraction: float) -> Column:
    """Return a predicate that samples about ``fraction`` of the column values and is stable across task retries."""
    return xxhash64(*columns) <= min(int(2**64 * fraction), 2**64 - 1) - 2**63


def find_hot_keys(
    rows: DataFrame, *keys: Sequence[str], identity: Sequence[str] = ()
) -> list[HotKeys]:
    """Find the hot values of each key in a single pass.

    If ``identity`` is given, rows are sampled by a hash of those columns. Spark can then push the
    sample filter down to the scan and compute keys only for the sampled rows.
    """
    max_group_rows = get_max_group_rows(rows.sparkSession)
    fraction = min(_SIGHTINGS / max_group_rows, 1.0)
    frequency_window = Window.partitionBy("key").orderBy(desc("count"), "hash")
    hot_keys_df = (
        rows.filter(
            hash_sample_condition(identity, fraction)
            if identity
            else rand(0) < fraction
        )
        .select(
            posexplode(array(*(xxhash64(*key) for key in keys))).alias("key", "hash")
        )
        .groupBy("key", "hash")
        .count()
        .filter(f"count > {max_group_rows * fraction / 2}")
        .select("key", row_number().over(frequency_window).alias("place"), "hash")
        .filter(f"place <= {MAX_HOT_KEYS + 1}")
    )
    ranked = sorted(hot_keys_df.collect())
    return [
        HotKeys(key, [row.hash for row in ranked if row.key == i], identity)
        for i, key in enumerate(keys)
    ]
