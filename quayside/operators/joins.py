"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from quayside.frames import require_same_types
from quayside.operators.hot_keys import HotKeys

# Any key outside the top 100 has under 1% of the rows and is left to adaptive query execution (AQE).
MAX_SALTED_KEYS = 100
# Maximum number of rows that salting adds to the lookup table.
MAX_SALTED_ROWS = 250_000
# Salts are hash-partitioned, so an even distribution needs many salts per task.
_SALTS_PER_TASK = 32


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` using null-safe equality on the ``on`` columns.

    Spark broadcasts ``table`` if it is small enough. Otherwise AQE splits a hot key across tasks,
    but only if both sides come directly from a shuffle. If the table was just grouped by the same
    columns, a regular join reuses its partitioning and the hot key stays in one task. Null-safe
    keys hash differently, which forces a separate shuffle of the table.
    """
    key_aliases = {column: f"_lookup_{column}" for column in on}
    predicates = [
        f"`{left_key}` <=> `{right_key}`" for left_key, right_key in key_aliases.items()
    ]
    # Spark sorts on an 8-byte key prefix and breaks ties with a slower full comparison. Codes often
    # share that prefix, so put a hash of the string columns first.
    if string_keys := [
        column
        for column in on
        if (column, "string") in set(rows.dtypes) & set(table.dtypes)
    ]:
        left_keys = "`, `".join(string_keys)
        right_keys = "`, `".join(key_aliases[column] for column in string_keys)
        predicates.insert(0, f"xxhash64(`{left_keys}`) = xxhash64(`{right_keys}`)")
    condition = expr(" AND ".join(predicates))
    if where is not None:
        condition &= where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    how: str = "left",
    where: Column | None = None,
    rows_per_key: int = 1,
) -> DataFrame:
    """Run ``lookup_join`` with the hottest keys salted to distribute their rows across tasks.

    AQE detects skew by compressed size, which underestimates repeated rows. Salting replicates the
    ``table`` rows for those keys to each task. ``rows_per_key`` is an upper bound on ``table`` rows per key.
    """
    if not (hot := hot.busiest(MAX_SALTED_KEYS)):
        return lookup_join(rows, table, on, how, where)
    require_same_types(rows, table, hot.key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_extra_copies = MAX_SALTED_ROWS // (len(hot.hashes) * max(rows_per_key, 1))
    num_salts = when(
        hot.condition, min(_SALTS_PER_TASK * num_partitions, 1 + max_extra_copies)
    ).otherwise(1)
    # Unlike a random salt, this is stable across task retries. The partition ID separates exact duplicates.
    row_hash = F.hash(*(hot.identity or [spark_partition_id(), *rows.columns]))
    salted_df = rows.withColumn(
        "_salt", when(hot.condition, pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted_df, replicated_df, [*on, "_salt"], how, where).drop(
        "_salt"
    )
