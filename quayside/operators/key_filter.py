"""Prefilter two large tables at scan time to drop rows that cannot match in a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from quayside.scratch import materialize

# Maximum filter size in 64-bit words. Each word plus its index uses 16 bytes of the broadcast threshold.
MAX_WORDS, _WORD_BYTES = 2**22, 16


def build_shared_key_filter(
    left: DataFrame, right: DataFrame, key: Sequence[Column]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free, null-safe Bloom filter that keeps every row whose ``key`` is in both DataFrames.

    Building it shuffles only the key hashes, so ``key`` must have the same types on both sides. The filter is
    sized to fit the session's broadcast threshold. False positives increase with a smaller filter or more
    shared keys, so it must be followed by an exact join.
    """
    broadcast_threshold = (
        left.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (size := min(broadcast_threshold // _WORD_BYTES, MAX_WORDS)) < 1:
        return lambda df: df
    key_hash = xxhash64(*key)
    hashes_df = left.select(key_hash.alias("hash"), lit(1).alias("side")).union(
        right.select(key_hash, lit(2))
    )
    shared_hashes_df = (
        hashes_df.groupBy("hash").agg(bit_or("side").alias("sides")).filter("sides = 3")
    )
    by_word = shared_hashes_df.groupBy(_word(col("hash"), size).alias("_word"))
    bloom_filter_df = materialize(
        by_word.agg(bit_or(_bits(col("hash"))).alias("_bits"))
    )
    bits_set = (_word(key_hash, size) == col("_word")) & (
        bitwise_not("_bits").bitwiseAND(_bits(key_hash)) == 0
    )
    return lambda df: df.join(broadcast(bloom_filter_df), bits_set, "left_semi")


def _word(key_hash: Column, size: int) -> Column:
    return pmod(shiftright(key_hash, 18), lit(size))


def _bits(key_hash: Column) -> Column:
    """Return a mask of three bit positions, taken from the low 18 hash bits that ``_word`` does not use."""
    offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return first.bitwiseOR(second).bitwiseOR(third)
