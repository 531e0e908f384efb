"""Column expressions and DataFrame helpers for processing a corpus while preserving any extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    struct,
    translate,
    when,
    xxhash64,
)

from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.scratch import scratch_scope
from quayside.session import preferring

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Composite join key for a row. Both hashes are non-null, and together they distinguish texts that share an ID.
ROW_KEY = ["id_hash", "text_hash"]

_STEP_SETTINGS = {
    # Each step materializes its output, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z in ``text``. ``lower`` is much faster than ``translate``, but only safe for ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def row_key() -> list[Column]:
    return [
        xxhash64(value).alias(name)
        for name, value in zip(ROW_KEY, ("doc_id", text_or_empty()))
    ]


def wrap_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with a job's intermediate columns."""
    return struct("*").alias("row")


def unwrap_row(
    df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Each of the ``overrides`` replaces the column of the same name or is appended."""
    override_cols = {
        name: column.alias(name) for name, column in (overrides or {}).items()
    }
    field_names = df.schema["row"].dataType.names
    row_cols = [
        override_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in field_names
    ]
    return df.select(*row_cols, *override_cols.values())


def filter_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is in ``keys_df``, deduplicated by ID and text."""
    deduplicated_df = docs.select(wrap_row(), *row_key()).dropDuplicates(ROW_KEY)
    return unwrap_row(
        deduplicated_df.join(keys_df.select(ROW_KEY), ROW_KEY, "left_semi")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join, salting the hot keys of ``df``. It is read twice, so it should be cheap to compute."""
    (hot_keys,) = find_hot_keys(df, on)
    return salted_lookup(df, lookup_df, on, hot_keys, how)


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with shuffle file cleanup after each step and small Arrow batches."""
    with preferring(spark, _STEP_SETTINGS), scratch_scope(spark) as persist_result:
        yield persist_result
