"""Small helpers for building and shaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_FILE_BYTES, _ROW_BYTES = 4096, 20


def ddl(schema: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, followed by the passthrough columns in ``keep``."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()),
        *keep,
    )


def require_same_types(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> None:
    """Check that column types match before a hash comparison, as equal values of different types hash differently."""
    left_types = dict(left_df.dtypes)
    right_types = dict(right_df.dtypes)
    if mismatched_columns := [
        column for column in columns if left_types[column] != right_types[column]
    ]:
        raise TypeError(
            f"the columns {mismatched_columns} must have the same types on both sides"
        )


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def local_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small metadata DataFrame from local rows. Uses Arrow to avoid starting Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    return conform_to_schema(
        spark.createDataFrame(pa.table(dict(zip(schema, zip(*rows))))), schema
    )


def size_in_bytes(df: DataFrame) -> int:
    """Return a table's file size from plan statistics, without running a job. Very large if the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count from the total file size, minus a fixed per-file overhead."""
    return (
        max(size_in_bytes(df) - _FILE_BYTES * len(df._jdf.inputFiles()), 0)
        // _ROW_BYTES
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
