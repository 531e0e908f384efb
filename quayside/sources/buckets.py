"""Parquet datasets bucketed by all columns or by a single key.

Spark stores bucketing metadata only in its catalog. The tables created here are external and short-lived,
so dropping one deletes no files and the catalog does not need to persist beyond the session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import ddl

MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, folder: str, buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by all columns, with one file per bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(buckets, *df.columns)
            .write.bucketBy(buckets, df.columns)
            .sortBy(df.columns)
        )
        writer.saveAsTable(table_name, "parquet", path=folder)


@contextmanager
def bucketed_table(
    spark: SparkSession,
    home: str,
    folders: Sequence[str],
    types: Mapping[str, str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Yield ``write_bucketed`` outputs under ``home`` as one table for shuffle-free joins and aggregations."""
    with _temp_table_name(spark) as table_name:
        columns = ", ".join(f"`{column}`" for column in types)
        spark.sql(
            f"""CREATE TABLE {table_name} ({ddl(types)}, _folder int) USING parquet PARTITIONED BY (_folder)
                CLUSTERED BY ({columns}) INTO {buckets} BUCKETS LOCATION {_quote_literal(home)}"""
        )
        if folders:
            partitions = (
                f"PARTITION (_folder = {i}) LOCATION {_quote_literal(folder)}"
                for i, folder in enumerate(folders)
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partitions)}")
        yield spark.table(table_name).drop("_folder")


def save_as_bucketed_table(
    dfs: Sequence[DataFrame], folder: str, join_key: str, buckets: int
) -> DataFrame:
    """Append each DataFrame to a new bucketed table that can be joined on ``join_key`` without being shuffled."""
    spark = dfs[0].sparkSession
    # Treat the path as a literal, not a glob pattern.
    options = {"path": folder, "__globPaths__": "false"}
    with _temp_table_name(spark) as table_name:
        for df in dfs:
            df.write.bucketBy(buckets, join_key).saveAsTable(
                table_name, "parquet", "append", **options
            )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"quayside_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
