"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives the executors that made it, cuts the lineage, and gives later steps column
pruning and a true size to choose their joins by.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.filesystem import FileSystem, glob_escape

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback for local sessions with no checkpoint directory. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="quayside-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def step_folder(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, cleaned up with the current ``scratch_scope``, if any."""
    return f"{_scope_folder.get() or _shared_folder(spark)}/step-{uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed only once.

    ``reader`` is the session used to read the result. It defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    folder = step_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(glob_escape(folder))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that ``materialize`` wrote inside the block.

    Yields a variant of ``materialize`` for tables that must outlive the block.
    """
    shared_folder = _shared_folder(spark)
    outer_context = copy_context()
    with FileSystem(spark, shared_folder).temporary_folder(
        f"{shared_folder}/scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield lambda rows: outer_context.copy().run(materialize, rows)
        finally:
            _scope_folder.reset(token)
