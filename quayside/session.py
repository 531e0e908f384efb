"""SparkSession setup and concurrent submission of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicate rows compress so well that a skewed partition looks much smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide hot keys from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A multi-feed load generates hundreds of classes, which the next load can reuse if they stay cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Call ``apply_default_settings`` on entry and unset the applied settings on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone without overriding values that are already set."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    apply_default_settings(cloned_session, settings)
    return cloned_session


class ConcurrentActions(ThreadPoolExecutor):
    """Thread pool that submits Spark actions concurrently, so small jobs do not leave the cluster idle."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark

    def start(self, action: Callable[..., Result], *args: Any) -> Future[Result]:
        """Submit ``action`` in the caller's job group and scratch scope. It may wait for earlier actions."""
        return self.submit(
            copy_context().run, inheritable_thread_target(self._spark)(action), *args
        )


class CancellableActions(ConcurrentActions):
    """Concurrent actions whose Spark jobs are cancelled instead of awaited if the ``with`` block raises."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._tag = f"quayside-{uuid4().hex}"
        self._started = []

    def start(self, action: Callable[..., Result], *args: Any) -> Future[Result]:
        def run_with_job_tag() -> Result:
            self._spark.sparkContext.addJobTag(self._tag)
            return action(*args)

        self._started.append(future := super().start(run_with_job_tag))
        return future

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: Any
    ) -> bool | None:
        # Cancel repeatedly: an action that is between two jobs would miss a single cancellation.
        while exc_type and wait(self._started, timeout=0.1).not_done:
            self._spark.sparkContext.cancelJobsWithTag(self._tag)
        return super().__exit__(exc_type, *exc_details)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently and return the results in input order."""
    with ConcurrentActions(spark) as pool:
        futures = [pool.start(action, item) for item in items]
        return [future.result() for future in futures]
