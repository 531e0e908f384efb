"""Look up built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    comparisons,
    estimates,
    exchange,
    inspection,
    loads,
    recovery,
    rejects,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]


def get_builtin_jobs() -> dict[str, Job]:
    return {
        name: function
        for module in (
            loads,
            recovery,
            inspection,
            comparisons,
            rejects,
            tables,
            exchange,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
