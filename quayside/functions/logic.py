"""Helpers for building and combining column predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def first_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels) if labels else lit(None).cast("string")


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality (``IS DISTINCT FROM``). Structs are compared field by field."""
    return ~left.eqNullSafe(right)
