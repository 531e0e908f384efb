"""Optimization barriers that prevent counterproductive Catalyst rewrites."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluated_once(expr: Column) -> Column:
    """Wrap ``expr`` so that Spark does not inline it into downstream filters and joins.

    The optimizer normally inlines a column's expression at every reference. That repeats expensive work, and
    the plan grows exponentially along a chain of derived columns. It does not inline through a generator.
    """
    return explode(array(expr))
