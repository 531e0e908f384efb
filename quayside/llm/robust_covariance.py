"""Minimum covariance determinant (MCD) estimation for many groups in parallel, without sampling.

Based on Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator" (1999).
Starting from the medians, each concentration step refits a group on the closest fraction of its rows, which
lowers the determinant. Each step is a single aggregation: moments are summed into narrow distance buckets
(rings), so a task only needs a group's ring totals. Estimates are regularized by adding the identity matrix
(Boudt et al., 2020), which handles features that are constant within a group; scale the points accordingly.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, floor, least, lit, log2

from quayside.llm.words import to_list_array
from quayside.operators.hot_keys import find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.scratch import materialize

_RINGS_PER_DOUBLING, _LAST_RING = 8, 127
_MAX_ITERATIONS = 30
# Stop iterating when no group's log determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_LEVEL = 0.975
_ESTIMATE_SCHEMA = "group long, rows long, centre array<double>, scatter array<double>, whitening array<double>"


def chi_squared_cdf(x: float, dimensions: int) -> float:
    """Return the probability that a standard normal vector's squared distance from the centre is below ``x``."""
    shape, half_x = dimensions / 2, x / 2
    return sum(
        exp((shape + k) * log(half_x) - half_x - lgamma(shape + k + 1))
        for k in range(int(x) + 50)
    )


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    low, high = 0.0, 100.0 + 10 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dimensions) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the ``point`` column, given the ``centre`` and ``whitening`` columns."""
    components = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in components))


def whitening_column(scatter: Column, dimensions: int) -> Column:
    def compute_whitening(scatters):
        matrices = _whitening_matrix(
            scatters.flatten().to_numpy().reshape(-1, dimensions, dimensions)
        )
        return to_list_array(
            np.arange(len(scatters) + 1) * dimensions**2, matrices.ravel()
        )

    return arrow_udf(compute_whitening, "array<double>")(scatter)


def fit_robust_estimates(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Return each group's ``rows``, ``centre`` and ``scatter``, given a bigint ``group`` and an array ``point`` column.

    Each group is fitted on the ``support`` fraction of its rows, then reweighted using all inliers under
    that fit. ``points`` is scanned once per iteration, so it should be materialized.
    """
    (hot_keys,) = find_hot_keys(points, ["group"])

    def refit(
        estimates: DataFrame, fraction: float, cutoff: float | None = None
    ) -> DataFrame:
        joined = salted_lookup(
            points, estimates.drop("scatter"), ["group"], hot_keys, "inner"
        )
        return materialize(
            _concentration_step(
                _aggregate_ring_moments(joined, dimensions),
                dimensions,
                fraction,
                cutoff,
            )
        )

    estimates = refit(materialize(_initial_estimates(points, dimensions)), support)
    for _ in range(_MAX_ITERATIONS):
        estimates = refit(estimates, support)
        if (estimates.agg(F.max("progress")).first()[0] or 0) <= _CONVERGENCE_TOLERANCE:
            break
    return refit(
        estimates,
        _REWEIGHTING_LEVEL,
        chi_squared_quantile(_REWEIGHTING_LEVEL, dimensions),
    )


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(scatter))


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Compute initial estimates from quartiles, rounding values to the nearest 0.25 to keep aggregation state small."""
    quartiles = [
        f"percentile(rint(4 * point[{i}]) / 4, array(0.25, 0.5, 0.75)) AS q{i}"
        for i in range(dimensions)
    ]
    scales = [f"1 / hypot(1, (q{i}[2] - q{i}[0]) / 1.349)" for i in range(dimensions)]
    whitening = (
        scale if i == j else "0D"
        for i, scale in enumerate(scales)
        for j in range(dimensions)
    )
    return (
        points.groupBy("group")
        .agg(*map(expr, quartiles))
        .selectExpr(
            "group",
            f"array({', '.join(f'q{i}[1]' for i in range(dimensions))}) AS centre",
            f"array({', '.join(whitening)}) AS whitening",
            "double('inf') AS log_determinant",
        )
    )


def _aggregate_ring_moments(points: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate ``moments`` per group and ring: the upper triangle of the summed outer products of (1, point)."""
    ring = least(
        floor(_RINGS_PER_DOUBLING * log2(1 + squared_distance(dimensions))),
        lit(_LAST_RING),
    )
    factors = ["1D", *(f"point[{i}]" for i in range(dimensions))]
    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(factors, 2)
    )
    return points.groupBy("group", "log_determinant", ring.alias("ring")).agg(
        expr(f"array({sums}) AS moments")
    )


def _concentration_step(
    rings: DataFrame, dimensions: int, fraction: float, cutoff: float | None
) -> DataFrame:
    """Refit each group on the closest ``fraction`` of its rows, or on all within squared distance ``cutoff`` if given."""
    # Consistency correction: truncating a normal distribution to its closest rows shrinks the covariance by this factor.
    correction = fraction / chi_squared_cdf(
        chi_squared_quantile(fraction, dimensions), dimensions + 2
    )

    def fit_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("ring")
        moments = np.array(group["moments"].to_pylist())
        counts = moments[:, 0]
        support_size = fraction * counts.sum()
        if cutoff is not None:
            within_cutoff = group[
                "ring"
            ].to_numpy() + 0.5 < _RINGS_PER_DOUBLING * np.log2(1 + cutoff)
            support_size = max(counts[within_cutoff].sum(), counts[0])
        # The ring that straddles the support boundary gets a fractional weight.
        ring_weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        upper = np.zeros((dimensions + 1, dimensions + 1))
        upper[np.triu_indices(dimensions + 1)] = ring_weights @ moments / support_size
        centre = upper[0, 1:]
        second_moments = (upper + np.triu(upper, 1).T)[1:, 1:]
        scatter = correction * (second_moments - np.outer(centre, centre)) + np.eye(
            dimensions
        )
        log_determinant = np.linalg.slogdet(scatter).logabsdet
        return pa.table(
            {
                "group": group["group"][:1],
                "rows": [int(counts.sum())],
                "centre": [centre],
                "scatter": [scatter.ravel()],
                "whitening": [_whitening_matrix(scatter).ravel()],
                "log_determinant": [log_determinant],
                "progress": [group["log_determinant"][0].as_py() - log_determinant],
            }
        )

    estimates = rings.groupBy("group").applyInArrow(
        fit_group, f"{_ESTIMATE_SCHEMA}, log_determinant double, progress double"
    )
    return estimates.hint("rebalance")
