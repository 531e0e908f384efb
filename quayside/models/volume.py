"""Forecast the row count of a nightly load."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    weekday,
)

from quayside.scratch import materialize

# Series length at which the slope is shrunk by half. Its variance falls with the cube of the series length.
_WEIGHT_HALF_LIFE_DAYS = 42

_FIT_ITERATIONS = 4
# The trend is about 1 in the middle of the series. Dividing by a value near 0 would amplify the noise.
_MIN_TREND = 0.1


def daily_volumes(table: DataFrame) -> DataFrame:
    """Count ``actual_rows`` for every ``load_date`` in the table's date range, filling missing dates with zero."""
    counts = table.groupBy(col("dt_insertion").cast("date").alias("load_date")).agg(
        count("*").alias("actual_rows")
    )
    date_range = counts.agg(
        sequence(F.min("load_date"), F.max("load_date")).alias("dates")
    )
    return (
        date_range.select(explode("dates").alias("load_date"))
        .join(counts, "load_date", "left")
        .fillna(0)
    )


@dataclass(frozen=True)
class VolumeModel:
    """A linear trend equal to ``level`` at ``origin``, multiplied by a seasonal factor per weekday (Monday first)."""

    origin: date
    level: float
    daily_growth: float
    weekday_factors: tuple[float, ...]

    def expected_rows(self, day: Column) -> Column:
        trend = self.level + self.daily_growth * datediff(day, lit(self.origin))
        return greatest(trend * lit(list(self.weekday_factors))[weekday(day)], lit(0.0))


def fit_volume_model(volumes: dict[date, int]) -> VolumeModel:
    """Fit the model to the row counts of consecutive days, already aggregated by Spark.

    Every estimate is a median, so outliers such as a missed load, its catch-up or a two-week promotion
    stand out against the forecast without distorting it. The weekday factors and the trend are
    fitted alternately, each after dividing out the other.
    """
    origin = max(volumes)
    days = np.array([(day - origin).days for day in sorted(volumes)])
    row_counts = np.array([volumes[day] for day in sorted(volumes)], dtype=float)
    weekdays = (days + origin.weekday()) % 7

    level, growth = 1.0, 0.0
    for _ in range(_FIT_ITERATIONS):
        detrended = row_counts / np.maximum(level + growth * days, _MIN_TREND)
        factors = np.array(
            [
                np.median(detrended[weekdays == d] if d in weekdays else detrended)
                for d in range(7)
            ]
        )
        active_mask = factors[weekdays] > 0
        if not active_mask.any():
            break
        deseasonalized = row_counts[active_mask] / factors[weekdays[active_mask]]
        growth = _median_slope(days[active_mask], deseasonalized) / (
            1 + (_WEIGHT_HALF_LIFE_DAYS / len(row_counts)) ** 3
        )
        level = float(np.median(deseasonalized - growth * days[active_mask]))
    return VolumeModel(origin, level, growth, tuple(factors.tolist()))


def _median_slope(days: np.ndarray, values: np.ndarray) -> float:
    """Return the median slope between points half the series apart, or 0 for a single point."""
    if not (half := len(days) // 2):
        return 0.0
    return float(
        np.median((values[-half:] - values[:half]) / (days[-half:] - days[:half]))
    )


def backtest(table: DataFrame, holdout_days: int) -> DataFrame:
    """Return the volumes of the last ``holdout_days``, with ``expected_rows`` forecast from earlier days only."""
    volumes = materialize(daily_volumes(table))
    training = dict(sorted(volumes.collect())[:-holdout_days])
    if not training:
        return volumes.limit(0).withColumn("expected_rows", lit(0.0))
    model = fit_volume_model(training)
    holdout = volumes.filter(col("load_date") > model.origin)
    return holdout.withColumn("expected_rows", model.expected_rows(col("load_date")))
