"""Convert accepted records to table rows with lineage columns for their source and load time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from quayside.frames import conform_to_schema
from quayside.spec import FeedSpec


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def wall_clock_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def stamp(
    records: DataFrame,
    spec: FeedSpec,
    load_times: Mapping[date, datetime] | None = None,
) -> DataFrame:
    """Add the lineage columns defined by the feed's table. Dimension rows are initially active.

    The load time defaults to midnight on the batch date so that loads are reproducible.
    """
    overrides = {
        day: ts for day, ts in (load_times or {}).items() if ts != midnight(day)
    }
    override_exprs = [
        when(col("batch_date") == day, wall_clock_literal(ts))
        for day, ts in overrides.items()
    ]
    lineage = {
        "lb_nom_fichier": col("file_name"),
        "dt_insertion": coalesce(
            *override_exprs, col("batch_date").cast("timestamp_ntz")
        ),
        "bl_ligne_active": lit(1),
        "lb_job_name": lit(spec.name),
    }
    return records.withColumns(
        {
            column: value
            for column, value in lineage.items()
            if column in spec.table_types
        }
    )


def to_table_rows(
    records: DataFrame,
    spec: FeedSpec,
    load_times: Mapping[date, datetime] | None = None,
) -> DataFrame:
    """Add lineage columns to typed records and conform them to the feed's table schema."""
    return conform_to_schema(stamp(records, spec, load_times), spec.table_types)
