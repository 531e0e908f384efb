"""Batch-level helpers for incoming records: ordering columns and hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.operators.hot_keys import HotKeys, find_hot_keys, get_max_group_rows
from quayside.operators.quality import cast_to_schema
from quayside.spec import FeedSpec


def delivery_order(records: DataFrame) -> list[str]:
    """Return the columns that order and uniquely identify the records within a batch."""
    return ["file_name", "num_ligne" if "num_ligne" in records.columns else "record_id"]


def find_hot_record_keys(
    records: DataFrame, spec: FeedSpec, record_count: int | None = None
) -> dict[str, HotKeys]:
    """Find the hot values of the feed's key and of each parent key in incoming records, keyed by feed name.

    The records are not scanned if ``record_count`` is given and is small.
    """
    keys = {feed.name: feed.key for feed in (spec, *spec.parents)}
    if record_count is not None and record_count <= get_max_group_rows(
        records.sparkSession
    ):
        return {name: HotKeys(key) for name, key in keys.items()}
    identity = ["batch_date", *delivery_order(records)]
    return dict(
        zip(
            keys,
            find_hot_keys(
                cast_to_schema(records, spec), *keys.values(), identity=identity
            ),
        )
    )
