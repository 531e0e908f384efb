"""Manage a store's load metadata and partition layout.

* Each feed's loaded dates and their latest load times are stored in a marker committed with the data.
* Facts, rejects and file receipts are partitioned by batch, so an entire batch can be rolled back.
* Fact records that were not appended, whether rejected or already present, go to an *unloaded* table.
* A dimension's *arrivals* table records which batch activated each key. Child records loaded later,
  after a restart or a correction, can then still be validated as of their own batch date.
* A large dimension's active rows are hash-partitioned by key, and a load rewrites only the affected parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    pmod,
    when,
    xxhash64,
)

from quayside.frames import size_in_bytes
from quayside.operators.lineage import stamp
from quayside.operators.merge import is_appended
from quayside.operators.rejects import REJECT_TABLE, REJECT_TYPES
from quayside.outcomes import NEW
from quayside.plans.deliveries import (
    RECEIPT_TYPES,
    RECEIPTS_TABLE,
    Receipt,
    read_receipts,
)
from quayside.sources.store import Change, Part, Store
from quayside.spec import FeedSpec

# Expired dimension rows are immutable. They are stored in separate parts so loads never read or rewrite them.
_EXPIRED = "active_0"

PART_BYTES_SETTING = "spark.quayside.partBytes"
DEFAULT_PART_BYTES = 2**28
# Number of hash slots for keys. A part labelled "active_1_3of8" holds the keys where slot % 8 == 3.
_KEY_SLOTS = 4096


def get_table_schemas(feeds: Sequence[FeedSpec]) -> dict[str, dict[str, str]]:
    """Return the schemas of the feeds' tables and the reject log."""
    return {
        **{spec.table: spec.table_types for spec in feeds},
        REJECT_TABLE: REJECT_TYPES,
    }


def arrivals_table(spec: FeedSpec) -> str:
    return f"arrivals_{spec.name.lower()}"


def unloaded_table(spec: FeedSpec) -> str:
    return f"unloaded_{spec.name.lower()}"


def auxiliary_table(spec: FeedSpec) -> str:
    """Return the name of a dimension's arrivals table or a fact's unloaded table."""
    return arrivals_table(spec) if spec.is_dimension else unloaded_table(spec)


def read_arrivals(store: Store, spec: FeedSpec, dates: Iterable[date]) -> DataFrame:
    """Read the dimension keys activated by the given batches, each with its ``batch_date``."""
    types = {
        **{column: spec.types[column] for column in spec.key},
        "batch_date": "date",
    }
    return store.read_parts(
        batch_parts(store, arrivals_table(spec), spec, dates), types
    )


def write_arrivals(store: Store, spec: FeedSpec, judged: DataFrame) -> list[Part]:
    new_keys = judged.filter(col("outcome") == NEW).select(*spec.key, "batch_date")
    return write_by_batch(
        store, arrivals_table(spec), spec, new_keys, col("batch_date")
    )


def load_times(store: Store, spec: FeedSpec) -> dict[date, datetime]:
    """Map each loaded date to its load time, which is midnight unless some of its data arrived late."""
    marker = store.marks.get(f"loaded/{spec.name}", {})
    return {
        date.fromisoformat(day): datetime.fromisoformat(load_time)
        for day, load_time in marker.items()
    }


def loaded_dates(store: Store, spec: FeedSpec) -> set[date]:
    return set(load_times(store, spec))


def build_load_marker(
    spec: FeedSpec, times: Mapping[date, datetime]
) -> dict[str, dict[str, str]]:
    return {
        f"loaded/{spec.name}": {
            day.isoformat(): times[day].isoformat() for day in sorted(times)
        }
    }


def receipts(
    store: Store, feeds: Iterable[FeedSpec], dates: Collection[date]
) -> list[Receipt]:
    """Return the receipts of the files loaded for the given feeds and dates."""
    parts = [
        part
        for spec in feeds
        for part in batch_parts(store, RECEIPTS_TABLE, spec, dates)
    ]
    return read_receipts(store.read_parts(parts, RECEIPT_TYPES)) if parts else []


def write_receipts(store: Store, rows: DataFrame) -> list[Part]:
    return store.write(RECEIPTS_TABLE, rows, by=concat_ws("_", "feed", "batch_date"))


def write_rejects(store: Store, spec: FeedSpec, rows: DataFrame) -> list[Part]:
    return write_by_batch(store, REJECT_TABLE, spec, rows, col("dt_rejet"))


def batch_label(spec: FeedSpec, day: date) -> str:
    return f"{spec.name}_{day.isoformat()}"


def write_by_batch(
    store: Store, table: str, spec: FeedSpec, rows: DataFrame, date_col: Column
) -> list[Part]:
    """Write one part per batch of the feed. ``date_col`` is each row's batch date or load time."""
    return store.write(table, rows, by=date_col.cast("date"), prefix=f"{spec.name}_")


def write_facts(
    store: Store, spec: FeedSpec, judged: DataFrame
) -> tuple[list[Part], DataFrame]:
    """Write classified fact records by batch, and return the parts and the records read back from them.

    New records go directly into fact table parts, so most of the data is written only once.
    """
    routes = {spec.table: col("outcome") == NEW, unloaded_table(spec): lit(True)}
    store.declare(unloaded_table(spec), {**spec.table_types, "outcome": "string"})
    parts = store.route(
        stamp(judged, spec), routes, by=col("batch_date"), prefix=f"{spec.name}_"
    )
    return parts, store.read_parts(parts, dict(judged.dtypes))


def batch_parts(
    store: Store, table: str, spec: FeedSpec, dates: Iterable[date]
) -> list[Part]:
    return store.parts(table, labels=[batch_label(spec, day) for day in dates])


def loaded_parts(store: Store, table: str, feeds: Iterable[FeedSpec]) -> list[Part]:
    """Return the parts added to a table by the feeds' loads, excluding its initial parts."""
    return [
        part
        for spec in feeds
        for part in batch_parts(store, table, spec, loaded_dates(store, spec))
    ]


def get_batch_exclusive_parts(
    store: Store, spec: FeedSpec, dates: Iterable[date]
) -> list[Part]:
    """Return all parts that contain only rows from the given batches."""
    dates = list(dates)
    tables = (spec.table, REJECT_TABLE, auxiliary_table(spec), RECEIPTS_TABLE)
    return [part for table in tables for part in batch_parts(store, table, spec, dates)]


def write_table(store: Store, spec: FeedSpec, rows: DataFrame) -> list[Part]:
    """Write rows partitioned as loads expect: dimensions by active flag and key hash, facts by loaded batch."""
    if spec.is_dimension:
        return _write_dimension(store, spec, rows)
    if not (dates := loaded_dates(store, spec)):
        return store.write(spec.table, rows)
    in_loaded_batch = col("dt_insertion").isin(
        [lit(day).cast("timestamp_ntz") for day in dates]
    )
    return write_by_batch(
        store, spec.table, spec, rows, when(in_loaded_batch, col("dt_insertion"))
    )


def rewrite_table(store: Store, spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """Overwrite the feed's table with ``rows`` and read them back, including any extra columns."""
    parts = write_table(store, spec, rows)
    store.commit(Change(add=parts, remove=store.parts(spec.table)))
    return store.read_parts(parts, dict(rows.dtypes))


def live_parts(store: Store, spec: FeedSpec) -> list[Part]:
    """Return the parts of the feed's table that a load must read, skipping expired parts."""
    return [part for part in store.parts(spec.table) if part.label != _EXPIRED]


def write_and_collect_slots(
    judged: DataFrame, spec: FeedSpec, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, list[int]]:
    """Return the result of ``write`` and the hash slots of keys with a new version, observed during the write."""
    observation = Observation()
    written = write(
        judged.observe(
            observation, collect_set(when(is_appended(), _slot(spec))).alias("slots")
        )
    )
    return written, list(observation.get.get("slots") or [])


def get_parts_for_slots(
    store: Store, spec: FeedSpec, slots: Collection[int]
) -> list[Part]:
    """Return the dimension parts that may contain active rows in the given hash slots."""

    def is_affected(part: Part) -> bool:
        shard_match = re.fullmatch(r"active_1_(\d+)of(\d+)", part.label)
        return not shard_match or any(
            slot % int(shard_match[2]) == int(shard_match[1]) for slot in slots
        )

    return list(filter(is_affected, live_parts(store, spec)))


def _slot(spec: FeedSpec) -> Column:
    return pmod(xxhash64(*spec.key), _KEY_SLOTS)


def _write_dimension(store: Store, spec: FeedSpec, rows: DataFrame) -> list[Part]:
    part_bytes = int(store.spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))
    num_full_parts = (
        size_in_bytes(store.read(spec.table, live_parts(store, spec))) // part_bytes
    )
    num_shards = min(2 ** num_full_parts.bit_length(), _KEY_SLOTS)
    shard_label = concat(lit("1_"), _slot(spec) % num_shards, lit(f"of{num_shards}"))
    label = when(col("bl_ligne_active") == 0, "0").otherwise(shard_label)
    # Rebalance by label; otherwise every task would write a file to every part.
    rebalanced = (
        rows.withColumn("_label", label).hint("rebalance", "_label").drop("_label")
        if num_shards > 1
        else rows
    )
    return store.write(spec.table, rebalanced, by=label, prefix="active_")
