"""Maintain a bucketed table of fact keys so that large loads shuffle only incoming data, not the history.

Each key table part is labelled with the fact table parts it covers. Other writers can therefore append
to or rewrite the fact table without updating the key table: the next large load drops the keys of
removed parts and adds those of new parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from hashlib import sha256

from pyspark.sql import DataFrame

from quayside.operators.grouping import hashed_keys
from quayside.sources.buckets import MAX_BUCKETS, bucketed_table, write_bucketed
from quayside.sources.store import Change, Part, Store
from quayside.spec import FeedSpec


def keys_table(spec: FeedSpec) -> str:
    return f"keys_{spec.name.lower()}"


@contextmanager
def stored_keys(
    store: Store, spec: FeedSpec, facts: Sequence[Part]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the keys of the given fact table parts and the bucket count. The keys are valid only in this context.

    The bucket count is fixed on first use to the session's shuffle partition count, capped at ``MAX_BUCKETS``.
    """
    if _buckets_marker_key(spec) not in store.marks:
        num_partitions = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        store.commit(
            Change(marks={_buckets_marker_key(spec): min(num_partitions, MAX_BUCKETS)})
        )
    requested = {_hash_part_path(part): part for part in facts}
    source_hashes = {
        part: set(part.label.split()) for part in store.parts(keys_table(spec))
    }
    stale = [
        part for part, hashes in source_hashes.items() if not hashes <= requested.keys()
    ]
    covered = {
        path_hash
        for part, hashes in source_hashes.items()
        if part not in stale
        for path_hash in hashes
    }
    added = write_keys(
        store,
        spec,
        [part for path_hash, part in requested.items() if path_hash not in covered],
    )
    if added or stale:
        store.commit(Change(added, stale))

    folders = [store.location(part) for part in store.parts(keys_table(spec))]
    types = dict(hashed_keys(store.read(spec.table, []), spec.key).dtypes)
    num_buckets = store.marks[_buckets_marker_key(spec)]
    with bucketed_table(
        store.spark, f"{store.root}/{keys_table(spec)}", folders, types, num_buckets
    ) as keys:
        yield keys, num_buckets


def write_keys(store: Store, spec: FeedSpec, facts: Sequence[Part]) -> list[Part]:
    """Write the distinct keys of the given fact table parts. The caller must commit the returned parts."""
    if not facts:
        return []
    keys = hashed_keys(store.read(spec.table, facts), spec.key).distinct()
    part = store.new_part(
        keys_table(spec), dict(keys.dtypes), " ".join(map(_hash_part_path, facts))
    )
    write_bucketed(keys, store.location(part), store.marks[_buckets_marker_key(spec)])
    return [part]


def _buckets_marker_key(spec: FeedSpec) -> str:
    return f"buckets/{spec.name}"


def _hash_part_path(part: Part) -> str:
    return sha256(part.path.encode()).hexdigest()[:16]
