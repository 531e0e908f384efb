"""Load deliveries into a store.

Each feed's pending data is read in one pass, and its rows, rejects and file receipts are committed
atomically. A run can therefore be interrupted and restarted at any point, and a file that is
submitted twice is loaded once.

Data is *late* if its batch date or a later one has already been loaded. It is merged into the current
tables as a separate batch, so the last write wins, and its versions get a load time reflecting that order.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.frames import union_all
from quayside.operators import merge
from quayside.operators.history import roll_back
from quayside.operators.lineage import midnight
from quayside.operators.parents import KnownKeys, known_keys
from quayside.plans import fact_keys, ledger
from quayside.plans.deliveries import (
    Delivery,
    PendingFiles,
    get_pending_delivery,
    receipt_rows,
)
from quayside.scratch import materialize, scratch_scope
from quayside.session import ConcurrentActions, CancellableActions, map_concurrently
from quayside.sources.files import list_expected_dates
from quayside.sources.store import Change, Part, Store
from quayside.spec import FeedSpec, validate_load_order

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoad:
    """The result of loading one delivery. ``records`` holds its typed records, each with its ``outcome``."""

    spec: FeedSpec
    dates: Sequence[date]
    records: DataFrame
    seconds: float


@dataclass(frozen=True)
class LoadRun:
    """The results for feeds that had pending data and, for file loads, the validation status of each file.

    Dimension records are backed by a scratch table. Load within a ``scratch_scope`` to free it afterwards.
    """

    feeds: Sequence[FeedLoad]
    files: DataFrame | None
    seconds: float


def load_files(
    store: Store,
    root: str,
    feeds: Sequence[FeedSpec],
    first: date | None = None,
    last: date | None = None,
    replace: bool = False,
) -> LoadRun:
    """Load the feeds' files from the dated folders under ``root``. List parents before their children.

    Previously loaded files are skipped, and a file modified since it was loaded is an error. With
    ``replace``, the batches are rolled back and reloaded.
    """
    validate_load_order(feeds)
    start_time = time.monotonic()
    if not (dates := list_expected_dates(store.spark, root, first, last)):
        log.warning("no dated folder to load under %s", root)
    with scratch_scope(store.spark) as materialize_outer, ConcurrentActions(
        store.spark
    ) as actions:
        files = PendingFiles(
            store.spark,
            root,
            feeds,
            dates,
            [] if replace else ledger.receipts(store, feeds, dates),
        )
        report_future = actions.start(files.report, store)
        loads = _Loader(store, materialize_outer, replace).load(files.deliveries())
        report_future.result()
    return LoadRun(loads, files.verdicts, time.monotonic() - start_time)


def load_date_by_date(
    store: Store,
    root: str,
    feeds: Sequence[FeedSpec],
    first: date | None = None,
    last: date | None = None,
) -> LoadRun:
    """Run ``load_files`` once per date. This is slower, but times each batch separately."""
    runs = [
        load_files(store, root, feeds, day, day)
        for day in list_expected_dates(store.spark, root, first, last)
    ]
    files = union_all(run.files for run in runs) if runs else None
    return LoadRun(
        [load for run in runs for load in run.feeds],
        files,
        sum(run.seconds for run in runs),
    )


def load_records(
    store: Store,
    tables: Mapping[FeedSpec, DataFrame],
    origin: str,
    replace: bool = False,
    latest_only: bool = False,
) -> LoadRun:
    """Load feeds from DataFrames, with the same semantics as ``load_files``. A file may arrive in several chunks.

    ``origin`` is recorded as the source folder in the reject log. With ``latest_only``, only the
    latest delivered state of each dimension key is loaded.
    """
    validate_load_order(list(tables))
    start_time = time.monotonic()

    def get_delivery(spec: FeedSpec) -> Delivery | None:
        return get_pending_delivery(
            spec,
            tables[spec],
            origin,
            partial(ledger.receipts, store, [] if replace else [spec]),
        )

    with scratch_scope(store.spark) as materialize_outer:
        deliveries = filter(None, map_concurrently(store.spark, get_delivery, tables))
        loads = _Loader(store, materialize_outer, replace, latest_only).load(deliveries)
    return LoadRun(loads, None, time.monotonic() - start_time)


def get_known_parent_keys(
    store: Store,
    spec: FeedSpec,
    classified: Mapping[str, DataFrame],
    since: date = date.min,
) -> dict[str, DataFrame]:
    """Return each parent's known keys, from the store and from its accepted ``classified`` records.

    Keys are dated for batches from ``since`` on. Key arrivals are only needed for batches older than a parent's latest.
    """
    parent_keys = {}
    for parent in spec.parents:
        incoming = (
            [merge.accepted(classified[parent.name])]
            if parent.name in classified
            else []
        )
        later_dates = [day for day in ledger.loaded_dates(store, parent) if day > since]
        arrivals = (
            ledger.read_arrivals(store, parent, later_dates) if later_dates else None
        )
        parent_df = store.read(parent.table, ledger.live_parts(store, parent))
        parent_keys[parent.name] = known_keys(
            parent_df, parent, *incoming, arrivals=arrivals
        )
    return parent_keys


@dataclass(frozen=True)
class _Merge:
    """A delivery's classified records (``judged``) and a callback that writes the resulting table changes."""

    judged: DataFrame
    write_table: Callable[[], Change]
    started: float


class _Loader:
    """Executes a single load run. ``keep`` materializes the scratch tables that must outlive the run."""

    def __init__(
        self,
        store: Store,
        keep: Callable[[DataFrame], DataFrame],
        replace: bool,
        latest_only: bool = False,
    ):
        self._store = store
        self._keep = keep
        self._replace = replace
        self._latest_only = latest_only
        # Merges read from this snapshot to isolate them from other feeds' commits.
        self._before = Store(store.spark, store.root)

    def load(self, deliveries: Iterable[Delivery]) -> list[FeedLoad]:
        """Load deliveries, which must be ordered parents first.

        A child depends only on its parents' classified records, not their written tables, so feeds are
        processed concurrently. They are committed in order, so a failed feed cancels the feeds after it.
        """
        store = self._store
        timed_deliveries = [
            (delivery, self._load_times(delivery)) for delivery in deliveries
        ]
        if not timed_deliveries:
            return []
        merge_futures: dict[str, Future[_Merge]] = {}
        write_futures, loads = [], []
        with CancellableActions(store.spark) as actions:
            receipts_future = actions.start(
                ledger.write_receipts,
                store,
                receipt_rows(store.spark, timed_deliveries),
            )
            for delivery, load_times in timed_deliveries:
                spec = delivery.spec
                parents = {
                    parent.name: merge_futures[parent.name]
                    for parent in spec.parents
                    if parent.name in merge_futures
                }
                merge_futures[spec.name] = actions.start(
                    self._judge, delivery, load_times, parents
                )
                write_futures.append(
                    actions.start(self._write, delivery, merge_futures[spec.name])
                )
            for (delivery, load_times), write_future in zip(
                timed_deliveries, write_futures
            ):
                spec, (load, changes) = delivery.spec, write_future.result()
                labels = {ledger.batch_label(spec, day) for day in delivery.dates}
                receipt_parts = [
                    part for part in receipts_future.result() if part.label in labels
                ]
                marks = ledger.build_load_marker(
                    spec, ledger.load_times(store, spec) | load_times
                )
                store.commit(*changes, Change(add=receipt_parts, marks=marks))
                log.info(
                    "%s: loaded %d batches in %.1f s",
                    spec.name,
                    len(load.dates),
                    load.seconds,
                )
                loads.append(load)
        return loads

    def _replaced(self, delivery: Delivery) -> set[date]:
        return (
            ledger.loaded_dates(self._before, delivery.spec) & set(delivery.dates)
            if self._replace
            else set()
        )

    def _load_times(self, delivery: Delivery) -> dict[date, datetime]:
        spec = delivery.spec
        start = midnight(delivery.dates[0])
        replaced_dates = self._replaced(delivery)
        retained = {
            day: ts
            for day, ts in ledger.load_times(self._before, spec).items()
            if day not in replaced_dates
        }
        if not (later := sorted(day for day, ts in retained.items() if ts >= start)):
            return delivery.load_times(None)
        if replaced_dates:
            raise ValueError(
                f"{spec.name}: the batches from {later[0]} on build on {start:%F}; replace them with it"
            )
        log.warning(
            "%s: the batch of %s is late, and meets the table as it stands",
            spec.name,
            start.date(),
        )
        stored = self._before.read(spec.table, ledger.live_parts(self._before, spec))
        last_insert_time = (
            stored.selectExpr("max(dt_insertion)").first()[0]
            if spec.is_dimension
            else None
        )
        return delivery.load_times(max(last_insert_time or start, *retained.values()))

    def _judge(
        self,
        delivery: Delivery,
        load_times: Mapping[date, datetime],
        parents: Mapping[str, Future],
    ) -> _Merge:
        classified_parents = {
            name: future.result().judged for name, future in parents.items()
        }
        start_time = time.monotonic()
        # Late batches are checked against all stored parent keys; others against the keys known as of their date.
        since = min(
            (day for day, ts in load_times.items() if ts == midnight(day)),
            default=date.max,
        )
        parent_keys = get_known_parent_keys(
            self._before, delivery.spec, classified_parents, since
        )
        if delivery.spec.is_dimension:
            return _Merge(
                *self._judge_versions(delivery, parent_keys, load_times), start_time
            )
        return _Merge(*self._judge_facts(delivery, parent_keys), start_time)

    def _judge_versions(
        self,
        delivery: Delivery,
        parent_keys: KnownKeys,
        load_times: Mapping[date, datetime],
    ) -> tuple[DataFrame, Callable[[], Change]]:
        spec, snapshot = delivery.spec, self._before
        stored = snapshot.read(spec.table, ledger.live_parts(snapshot, spec))
        if replaced_dates := self._replaced(delivery):
            rolled_back = roll_back(
                snapshot.read(spec.table), spec, midnight(min(replaced_dates))
            )
            # Keys reactivated by the replaced batches were inactive before them.
            reactivated_keys = (
                ledger.read_arrivals(snapshot, spec, replaced_dates)
                .select(*spec.key)
                .distinct()
            )
            stored = materialize(
                merge.expire_versions(rolled_back, spec, reactivated_keys)
            )
        outcomes = merge.classify_records(
            delivery.records,
            spec,
            parent_keys,
            stored,
            delivery.size,
            self._latest_only,
        )
        classified, slots = ledger.write_and_collect_slots(outcomes, spec, self._keep)

        def write_table() -> Change:
            if not slots and not replaced_dates:
                return Change()
            affected_parts = (
                snapshot.parts(spec.table)
                if replaced_dates
                else ledger.get_parts_for_slots(snapshot, spec, slots)
            )
            merged = merge.append_versions(
                stored if replaced_dates else snapshot.read(spec.table, affected_parts),
                spec,
                classified,
                load_times,
            )
            with ConcurrentActions(snapshot.spark) as actions:
                arrivals_future = actions.start(
                    ledger.write_arrivals, self._store, spec, classified
                )
                return Change(
                    ledger.write_table(self._store, spec, merged)
                    + arrivals_future.result(),
                    affected_parts,
                )

        return classified, write_table

    def _judge_facts(
        self, delivery: Delivery, parent_keys: KnownKeys
    ) -> tuple[DataFrame, Callable[[], Change]]:
        spec, store = delivery.spec, self._store
        replaced_parts = ledger.get_batch_exclusive_parts(
            self._before, spec, self._replaced(delivery)
        )
        live_parts = [
            part
            for part in self._before.parts(spec.table)
            if part not in replaced_parts
        ]

        def classify_and_write(
            stored: DataFrame, buckets: int | None = None
        ) -> tuple[list[Part], DataFrame]:
            outcomes = merge.classify_records(
                delivery.records,
                spec,
                parent_keys,
                stored,
                delivery.size,
                buckets=buckets,
            )
            return ledger.write_facts(store, spec, outcomes)

        if merge.can_prefilter(delivery.size):
            new_parts, classified = classify_and_write(
                store.read(spec.table, live_parts)
            )
            return classified, lambda: Change(new_parts)
        with fact_keys.stored_keys(store, spec, live_parts) as (keys, buckets):
            new_parts, classified = classify_and_write(keys, buckets)
        fact_parts = [part for part in new_parts if part.table == spec.table]
        return classified, lambda: Change(
            new_parts + fact_keys.write_keys(store, spec, fact_parts)
        )

    def _write(
        self, delivery: Delivery, merge_future: Future[_Merge]
    ) -> tuple[FeedLoad, list[Change]]:
        """Write the remaining table changes and the rejects for the classified records, without committing."""
        spec = delivery.spec
        merge_result = merge_future.result()
        with ConcurrentActions(self._store.spark) as actions:
            table_future = actions.start(merge_result.write_table)
            reject_parts = ledger.write_rejects(
                self._store, spec, delivery.rejects(merge_result.judged)
            )
        changes = [
            table_future.result(),
            Change(
                reject_parts,
                ledger.get_batch_exclusive_parts(
                    self._before, spec, self._replaced(delivery)
                ),
            ),
        ]
        return (
            FeedLoad(
                spec,
                delivery.dates,
                merge_result.judged,
                time.monotonic() - merge_result.started,
            ),
            changes,
        )
