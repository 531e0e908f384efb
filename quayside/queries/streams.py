"""Replay historical deliveries through the streaming jobs. Each job is stopped halfway and restarted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.queries.dataset import Dataset
from quayside.queries.loads import loaded_rows
from quayside.retail import CLIENT, FEEDS, SALE
from quayside.sources.store import Store
from quayside.streaming.intake import build_intake_report, start_intake
from quayside.streaming.loading import start_loading
from quayside.streaming.replay import Replay, deliver_in_batches
from quayside.streaming.runtime import await_queries
from quayside.streaming.sales import (
    DISTINCT_SALES,
    HOURLY_SALES,
    start_deduplication,
    start_hourly_totals,
)
from quayside.streaming.waiting import (
    awaited_sales,
    start_late_client_matching,
    expire_pending_sales,
)


def _replay_deliveries(
    data: Dataset,
    replays: Sequence[Replay],
    start: Callable[[Store], list[StreamingQuery]],
) -> Store:
    """Run a job once per batch of deliveries, resuming each time from only the state the previous run persisted."""
    store = data.working_store()
    for _ in deliver_in_batches(replays):
        store = Store(data.spark, store.root)
        await_queries(start(store))
    return store


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shops' files as they arrive, and report each file's record counts by defect.

    Valid records are cast to their types and passed downstream immediately. Invalid records and rejected files
    are quarantined, and no file is counted twice.
    """
    data = Dataset(spark, data_dir)
    file_replay = Replay.of_archive(data.archive(), FEEDS)
    return build_intake_report(
        _replay_deliveries(
            data,
            [file_replay],
            lambda store: start_intake(store, FEEDS, file_replay.inbox),
        )
    )


def stream_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web shop's client batches as they arrive, and return the resulting client table.

    The history matches that of nightly batch loads, regardless of how the batches are grouped.
    """
    data = Dataset(spark, data_dir)
    client_replay = Replay.of_records(data.records(CLIENT))
    return _replay_deliveries(
        data,
        [client_replay],
        lambda store: start_loading(store, CLIENT, client_replay.inbox),
    ).read(CLIENT.table)


def stream_sales_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web shop's sales batches as they arrive, and return the appended rows.

    Each new sale line is appended exactly once, and late data is never dropped.
    """
    data = Dataset(spark, data_dir)
    sales_replay = Replay.of_records(data.records(SALE))
    return loaded_rows(
        _replay_deliveries(
            data,
            [sales_replay],
            lambda store: start_loading(store, SALE, sales_replay.inbox),
        ),
        SALE.table,
        [SALE],
    )


def stream_sales_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed sales, excluding those that arrive more than thirty days late.

    Sources send duplicates both within a batch and on later days. The thirty-day threshold bounds the
    deduplication state; later sales are quarantined.
    """
    data = Dataset(spark, data_dir)
    sales_replay = Replay.of_records(data.records(SALE))
    return _replay_deliveries(
        data,
        [sales_replay],
        lambda store: start_deduplication(store, sales_replay.inbox),
    ).read(DISTINCT_SALES)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of streamed sales per hour and client type, excluding sales more than a week late.

    Sales are bucketed by event time. Clients without a current row are grouped under UNKNOWN.
    """
    data = Dataset(spark, data_dir)
    sales_replay = Replay.of_records(data.records(SALE))
    return HOURLY_SALES.read(
        _replay_deliveries(
            data,
            [sales_replay],
            lambda store: start_hourly_totals(store, sales_replay.inbox),
        )
    )


def stream_sales_await_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed sale with an unknown client to that client's first record, if it arrives within two days.

    A first purchase often arrives before its client record. Unmatched sales become orphans.
    """
    data = Dataset(spark, data_dir)
    sales_replay = Replay.of_records(data.records(SALE))
    client_replay = Replay.of_records(data.records(CLIENT))
    result_store = _replay_deliveries(
        data,
        [sales_replay, client_replay],
        lambda store: start_late_client_matching(
            store, sales_replay.inbox, client_replay.inbox
        ),
    )
    expire_pending_sales(result_store)
    return awaited_sales(result_store).select(
        "record_id", "id_client", "client_record_id", "wait_days"
    )
