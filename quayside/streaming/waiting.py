"""Matching of streamed sales to late-arriving client records.

A stream-stream join would have to retain every client indefinitely, and would put all sales of a
high-volume unknown client in one task. Instead, state is kept in two store tables: the first record
of each new client, and the pending sales.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.frames import union_all
from quayside.operators.joins import lookup_join
from quayside.operators.parents import known_keys
from quayside.operators.quality import valid_records
from quayside.retail import CLIENT, SALE
from quayside.scratch import materialize
from quayside.sources.records import record_types
from quayside.sources.store import Change, Store
from quayside.streaming.runtime import read_records, start

MATCHED_SALES = "awaited_sales_matched"
ORPHAN_SALES = "awaited_sales_orphans"
PENDING_SALES = "awaited_sales_waiting"
_FIRST_CLIENT_RECORDS = "awaited_clients"
_LATEST_CLIENT_BATCH_MARK = "awaited_clients/latest_batch"

_SALE_TYPES = record_types(SALE) | SALE.types
_MATCH_TYPES = {"client_record_id": "bigint", "wait_days": "int"}


def start_late_client_matching(
    store: Store,
    sales_inbox: str,
    client_inbox: str,
    max_wait_days: int = 2,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Match each sale whose client has no active row to the first record delivered for that client.

    A sale becomes an orphan if that record arrives too late, or if the client stream advances past the
    sale's deadline. Expiry depends only on the client stream's batch dates, so either stream may run ahead.
    """
    for table in (MATCHED_SALES, ORPHAN_SALES, PENDING_SALES):
        store.declare(table, {**_SALE_TYPES, **_MATCH_TYPES})
    store.declare(
        _FIRST_CLIENT_RECORDS,
        {"id_client": "string", "client_date": "date", "client_record_id": "bigint"},
    )

    sales = valid_records(read_records(store.spark, sales_inbox, SALE), SALE)
    clients = valid_records(read_records(store.spark, client_inbox, CLIENT), CLIENT)
    combined_df = sales.unionByName(
        clients.select("record_id", "batch_date", "file_name", "id_client"), True
    )
    return [
        start(
            combined_df,
            store,
            "awaited_sales",
            lambda df: _match_sales_to_clients(store, df, max_wait_days),
            interval,
        )
    ]


def _match_sales_to_clients(
    store: Store, batch_df: DataFrame, max_wait_days: int
) -> Change:
    is_sale = col("id_vente").isNotNull()
    active_keys = known_keys(store.read(CLIENT.table), CLIENT)
    # Nearly all sales have an active client and are filtered out. All client records count toward the latest batch date.
    is_unknown = col("known_from").isNull()
    relevant_df = materialize(
        lookup_join(batch_df, active_keys, CLIENT.key).filter(is_unknown | ~is_sale),
        reader=store.spark,
    )
    batch_max_date = (
        relevant_df.filter(~is_sale).agg(F.max("batch_date").cast("string")).first()[0]
    )
    latest_client_date = max(
        filter(None, [batch_max_date, store.marks.get(_LATEST_CLIENT_BATCH_MARK)]),
        default=None,
    )

    new_clients = (
        relevant_df.filter(is_unknown & ~is_sale)
        .groupBy("id_client")
        .agg(F.min(struct("batch_date", "file_name", "record_id")).alias("first"))
        .join(store.read(_FIRST_CLIENT_RECORDS), "id_client", "left_anti")
        .selectExpr(
            "id_client",
            "first.batch_date AS client_date",
            "first.record_id AS client_record_id",
        )
    )
    new_client_parts = store.write(_FIRST_CLIENT_RECORDS, new_clients)

    pending_sales = (
        relevant_df.filter(is_sale)
        .select(*_SALE_TYPES)
        .union(store.read(PENDING_SALES).select(*_SALE_TYPES))
    )
    deadline = date_add("batch_date", max_wait_days)
    is_matched = col("client_date") <= deadline
    is_expired = (
        coalesce("client_date", lit(latest_client_date).cast("date")) > deadline
    )
    first_client_records = store.read(
        _FIRST_CLIENT_RECORDS, store.parts(_FIRST_CLIENT_RECORDS) + new_client_parts
    )
    joined_df = lookup_join(
        pending_sales, first_client_records, CLIENT.key
    ).withColumns(
        {
            "client_record_id": when(is_matched, col("client_record_id")),
            "wait_days": when(
                is_matched, greatest(datediff("client_date", "batch_date"), lit(0))
            ),
        }
    )
    sales_parts = store.route(
        joined_df,
        {MATCHED_SALES: is_matched, ORPHAN_SALES: is_expired, PENDING_SALES: lit(True)},
    )
    return Change(
        new_client_parts + sales_parts,
        store.parts(PENDING_SALES),
        {_LATEST_CLIENT_BATCH_MARK: latest_client_date},
    )


def expire_pending_sales(store: Store) -> None:
    """Move all pending sales to the orphan table. Call this once the client stream has ended permanently."""
    pending_parts = store.parts(PENDING_SALES)
    store.commit(
        Change(
            add=[replace(part, table=ORPHAN_SALES) for part in pending_parts],
            remove=pending_parts,
        )
    )


def awaited_sales(store: Store) -> DataFrame:
    """Return all matched, orphaned and pending sales. The match columns are null for unmatched sales."""
    return union_all(
        store.read(table) for table in (MATCHED_SALES, ORPHAN_SALES, PENDING_SALES)
    )
