"""Stateful streaming jobs for sales.

Lateness is measured against each sale's own batch date. Point-of-sale clock skew produces sales dated
far in the future. These must never advance the watermark, or all other sales would count as late.

Spark silently drops rows behind the watermark. Every record therefore also bypasses the stateful operator,
and is quarantined if it is invalid, too late, or from a day whose state may already have been evicted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.money import revenue
from quayside.operators.history import get_current_rows
from quayside.operators.quality import text_column, validate
from quayside.plans.totals import SummaryTable
from quayside.plans.warehouse import SALES_MEASURES, UNKNOWN
from quayside.retail import CLIENT, SALE
from quayside.scratch import materialize
from quayside.sources.records import record_types
from quayside.sources.store import Change, Store
from quayside.streaming.runtime import deduplicate_stream, read_records, start

TOO_LATE = "TOO_LATE"
OUT_OF_ORDER = "OUT_OF_ORDER"

_DAY_SECONDS = 86_400

DISTINCT_SALES = "distinct_sales"
HOURLY_SALES = SummaryTable(
    "hourly_sales",
    {"hour_start": "timestamp_ntz", "cd_type_client": "string"},
    SALES_MEASURES,
)


def quarantine_table_name(output_table: str) -> str:
    return f"{output_table}_quarantine"


def _read_validated_sales(store: Store, inbox: str, max_delay_days: int) -> DataFrame:
    """Read and validate the sales stream, flagging late records in the ``defect`` column."""
    is_too_late = datediff("batch_date", col("dt_vente").cast("date")) > max_delay_days
    sales = validate(read_records(store.spark, inbox, SALE), SALE)
    return sales.withColumn("defect", coalesce("defect", when(is_too_late, TOO_LATE)))


def _start_deduplicated_sales(
    store: Store,
    sales: DataFrame,
    retention_days: int,
    output_table: str,
    handler: Callable[[DataFrame], Change],
    interval: str | None,
) -> list[StreamingQuery]:
    """Pass each valid sale to ``handler`` once per ``event_day``, and quarantine invalid or late records.

    Only ``on_clock`` sales advance the watermark. Their maximum event day is committed with every
    micro-batch, so the cutoff derived from it never lags the watermark that Spark uses to drop rows.
    """
    quarantine_table = quarantine_table_name(output_table)
    marker_key = f"clock/{output_table}"
    store.declare(quarantine_table, {**record_types(SALE), "defect": "string"})
    valid_df = sales.filter("defect IS NULL")
    watermarked_df = valid_df.filter("on_clock").withWatermark(
        "event_day", f"{retention_days} days"
    )
    distinct_df = deduplicate_stream(
        watermarked_df.union(valid_df.filter("NOT on_clock")),
        [*SALE.columns, "event_day"],
    )
    fields_sql = ", ".join(
        f"{text_column(field)} AS {field.name}" for field in SALE.fields
    )
    raw_df = sales.selectExpr(
        f"(record_id, batch_date, file_name, {fields_sql}) AS record",
        "defect",
        "on_clock",
        "event_day",
    )

    def process_batch(batch_df: DataFrame) -> Change:
        previous_max = store.marks.get(marker_key)
        event_seconds = unix_seconds("event_day")
        is_out_of_order = (
            lit(False)
            if previous_max is None
            else event_seconds <= previous_max - retention_days * _DAY_SECONDS
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.max(when(expr("on_clock AND defect IS NULL"), event_seconds)).alias(
                "clock"
            ),
        )
        flagged_df = observed_df.withColumn(
            "defect", coalesce("defect", when(is_out_of_order, OUT_OF_ORDER))
        )
        output_df = materialize(
            flagged_df.filter("(record IS NULL) = (defect IS NULL)"), reader=store.spark
        )
        rejected_df = output_df.filter("defect IS NOT NULL").select(
            "record.*", "defect"
        )
        quarantine_parts = store.route(rejected_df, {quarantine_table: lit(True)})
        change = handler(output_df.filter("defect IS NULL").select(*SALE.columns))
        max_event_time = max(
            (
                ts
                for ts in (previous_max, observation.get.get("clock"))
                if ts is not None
            ),
            default=None,
        )
        return Change(
            [*change.add, *quarantine_parts],
            change.remove,
            {**change.marks, marker_key: max_event_time},
        )

    return [
        start(
            distinct_df.unionByName(raw_df, allowMissingColumns=True),
            store,
            output_table,
            process_batch,
            interval,
        )
    ]


def _day_as_event_time(column: str) -> Column:
    return timestamp_seconds(
        unix_date(col(column).cast("date")).cast("bigint") * _DAY_SECONDS
    )


def start_deduplication(
    store: Store, inbox: str, max_delay_days: int = 30, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate sales within and across batches, appending each distinct sale to a table once.

    A sale stays in state until a duplicate would be rejected as too late anyway. Future-dated sales
    do not advance the watermark, so it never passes a day that can still receive duplicates.
    """
    store.declare(DISTINCT_SALES, SALE.types)
    event_time_columns = {
        "event_day": _day_as_event_time("dt_vente"),
        "on_clock": expr("date(dt_vente) <= batch_date"),
    }
    sales = _read_validated_sales(store, inbox, max_delay_days).withColumns(
        event_time_columns
    )

    def append_batch(batch_df: DataFrame) -> Change:
        # Using route avoids creating a part for an empty micro-batch.
        return Change(add=store.route(batch_df, {DISTINCT_SALES: lit(True)}))

    return _start_deduplicated_sales(
        store, sales, max_delay_days + 1, DISTINCT_SALES, append_batch, interval
    )


def start_hourly_totals(
    store: Store, inbox: str, max_delay_days: int = 7, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain sales totals by hour and client type. Duplicates within a batch are counted once.

    Streaming state is only used for deduplication, and is evicted once the watermark passes the batch.
    Totals are kept in the store, so recent hours can be queried and older ones can still be updated.
    """
    event_time_columns = {
        "event_day": _day_as_event_time("batch_date"),
        "on_clock": lit(True),
    }
    sales = _read_validated_sales(store, inbox, max_delay_days).withColumns(
        event_time_columns
    )

    def aggregate_batch(batch_df: DataFrame) -> Change:
        # date_trunc would convert through the session time zone, where this hour may not exist (DST gap).
        hour_start = expr(
            "timestampadd(HOUR, hour(dt_vente), CAST(date(dt_vente) AS timestamp_ntz)) AS hour_start"
        )
        # Pre-aggregate to avoid join skew: a catch-all client then contributes only one row per hour.
        client_totals = batch_df.groupBy(hour_start, "id_client").agg(
            count("*").alias("line_count"),
            F.sum("qte_vente").alias("quantity"),
            F.sum(revenue()).alias("revenue"),
        )
        client_types = get_current_rows(store.read(CLIENT.table), CLIENT).select(
            "id_client", "cd_type_client"
        )
        return HOURLY_SALES.add(
            store,
            client_totals.join(client_types, "id_client", "left").fillna(
                UNKNOWN, "cd_type_client"
            ),
        )

    return _start_deduplicated_sales(
        store, sales, 1, HOURLY_SALES.table, aggregate_batch, interval
    )
