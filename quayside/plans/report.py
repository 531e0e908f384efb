"""Record-level and batch-level load reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, max_by, when

from quayside.frames import empty_frame, local_frame, union_all
from quayside.operators.batches import delivery_order
from quayside.operators.rejects import REJECT_TABLE
from quayside.outcomes import CHANGED, DEFECTS, NEW, SUPERSEDED, UNCHANGED
from quayside.plans import ledger
from quayside.plans.deliveries import RECEIPT_TYPES, RECEIPTS_TABLE
from quayside.plans.load import LoadRun
from quayside.sources.lines import FILE_KEY, FILE_TYPES, OK, is_file_rejected
from quayside.sources.store import Change, Store
from quayside.spec import FeedSpec

log = logging.getLogger(__name__)

REPORT_TABLE = "load_report"

_BATCH_KEY = ["feed", "batch_date"]
_INVENTORY_COLUMNS = ("appended_rows", "active_rows", "rejects")

# Maps each count column in the report to the outcomes it counts. Together they cover every record.
_OUTCOMES_BY_COUNT_COLUMN = {
    **{defect.lower(): [defect] for defect in DEFECTS},
    "new_rows": [NEW],
    "changed_rows": [CHANGED],
    "unchanged_rows": [UNCHANGED, SUPERSEDED],
}


def record_outcomes(store: Store, run: LoadRun) -> DataFrame:
    """Return one row per record read by the run: its file, its line number or record id, and its ``outcome``."""
    id_column = delivery_order(run.feeds[0].records)[-1] if run.feeds else "num_ligne"
    schema = {**FILE_TYPES, id_column: "bigint", "outcome": "string"}
    outcomes = (
        load.records.withColumn("feed", lit(load.spec.name)).select(*schema)
        for load in run.feeds
    )
    return union_all([empty_frame(store.spark, schema), *outcomes])


def write_report(store: Store, run: LoadRun) -> DataFrame:
    """Append one row per loaded batch to the report table, and return those rows.

    ``elapsed_seconds`` is measured from when a batch's parents are classified until all its changes are written.
    It is null for batches loaded together in one pass; use ``load_date_by_date`` to time every batch.
    """
    outcomes = record_outcomes(store, run)
    files = (
        run.files
        if run.files is not None
        else outcomes.groupBy(*FILE_KEY).agg(lit(OK).alias("status"))
    )
    counts = (
        outcomes.unionByName(
            files.select(*FILE_KEY, "status"), allowMissingColumns=True
        )
        .groupBy(*_BATCH_KEY)
        .agg(
            count("status").alias("files"),
            count_if(is_file_rejected()).alias("refused_files"),
            count("outcome").alias("records"),
            *(
                count_if(col("outcome").isin(values)).alias(name)
                for name, values in _OUTCOMES_BY_COUNT_COLUMN.items()
            ),
        )
    )
    timing_rows = [
        (load.spec.name, *load.dates, load.seconds)
        for load in run.feeds
        if len(load.dates) == 1
    ]
    timings = local_frame(
        store.spark,
        timing_rows,
        {"feed": "string", "batch_date": "date", "elapsed_seconds": "double"},
    )
    log.info(
        "the run loaded %d batches in %.1f s",
        sum(len(load.dates) for load in run.feeds),
        run.seconds,
    )
    parts = store.write(REPORT_TABLE, counts.join(timings, _BATCH_KEY, "left"))
    store.commit(Change(add=parts, marks={"last_run_seconds": run.seconds}))
    return store.read(REPORT_TABLE, parts)


def file_inventory(
    store: Store, feeds: Sequence[FeedSpec], **measures: Column
) -> DataFrame:
    """Return ``late``, ``refused``, ``appended_rows``, ``active_rows`` and ``rejects`` for each loaded file.

    Counts reflect the current state of the store. ``active_rows`` is null for fact tables. Each keyword
    argument adds a column that sums the given expression over the file's rows.
    """
    is_dimension = col("feed").isin([spec.name for spec in feeds if spec.is_dimension])
    receipts = store.read_parts(
        ledger.loaded_parts(store, RECEIPTS_TABLE, feeds), RECEIPT_TYPES
    )
    batch_start = col("batch_date").cast("timestamp_ntz")
    insert_times = receipts.select(
        *FILE_KEY,
        when(is_dimension, col("load_time"))
        .otherwise(batch_start)
        .alias("dt_insertion"),
    )
    file_stats = union_all(
        store.read(spec.table)
        .groupBy(
            lit(spec.name).alias("feed"),
            col("lb_nom_fichier").alias("file_name"),
            "dt_insertion",
        )
        .agg(
            count("*").alias("appended_rows"),
            count_if(
                F.expr("bl_ligne_active = 1" if spec.is_dimension else "false")
            ).alias("active_rows"),
            *(F.sum(expr).alias(name) for name, expr in measures.items()),
        )
        for spec in feeds
    )
    rejects = store.read(
        REJECT_TABLE, ledger.loaded_parts(store, REJECT_TABLE, feeds)
    ).selectExpr(
        "lb_nom_flux AS feed",
        "date(dt_rejet) AS batch_date",
        "lb_nom_fichier AS file_name",
        "1L AS rejects",
    )
    return (
        file_stats.join(insert_times.distinct(), ["feed", "file_name", "dt_insertion"])
        .unionByName(rejects, allowMissingColumns=True)
        .unionByName(receipts, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            bool_or(col("load_time") > batch_start).alias("late"),
            max_by(is_file_rejected(), "load_time").alias("refused"),
            *(F.sum(name).alias(name) for name in (*_INVENTORY_COLUMNS, *measures)),
        )
        .fillna(0)
        .withColumn("active_rows", when(is_dimension, col("active_rows")))
    )


def batch_inventory(
    store: Store, feeds: Sequence[FeedSpec], **measures: Column
) -> DataFrame:
    """Aggregate the counts and sums from ``file_inventory`` by batch."""
    files = file_inventory(store, feeds, **measures)
    return files.groupBy(*_BATCH_KEY).agg(
        *(F.sum(name).alias(name) for name in (*_INVENTORY_COLUMNS, *measures))
    )
