"""A recovery scenario showing that rerunning a load is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.plans import ledger
from quayside.plans.load import load_records
from quayside.plans.report import batch_inventory
from quayside.queries.dataset import Dataset
from quayside.retail import CLIENT
from quayside.scratch import scratch_scope
from quayside.sources.store import Store


def rerun_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web shop's clients, resubmit the latest batch, and return the stored row counts per batch.

    Simulates a scheduler retry. The second run must not add versions or log duplicate rejects.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    records_df = data.records(CLIENT)
    with scratch_scope(spark):
        load_records(store, {CLIENT: records_df}, data_dir)
        latest_batch_date = max(ledger.loaded_dates(store, CLIENT), default=None)
        reopened_store = Store(spark, store.root)
        load_records(
            reopened_store,
            {CLIENT: records_df.filter(col("batch_date") == lit(latest_batch_date))},
            data_dir,
        )
    return batch_inventory(reopened_store, [CLIENT]).selectExpr(
        "batch_date",
        "appended_rows AS versions",
        "active_rows AS active_versions",
        "rejects",
    )
