"""Jobs that clean deliveries and load them into the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quayside.frames import union_all
from quayside.operators.lineage import stamp
from quayside.operators.parents import key_text
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import ledger
from quayside.plans.clean import clean_files, staging_table
from quayside.plans.load import load_date_by_date, load_files, load_records
from quayside.plans.report import record_outcomes, write_report
from quayside.queries.dataset import WEB_FEEDS, Dataset
from quayside.retail import (
    CATEGORY,
    CLIENT,
    CLIENT_TYPE,
    FEEDS,
    PRODUCT,
    SALE,
    SUBCATEGORY,
)
from quayside.scratch import scratch_scope
from quayside.sources.records import to_daily_records
from quayside.sources.store import Store
from quayside.spec import FeedSpec, Field

# Example custom feed: tracks the latest value for each user and event type.
USER_EVENT = FeedSpec(
    "USER_EVENT",
    fields=(Field("user_id", "bigint"), Field("event_type"), Field("value", "double")),
    key=("user_id", "event_type"),
    tracked=("value",),
    missing_tokens=(),
)


def loaded_rows(store: Store, table: str, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Return the fact or reject rows that loading the feeds appended to a table, excluding its initial rows."""
    return store.read(table, ledger.loaded_parts(store, table, feeds))


def row_index(store: Store, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Return the feed name, business key and lineage columns of every row in the feeds' tables."""
    return union_all(
        store.read(spec.table).select(
            lit(spec.name).alias("feed"),
            key_text(spec).alias("business_key"),
            "lb_nom_fichier",
            "dt_insertion",
            (
                "bl_ligne_active"
                if spec.is_dimension
                else lit(None).cast("int").alias("bl_ligne_active")
            ),
        )
        for spec in feeds
    )


def _load_one_feed(data: Dataset, spec: FeedSpec) -> DataFrame:
    store = data.working_store()
    with scratch_scope(data.spark):
        load_files(store, data.delivery_folder([spec]), [spec])
    return store.read(spec.table)


def load_category_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the category files and return the category table, including history.

    A changed label expires the old row and inserts an active one, preserving history (SCD Type 2). If a batch
    contains several labels for a code, the last valid one is kept.
    """
    return _load_one_feed(Dataset(spark, data_dir), CATEGORY)


def load_subcategory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sub-category files and return the updated table. Records must reference an active category.

    A change to either the parent category or the label creates a new version.
    """
    return _load_one_feed(Dataset(spark, data_dir), SUBCATEGORY)


def load_client_type_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client type files and return the client type table, including history.

    A type missing from a delivery stays active, and a date without a file is a no-op.
    """
    return _load_one_feed(Dataset(spark, data_dir), CLIENT_TYPE)


def load_client_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client files and return the updated table. Records must reference an active client type.

    A change to any attribute creates a new version. Postal codes are optional and are stored as strings to
    preserve leading zeros.
    """
    return _load_one_feed(Dataset(spark, data_dir), CLIENT)


def load_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files and return the updated table. Records must reference an active sub-category.

    Prices are compared numerically, so reformatting 1.5 as 1.50 does not create a new version.
    """
    return _load_one_feed(Dataset(spark, data_dir), PRODUCT)


def load_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files and return the updated table. A sale needs a new key and an active product and client.

    The table is append-only. A key redelivered on a later date is skipped without logging a reject,
    even if its values differ.
    """
    return _load_one_feed(Dataset(spark, data_dir), SALE)


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files of all six feeds in dependency order and return the outcome of every record.

    This is the nightly run. A record may reference a parent delivered on or before its batch date, so a rejected
    new parent orphans its children. The ``outcome`` is a reject reason, NEW, CHANGED or UNCHANGED.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    return record_outcomes(store, load_files(store, data.delivery_folder(), FEEDS))


def first_load_into_empty_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty store, load all files into it, and list the resulting rows.

    This is the initial load for a new installation. Afterwards every dimension key has exactly one active row.
    """
    data = Dataset(spark, data_dir)
    store = data.new_store()
    store.create(ledger.get_table_schemas(FEEDS))
    with scratch_scope(spark):
        load_files(store, data.delivery_folder(), FEEDS)
    return row_index(store, FEEDS)


def write_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files and return the rows appended to the reject log.

    Each row contains the record's folder, file and line number, its fields as JSON and the reject reason,
    which is all a sender needs to fix it.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    with scratch_scope(spark):
        load_files(store, data.delivery_folder(), FEEDS)
    return loaded_rows(store, REJECT_TABLE, FEEDS)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files and report the files, record counts by outcome and duration per feed and date.

    The outcome counts reconcile with the number of records read, so no record is dropped silently. Dates are
    loaded sequentially so that each batch is timed separately.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    return write_report(store, load_date_by_date(store, data.delivery_folder(), FEEDS))


def clean_client_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the client files and return the clean rows with their line numbers and lineage.

    Only the files themselves are validated, so this can run before the store is available. Rejects are
    written alongside the staging table.
    """
    data = Dataset(spark, data_dir)
    records_df = clean_files(data.new_store(), data.delivery_folder([CLIENT]), CLIENT)
    return stamp(records_df.filter("defect IS NULL"), CLIENT).select(
        "num_ligne", *CLIENT.table_columns
    )


def clean_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales files and return every record, with typed values if clean or a reject reason otherwise.

    Duplicates are detected after casting and across all files in a batch. An invalid record never fails the batch.
    """
    data = Dataset(spark, data_dir)
    records_df = clean_files(data.new_store(), data.delivery_folder([SALE]), SALE)
    masked_df = records_df.withColumns(
        {column: expr(f"IF(defect IS NULL, {column}, NULL)") for column in SALE.columns}
    )
    return stamp(masked_df, SALE).selectExpr(
        "num_ligne", *SALE.table_columns, "defect AS cd_motif"
    )


def stage_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the product files and return the staging table, which has the same schema as the product table.

    This is for teams that merge with their own tools and need only clean, typed rows.
    """
    data = Dataset(spark, data_dir)
    staging_store = data.new_store()
    clean_files(staging_store, data.delivery_folder([PRODUCT]), PRODUCT)
    return staging_store.read(staging_table(PRODUCT))


def load_web_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web shop's clients, products and sales, and return the sales that were appended.

    These feeds arrive as tables rather than files. Loading them together lets a sale reference a client or
    product delivered on the same day.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    with scratch_scope(spark):
        load_records(store, {spec: data.records(spec) for spec in WEB_FEEDS}, data_dir)
    return loaded_rows(store, SALE.table, [SALE])


def merge_client_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the latest record for each client in the backlog and return the updated client table.

    After an outage this adds at most one version per client, whereas replaying every batch could add many.
    """
    data = Dataset(spark, data_dir)
    store = data.working_store()
    with scratch_scope(spark):
        load_records(store, {CLIENT: data.records(CLIENT)}, data_dir, latest_only=True)
    return store.read(CLIENT.table)


def load_declared_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``events`` table as a custom feed in daily batches and return its history.

    This demonstrates that a new feed needs only a ``FeedSpec``, here with a two-column composite key and one
    tracked column.
    """
    data = Dataset(spark, data_dir)
    store = data.new_store()
    store.create(ledger.get_table_schemas([USER_EVENT]))
    with scratch_scope(spark):
        records_df = to_daily_records(
            data.read("events"), USER_EVENT, time="ts", order=["event_id", "value"]
        )
        load_records(store, {USER_EVENT: records_df}, data_dir)
    return store.read(USER_EVENT.table).select(
        *USER_EVENT.columns, "dt_insertion", "bl_ligne_active"
    )
