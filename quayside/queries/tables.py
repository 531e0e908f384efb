"""Queries for reading, auditing and maintaining the stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import union_all
from quayside.operators import audit, history
from quayside.operators.rejects import REJECT_TABLE
from quayside.plans import maintenance
from quayside.plans.load import load_records
from quayside.queries.dataset import Dataset
from quayside.queries.loads import row_index
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE
from quayside.scratch import scratch_scope
from quayside.sources.store import Store
from quayside.spec import FeedSpec

DEFAULT_CUTOFF = datetime(2025, 12, 1)
POSTAL_CODE_DIGITS = 5


def _copy_store(data: Dataset) -> Store:
    store = data.new_store()
    maintenance.create_tables(store, FEEDS, data.stored_tables())
    return store


def create_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven typed tables, copy the existing rows in, and describe every column as written.

    This migrates an existing store to library-managed tables and shows that no column lost values.
    """
    reopened_store = Store(spark, _copy_store(Dataset(spark, data_dir)).root)
    return audit.describe_columns(
        {table: reopened_store.read(table) for table in reopened_store.tables}
    )


def count_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the seven tables, including historical versions.

    Useful as a quick sanity check after a load or purge.
    """
    return audit.count_rows(Dataset(spark, data_dir).stored_tables())


def purge_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the seven tables, and report the number of rows deleted from each.

    Schemas are preserved, so the next load can start from empty tables.
    """
    report_df = maintenance.purge_tables(_copy_store(Dataset(spark, data_dir)), FEEDS)
    return report_df.drop("leftover_files", "freed_bytes")


def free_purged_storage(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = (CLIENT.table, REJECT_TABLE),
) -> DataFrame:
    """Load the web shop's clients into a copy of the store, then purge ``tables`` and free their storage.

    Purged personal data must not remain on disk, so earlier snapshots of those tables are deleted too. The
    report counts leftover files directly from storage.
    """
    data = Dataset(spark, data_dir)
    store = _copy_store(data)
    with scratch_scope(spark):
        load_records(store, {CLIENT: data.records(CLIENT)}, data_dir)
    return maintenance.purge_tables(store, FEEDS, tables)


def scan_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business columns of all active client rows.

    This is the view downstream systems read. An id with multiple active rows is not deduplicated.
    """
    return history.scan(
        Dataset(spark, data_dir).stored(CLIENT), CLIENT.columns, active_only=True
    )


def scan_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and list price history of each product.

    Expired rows are included, and only the selected columns are read from disk.
    """
    columns = [
        "cd_produit",
        "prix_achat_produit",
        "prix_vente_produit",
        "dt_insertion",
        "bl_ligne_active",
    ]
    return history.scan(Dataset(spark, data_dir).stored(PRODUCT), columns)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in each table's primary key, which the loads assume to be unique.

    For dimensions, only active rows are checked. ``variants`` is 1 if the rows match on all business columns.
    """
    data = Dataset(spark, data_dir)

    def find_duplicates(spec: FeedSpec) -> DataFrame:
        first_key, second_key = (*spec.key, "''")[:2]
        return audit.find_duplicate_keys(data.stored(spec), spec).selectExpr(
            f"'{spec.table}' AS table_name",
            f"{first_key} AS key_1",
            f"{second_key} AS key_2",
            "row_count",
            "variants",
        )

    return union_all(map(find_duplicates, FEEDS))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a missing or expired parent for each foreign key.

    The tables do not enforce referential integrity; parents are checked only at load time.
    """
    return audit.audit_links(FEEDS, Dataset(spark, data_dir).stored)


def client_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client history as numbered SCD Type 2 versions with start and end times.

    The active flag alone cannot support point-in-time queries. Each period ends at the id's next load time, so
    periods have no overlaps or gaps.
    """
    return history.build_validity_periods(
        Dataset(spark, data_dir).stored(CLIENT), CLIENT
    )


def client_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every client attribute change with its old value, new value and source file.

    The result is an audit trail with one row per changed attribute. An id's first version is not a change.
    """
    return history.build_change_log(Dataset(spark, data_dir).stored(CLIENT), CLIENT)


def products_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of the product catalogue.

    A product appears in every month from its first load onward, so monthly reports can join to the result.
    """
    return history.build_month_end_snapshots(
        Dataset(spark, data_dir).stored(PRODUCT), PRODUCT
    )


def repair_active_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the client table with exactly one active row per id, and return it with the previous flags.

    Faulty loads left ids with zero or multiple active rows. The latest row for each id becomes the active one.
    """
    return maintenance.repair_flags(Dataset(spark, data_dir).working_store(), CLIENT)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the product table without redundant versions, and return it with merged row counts.

    Only consecutive identical versions are merged, so a price that goes A, B, A keeps all three rows.
    """
    return maintenance.compact_table(Dataset(spark, data_dir).working_store(), PRODUCT)


def deduplicate_stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sales table without duplicates, and return it with each row's original number of copies.

    The earliest loaded row is kept. Rows that share a key but differ in a business column are all kept.
    """
    return maintenance.deduplicate_table(Dataset(spark, data_dir).working_store(), SALE)


def mend_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the client table to repair postal codes like ``4120.0``, and return the changed rows.

    Earlier loads cast these codes to floating point, which dropped their leading zeros.
    """
    store = Dataset(spark, data_dir).working_store()
    repaired_df = maintenance.restore_codes(
        store, CLIENT, "cd_postal_client", POSTAL_CODE_DIGITS
    )
    return repaired_df.select(
        "id_client",
        "dt_insertion",
        "bl_ligne_active",
        "stored_code",
        "cd_postal_client",
    )


def roll_back_loads(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Roll back the client, product and sales loads since ``cutoff``, and return the remaining rows.

    If a client or product loses a version, its latest remaining version becomes the active row.
    """
    store = Dataset(spark, data_dir).working_store()
    feeds = (CLIENT, PRODUCT, SALE)
    maintenance.roll_back_tables(store, feeds, cutoff)
    return row_index(store, feeds)
