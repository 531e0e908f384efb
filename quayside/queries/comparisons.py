"""Dry-run jobs that compare incoming deliveries with the store without writing to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quayside.functions.money import AMOUNT_TYPE, revenue
from quayside.operators import compare
from quayside.operators.merge import accepted, find_defects, classify_records
from quayside.outcomes import RECORD_DEFECTS
from quayside.queries.dataset import Dataset
from quayside.retail import CLIENT, PRODUCT, SALE


def new_rows_vs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean client records whose id matches no stored row, active or inactive.

    Only keys are compared. Every batch is checked against the same snapshot, so an id appears each time it is sent.
    """
    dataset = Dataset(spark, data_dir)
    new_records = compare.find_missing_from_snapshot(
        dataset.clean(CLIENT), CLIENT, dataset.stored(CLIENT)
    )
    return new_records.select("record_id", "batch_date", *CLIENT.columns)


def compare_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean product record to the product's active rows.

    Incoming columns are suffixed with ``_fichier`` and stored columns with ``_table``. No filter is applied,
    so callers can use their own change detection logic.
    """
    dataset = Dataset(spark, data_dir)
    return compare.join_active_rows(
        dataset.clean(PRODUCT), PRODUCT, dataset.stored(PRODUCT)
    ).drop("batch_date", "file_name")


def changed_rows_by_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean records of products whose list price in the batch differs from the stored price.

    The price comparison is only an example: the operator accepts any predicate on incoming and stored
    values.
    """
    dataset = Dataset(spark, data_dir)
    price_changed = col("prix_vente_produit_fichier") != col("prix_vente_produit_table")
    changed_records = compare.select_changed(
        dataset.clean(PRODUCT),
        PRODUCT,
        dataset.stored(PRODUCT),
        price_changed,
        reads=["prix_vente_produit"],
    )
    return changed_records.select("record_id", "batch_date", *PRODUCT.columns)


def plan_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each client batch independently, reporting which records it would insert, version or skip, and why.

    ``changed_columns`` and ``rows_to_expire`` help detect a faulty extract before it creates many spurious versions.
    """
    dataset = Dataset(spark, data_dir)
    accepted_records = accepted(
        find_defects(dataset.records(CLIENT), CLIENT, dataset.parents(CLIENT))
    )
    plan = compare.plan_merge(accepted_records, CLIENT, dataset.stored(CLIENT))
    return plan.select(
        "record_id",
        "batch_date",
        "id_client",
        "action",
        "changed_columns",
        "rows_to_expire",
    )


def retired_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product versions that the web shop's batches would expire, with the expiry date and file.

    Downstream systems can use this to identify which of their product copies will become stale.
    """
    dataset = Dataset(spark, data_dir)
    classified = classify_records(
        dataset.records(PRODUCT),
        PRODUCT,
        dataset.parents(PRODUCT),
        dataset.stored(PRODUCT),
    )
    versions_to_expire = compare.find_versions_to_expire(
        classified, PRODUCT, dataset.stored(PRODUCT)
    )
    return versions_to_expire.select(
        *PRODUCT.columns, "dt_insertion", "expired_on", "expired_by"
    )


def reconcile_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, quantity and revenue of incoming sales by batch and outcome (new, existing or rejected).

    This explains differences between source and store totals. Records that failed type conversion have no
    amounts.
    """
    dataset = Dataset(spark, data_dir)
    has_values = ~col("outcome").isin(*RECORD_DEFECTS)
    return (
        classify_records(
            dataset.records(SALE), SALE, dataset.parents(SALE), dataset.stored(SALE)
        )
        .groupBy("batch_date", "outcome")
        .agg(
            count("*").alias("records"),
            F.sum(when(has_values, col("qte_vente"))).alias("quantity"),
            F.sum(when(has_values, revenue())).alias("revenue"),
        )
    )


def ignored_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales resent with different values, which the load ignores, and the revenue impact of each.

    Each record is compared with the latest stored row for its key, unless an identical row is already stored.
    """
    dataset = Dataset(spark, data_dir)
    return compare.find_ignored_corrections(
        dataset.records(SALE), SALE, dataset.stored(SALE)
    ).selectExpr(
        "record_id",
        *SALE.key,
        "changed_columns",
        f"CAST(qte_vente * prix_vente - stored.qte_vente * stored.prix_vente AS {AMOUNT_TYPE}) AS revenue_change",
    )


def keys_absent_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active clients and products with no valid incoming record. Loads never deactivate absent keys.

    ``invalid_records`` distinguishes keys sent only in invalid records from keys that are no longer sent.
    """
    dataset = Dataset(spark, data_dir)
    return dataset.for_each_feed(
        [CLIENT, PRODUCT],
        lambda spec: compare.find_undelivered_keys(
            dataset.records(spec), spec, dataset.stored(spec)
        ),
    )
