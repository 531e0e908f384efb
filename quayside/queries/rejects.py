"""Queries for analyzing rejects and recovering orphan records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.functions.money import revenue
from quayside.operators.batches import find_hot_record_keys
from quayside.operators.orphans import rank_missing_parents, suggest_codes
from quayside.operators.parents import failed_value, mark_orphans
from quayside.operators.rejects import orphan_message, sample_log, summarize_log
from quayside.plans.orphans import find_root_causes, hold_early_records, replay_orphans
from quayside.queries.dataset import WEB_FEEDS, Dataset
from quayside.retail import FEEDS, SALE
from quayside.sources.archive import ArchiveSource

TOP_CODES = 20
SAMPLE_SIZE = 25


def check_parent_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean sales to separate accepted and orphan outputs, and return each sale's first failed check, if any.

    The product foreign key is checked before the client's. A parent with only expired rows fails the check.
    """
    data = Dataset(spark, data_dir)
    flagged_df = mark_orphans(
        data.clean(SALE),
        SALE,
        data.parents(SALE),
        find_hot_record_keys(data.records(SALE), SALE),
    )
    has_active_parents = col("failed_parent").isNull()
    annotated_df = flagged_df.withColumns(
        {"failed_value": failed_value(SALE), "message": orphan_message(SALE)}
    )
    written_df = data.new_store().split(
        annotated_df, {"accepted": has_active_parents, "orphans": ~has_active_parents}
    )
    return written_df.select("record_id", "failed_parent", "failed_value", "message")


def top_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing product and client keys that block the most sales.

    Adding these keys first unblocks the most records. A sale may be counted under both of its parents.
    """
    data = Dataset(spark, data_dir)
    return rank_missing_parents(
        data.clean(SALE), SALE, data.parents(SALE), revenue(), TOP_CODES
    ).selectExpr(
        "parent",
        "place",
        "code",
        "blocked_records",
        "blocked_amount AS blocked_revenue",
        "first_batch",
    )


def suggest_orphan_code_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an active key for each unmatched foreign key in the sales, ignoring case and padding.

    A code is suggested only if exactly one key matches. No data is modified.
    """
    data = Dataset(spark, data_dir)
    suggestions_df = suggest_codes(data.clean(SALE), SALE, data.parents(SALE))
    return suggestions_df.select(
        "record_id", "parent", "code", "candidates", "suggested_code"
    )


def orphan_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shops' orphan sales by root cause: the rejected or undelivered upstream record.

    One invalid category record can orphan sub-categories, their products and all their sales. The report
    identifies the record to fix.
    """
    data = Dataset(spark, data_dir)
    root_causes_df = find_root_causes(
        data.working_store(), SALE, ArchiveSource(data.archive(), FEEDS)
    )
    return root_causes_df.withColumnRenamed("orphans", "orphan_sales")


def replay_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and return the rejected orphan sales whose product and client have since arrived.

    The source files are no longer available, so records are read from the reject log and revalidated.
    The replay is idempotent.
    """
    return replay_orphans(
        Dataset(spark, data_dir).working_store(), SALE, datetime.now()
    )


def retry_orphans_with_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that arrive before their product or client, with each sale's release date.

    Released sales are written by release date. Sales whose parents never arrive have a null release date and
    remain in a holding table.
    """
    data = Dataset(spark, data_dir)
    early_sales_df = hold_early_records(
        data.working_store(), SALE, {spec: data.records(spec) for spec in WEB_FEEDS}
    )
    return early_sales_df.select(
        "record_id",
        "batch_date",
        "cd_produit",
        "id_client",
        "release_date",
        "wait_days",
    )


def reject_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged rejects per day, feed and reason, with and without the duplicates logged by reruns.

    ``log_rows`` counts all log rows, while ``rejected_records`` counts distinct (file, line) pairs.
    """
    return summarize_log(Dataset(spark, data_dir).reject_log())


def sample_rejects_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of logged rejects, stratified by feed and reason.

    The sample is small enough for manual review. Duplicate log entries do not increase a reject's chance of selection.
    """
    return sample_log(Dataset(spark, data_dir).reject_log(), SAMPLE_SIZE)
