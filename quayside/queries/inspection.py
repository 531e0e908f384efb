"""Jobs that read, profile and validate deliveries without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff

from quayside.functions.money import revenue
from quayside.operators import profiling
from quayside.operators.duplicates import compare_policies, number_copies
from quayside.operators.quality import field_violations, mark_missing, normalize_nulls
from quayside.plans.deliveries import DELIVERY_LOG, warn_of_refused_files
from quayside.queries.dataset import WEB_FEEDS, Dataset
from quayside.retail import CLIENT, FEEDS, PRODUCT, SALE
from quayside.sources.archive import ArchiveSource
from quayside.sources.files import read_folder
from quayside.sources.records import number_records
from quayside.spec import FeedSpec

PREVIEW_RECORDS = 5


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product files as string columns, with each record's file name, line number and malformed flag.

    Fields are mapped to columns by each file's header and unquoted, but not cast or validated. The
    status of every file is written to the delivery log, and a warning is logged for each rejected file.
    """
    data = Dataset(spark, data_dir)
    source = read_folder(spark, data.delivery_folder([PRODUCT]), [PRODUCT])
    warn_of_refused_files(data.new_store().append(DELIVERY_LOG, source.files))
    return normalize_nulls(source.records(PRODUCT), PRODUCT).selectExpr(
        "batch_date",
        "file_name",
        "num_ligne",
        *PRODUCT.columns,
        "defect IS NOT NULL AS malformed",
    )


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its feed schema and report the feeds missing on each delivery date.

    Run this before a load, while there is still time to contact the sender. The ``status`` is OK, NO_RECORDS,
    WRONG_HEADER, EMPTY or ABSENT.
    """
    return profiling.check_files(
        ArchiveSource(Dataset(spark, data_dir).archive(), FEEDS)
    ).drop("records")


def preview_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few raw records of every file with a valid header.

    Useful for a quick look at what a sender actually delivers. Malformed lines are included.
    """
    return profiling.preview(
        ArchiveSource(Dataset(spark, data_dir).archive(), FEEDS), PREVIEW_RECORDS
    )


def profile_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, records, malformed records and records with missing values in each readable file.

    This identifies corrupt files without loading them.
    """
    return profiling.profile_files(
        read_folder(spark, Dataset(spark, data_dir).delivery_folder(), FEEDS)
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the populated and missing values for each file and column.

    Declared types are ignored, so a price column inferred as text indicates that the sender changed its
    format.
    """
    return profiling.profile_columns(
        ArchiveSource(Dataset(spark, data_dir).archive(), FEEDS)
    )


def profile_feed_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files and invalid records per shop and feed to identify exports that need fixing."""
    return profiling.profile_senders(
        ArchiveSource(Dataset(spark, data_dir).archive(), FEEDS)
    )


def number_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales record's line number within its file.

    Record ids have gaps, and a reject must reference the line number in the sender's file.
    """
    return number_records(
        Dataset(spark, data_dir)
        .records(SALE)
        .select("record_id", "batch_date", "file_name")
    )


def list_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete web shop records with their position, missing columns and whether they are rejected.

    ``row_index`` is the zero-based position within the file. A record missing only its postal code is listed
    but not rejected.
    """
    data = Dataset(spark, data_dir)
    return data.for_each_feed(
        WEB_FEEDS, lambda spec: profiling.incomplete_rows(data.records(spec), spec)
    )


def split_incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each web feed's complete and incomplete records to separate tables and return a flag per record.

    A record is complete if it has all required values. This runs only the first cleaning step, for feeds
    whose missing values are filled in manually.
    """
    data = Dataset(spark, data_dir)
    output_store = data.new_store()
    is_incomplete = col("rejected")

    def split_feed(spec: FeedSpec) -> DataFrame:
        filters = {
            f"complete_{spec.name.lower()}": ~is_incomplete,
            f"incomplete_{spec.name.lower()}": is_incomplete,
        }
        written_df = output_store.split(mark_missing(data.records(spec), spec), filters)
        return written_df.selectExpr(
            "record_id", "batch_date", "NOT rejected AS complete"
        )

    return data.for_each_feed(WEB_FEEDS, split_feed)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the web shop's records that violates a not-null, type or length constraint.

    The reject log gives one reason per record. This lists all violations so a sender can fix them at once.
    """
    data = Dataset(spark, data_dir)
    return data.for_each_feed(
        WEB_FEEDS,
        lambda spec: field_violations(data.records(spec), spec, ["record_id"]),
    )


def split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sales batch's first occurrences and duplicates to separate tables.

    The result maps each record to its first occurrence. ``copy_number`` numbers identical records within a
    batch in delivery order, and only number 1 is kept.
    """
    data = Dataset(spark, data_dir)
    is_first = col("copy_number") == 1
    written_df = data.new_store().split(
        number_copies(data.records(SALE), SALE),
        {"kept": is_first, "surplus": ~is_first},
    )
    return written_df.select(
        "record_id", "batch_date", "first_record_id", "copy_number"
    )


def resolve_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each clean client record, count its key's variants in the batch and flag the policies that would keep it.

    Use this to choose a feed's ``on_conflict`` policy: keep first, keep last, or reject all conflicting records.
    """
    comparison_df = compare_policies(Dataset(spark, data_dir).records(CLIENT), CLIENT)
    policy_columns = ("kept_by_first", "kept_by_last", "kept_by_reject_all")
    return comparison_df.select(
        "record_id", "batch_date", "id_client", "variants", *policy_columns
    )


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each web batch's reject rate and flag it if it exceeds twice the feed's rate over earlier batches.

    A spike suggests a broken export, which is better quarantined than partially loaded.
    """
    data = Dataset(spark, data_dir)
    counts_df = data.for_each_feed(
        WEB_FEEDS,
        lambda spec: profiling.count_rejects_per_batch(data.records(spec), spec),
    )
    return profiling.flag_reject_rate_spikes(counts_df, ["feed"])


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each batch's clean sales by sale date to show which past dates receive late-arriving data.

    ``lag_days`` is negative for a sale that is dated after its delivery.
    """
    sales_df = (
        Dataset(spark, data_dir)
        .clean(SALE)
        .withColumn("sale_date", col("dt_vente").cast("date"))
    )
    return sales_df.groupBy(
        "batch_date", "sale_date", datediff("batch_date", "sale_date").alias("lag_days")
    ).agg(
        count("*").alias("records"),
        count_distinct("id_vente").alias("tickets"),
        F.sum(revenue()).alias("revenue"),
    )
