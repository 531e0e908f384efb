"""Profile deliveries before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    row_number,
    split,
    try_divide,
    when,
)

from quayside.frames import union_all
from quayside.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    missing_as_null,
    fully_matches,
)
from quayside.operators.batches import delivery_order
from quayside.operators.quality import mark_missing, validate
from quayside.sources.lines import (
    ABSENT,
    FILE_KEY,
    LineSource,
    is_file_rejected,
    build_per_feed_column,
)
from quayside.sources.records import number_records
from quayside.spec import FeedSpec


def with_absent_feeds(files: DataFrame, expected: DataFrame) -> DataFrame:
    """Add a placeholder row to ``files`` for each expected ``feed`` and ``batch_date`` that has no file."""
    absent = expected.join(files, ["feed", "batch_date"], "left_anti")
    placeholders = absent.selectExpr("*", "'' AS file_name", f"'{ABSENT}' AS status")
    return files.unionByName(placeholders, allowMissingColumns=True)


def check_files(source: LineSource) -> DataFrame:
    """Return each file's validation result, expecting every feed on every date that has any file."""
    feed = explode(lit([spec.name for spec in source.feeds])).alias("feed")
    return with_absent_feeds(
        source.files,
        source.files.select("batch_date").distinct().select(feed, "batch_date"),
    )


def preview(source: LineSource, limit: int) -> DataFrame:
    """Return each file's first records. Spark keeps only ``limit`` rows per file and task before the shuffle."""
    lines = source.lines(source.feeds)
    file_window = Window.partitionBy(*FILE_KEY).orderBy(*delivery_order(lines))
    first_lines = lines.withColumn("num_ligne", row_number().over(file_window)).filter(
        col("num_ligne") <= limit
    )
    return first_lines.selectExpr(
        *FILE_KEY, "bigint(num_ligne) AS num_ligne", "line_text"
    )


def profile_files(source: LineSource) -> DataFrame:
    """Count the columns and the total, malformed and incomplete records of each file with a valid header."""
    is_incomplete = build_per_feed_column(
        source.feeds,
        lambda spec: spec.missing_tokens,
        lambda tokens: arrays_overlap(
            "fields", lit(list(tokens)).cast("array<string>")
        ),
    )
    defect_counts = (
        source.fields(source.feeds)
        .groupBy(*FILE_KEY)
        .agg(
            count_if(col("fields").isNull()).alias("malformed_records"),
            count_if(is_incomplete).alias("incomplete_records"),
        )
    )
    column_count = build_per_feed_column(
        source.feeds, lambda spec: len(spec.fields)
    ).alias("column_count")
    files = source.files.filter(~is_file_rejected()).select(
        *FILE_KEY, column_count, "records"
    )
    return files.join(defect_counts, FILE_KEY, "left").fillna(0)


def profile_columns(source: LineSource) -> DataFrame:
    """Infer the type and count missing values per file and column, using only well-formed records.

    Inference follows DataFrame library conventions, so integer columns with missing values become floats.
    """
    value = build_per_feed_column(
        source.feeds,
        lambda spec: spec.missing_tokens,
        lambda t: missing_as_null(col("field"), t),
    )
    column_names = split(
        build_per_feed_column(source.feeds, lambda spec: ",".join(spec.columns)), ","
    )
    # Ordered from narrowest to widest. A column gets the widest type that any of its values requires.
    types = lit(["integer", "float", "text"])
    type_index = (
        when(col("value").isNull(), 1)
        .when(~fully_matches(col("value"), DECIMAL_PATTERN), 2)
        .when(fully_matches(col("value"), INTEGER_PATTERN), 0)
        .otherwise(1)
    )
    return (
        source.fields(source.feeds)
        .selectExpr(
            *FILE_KEY,
            "fields",
            "posexplode(IF(fields IS NULL, NULL, positions)) AS (declared, position)",
        )
        .selectExpr(*FILE_KEY, "declared", "fields[position] AS field")
        .withColumn("value", value)
        .groupBy(*FILE_KEY, "declared")
        .agg(
            F.max(type_index).alias("widest"),
            count("value").alias("filled_count"),
            count("*").alias("field_count"),
        )
        .select(
            *FILE_KEY,
            column_names[col("declared")].alias("column_name"),
            types[col("widest")].alias("inferred_type"),
            "filled_count",
            (col("field_count") - col("filled_count")).alias("missing_count"),
        )
    )


def profile_senders(source: LineSource) -> DataFrame:
    """Count files, rejected files, records and invalid records per sender and feed.

    The sender is the file name prefix before the date.
    """
    invalid_dfs = (
        validate(source.records(spec), spec)
        .filter("defect IS NOT NULL")
        .selectExpr(f"'{spec.name}' AS feed", "file_name", "defect")
        for spec in source.feeds
    )
    sender = regexp_extract("file_name", "(?s)^(.*)_[0-9]{8}", 1).alias("sender")
    return (
        source.files.unionByName(union_all(invalid_dfs), allowMissingColumns=True)
        .groupBy(sender, "feed")
        .agg(
            count("status").alias("files"),
            count_if(is_file_rejected()).alias("refused_files"),
            F.sum("records").alias("records"),
            count("defect").alias("invalid_records"),
        )
        .withColumn("invalid_rate", try_divide("invalid_records", "records"))
    )


def incomplete_rows(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Return each incomplete record's missing columns and zero-based ``row_index`` within its file."""
    incomplete = mark_missing(records, spec).filter("missing_columns != ''")
    numbered = (
        incomplete
        if "num_ligne" in records.columns
        else number_records(incomplete, among=records)
    )
    return numbered.selectExpr(
        *reversed(delivery_order(records)),
        "num_ligne - 1 AS row_index",
        "missing_columns",
        "rejected",
    )


def count_rejects_per_batch(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Count each batch's total ``records`` and those ``rejected`` as invalid or duplicate."""
    record_counts = (
        validate(records, spec).groupBy("batch_date", "defect", *spec.columns).count()
    )
    return record_counts.groupBy("batch_date").agg(
        F.sum("count").alias("records"),
        (F.sum("count") - count_if(col("defect").isNull())).alias("rejected"),
    )


def flag_reject_rate_spikes(
    batches: DataFrame, partition_cols: Sequence[str], factor: int = 2
) -> DataFrame:
    """Flag batches whose reject rate exceeds ``factor`` times the overall rate of earlier batches in their group."""
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_records = F.sum("records").over(prior_window)
    prior_rejected = F.sum("rejected").over(prior_window)
    # Cross-multiply as decimals so the comparison is exact and cannot overflow.
    decimal_type = "decimal(38,0)"
    is_spike = (
        col("rejected").cast(decimal_type) * prior_records
        > prior_rejected.cast(decimal_type) * col("records") * factor
    )
    return batches.withColumns(
        {
            "reject_rate": col("rejected") / col("records"),
            "earlier_rate": prior_rejected / prior_records,
            "flagged": coalesce(is_spike, lit(False)),
        }
    )
