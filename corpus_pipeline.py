"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, source mixing and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``labels.parquet``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit

from quayside.llm.corpus import WHITE_SPACE, unwrap_row, working_steps, wrap_row
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.mixing import explode_copies
from quayside.llm.queries import (
    mix_by_source_order,
    pack_for_training,
    read_table,
    toxicity_model,
)
from quayside.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents left blank as a result.

    Recomputes ``n_chars`` if the column is present.
    """
    is_emptied = (col("n_dropped") > 0) & (btrim("text", lit(WHITE_SPACE)) == "")
    cleaned_df = drop_repeated_lines(docs.select(wrap_row(), "doc_id", "text")).filter(
        ~is_emptied
    )
    length_update = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_row(cleaned_df, {"text": col("text"), **length_update})


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity over five-word shingles. Documents with no words are kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents are repeated with their original ``doc_id``."""
    return unwrap_row(
        explode_copies(
            mix_by_source_order(docs.select(wrap_row(), "doc_id", "text", "source"))
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into windows of 2,048 token IDs, each with its ``pieces`` and their source ``doc_ids``."""
    return pack_for_training(docs).withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``. Each stage is materialized as Parquet, and only the final output is retained."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with working_steps(spark) as materialize_result:
        for _, stage in intermediate_stages:
            with working_steps(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
