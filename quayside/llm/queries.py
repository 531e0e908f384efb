"""Predefined jobs that run each operator on the tables in a directory and summarize the output for auditing."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    inline,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
)

from quayside.filesystem import glob_escape
from quayside.llm.corpus import text_or_empty
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.jaccard_join import link_similar_documents
from quayside.llm.language_model import score_texts, train_language_model
from quayside.llm.line_dedup import drop_repeated_lines
from quayside.llm.mixing import mix_sources
from quayside.llm.packing import pack_sequences
from quayside.llm.quality import evaluate_quality
from quayside.llm.sharding import assign_shards, write_shards
from quayside.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from quayside.llm.unigram import unigram_scores
from quayside.operators.ordering import with_running_columns, position
from quayside.scratch import scratch_folder

TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(glob_escape(f"{data_dir.rstrip('/')}/{name}.parquet"))


def _in_fold(fold: int) -> Column:
    """Return a predicate that selects one of five deterministic folds by hashing ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of duplicate lines dropped, and a hash of the remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count, using 3-word shingles and a 0.9 Jaccard threshold."""
    linked = link_similar_documents(read_table(spark, data_dir), width=3, threshold=0.9)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained with one fold held out."""
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", _in_fold(LANGUAGE_TEST_FOLD).alias("held_out")
    )
    train_docs = docs.filter("NOT held_out")
    scored = unigram_scores(
        score_texts(docs, train_language_model(train_docs)), train_docs
    )
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one fold for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(TOXICITY_TEST_FOLD))
    return train_toxicity(read_table(spark, data_dir), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of lexicon matches."""
    return score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        expr("int(score >= 0.5)").alias("predicted"),
        size("hits").alias("n_hits"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule counts, outlier distance within its language and source, and filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of nearly equal byte size and return a manifest of their contents."""
    sharded = assign_shards(read_table(spark, data_dir), SHARDS)
    return write_shards(sharded, scratch_folder(spark, "shards")).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def mix_by_source_order(docs: DataFrame) -> DataFrame:
    """Resample the corpus to 150% of its word count, with at most two copies of each document.

    ``SOURCE_WEIGHTS`` are assigned round-robin to sources sorted by name, nulls last. A document's sampling
    probability increases with the bit length of its size in bytes, so short fragments get lower priority.
    """
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"mix": lit(True), "unnamed": isnull("source")})
    )
    numbered = with_running_columns(
        sources, ["mix"], ["unnamed", "source"], {"number": position()}
    )
    weight = array(*map(lit, SOURCE_WEIGHTS))[(col("number") - 1) % len(SOURCE_WEIGHTS)]
    log_size = length(F.bin(octet_length(text_or_empty())))
    return mix_sources(
        docs,
        numbered.withColumn("weight", weight),
        budget=1.5,
        max_copies=2,
        priority=log_size,
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and the number of words sampled."""
    mixed = mix_by_source_order(read_table(spark, data_dir))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 2,048-token windows that each match the corpus source mix. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(docs, tokenizer_file, end_id=END_OF_DOCUMENT, window=2048)


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position and a checksum of the token IDs at that position in its window."""
    windows = pack_for_training(read_table(spark, data_dir), tokenizer_dir)
    return windows.select("sequence_id", "input_ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(input_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
