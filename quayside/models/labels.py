"""Predict a code from the words in a name using weighted voting.

Each word votes for the codes it co-occurs with, in proportion to frequency. Its weight grows with how
concentrated it is on one code, so a noun that identifies a product range outweighs any number of sizes
and colours. The model is a sparse table, built with aggregations and applied with a join, so it scales
to any number of words and codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from quayside.operators.joins import lookup_join

# Sentinel word added to every name, so a name with no known words falls back to the most frequent code.
_ANY_NAME = ""
# Pseudocount added to each word's total, so words seen only once or twice carry little weight.
_VOTE_SMOOTHING = 1.0


def _words(name: Column) -> Column:
    words = regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_union(words, array(lit(_ANY_NAME)))


def train_word_votes(df: DataFrame, name_col: str, code_col: str) -> DataFrame:
    """Compute each ``word``'s ``vote`` for every ``code`` it co-occurs with.

    Votes are decimals so that their sums do not depend on row order.
    """
    occurrences_df = df.select(
        explode(_words(col(name_col))).alias("word"), col(code_col).alias("code")
    )
    pair_counts_df = occurrences_df.groupBy("word", "code").agg(
        count("*").cast("double").alias("sightings")
    )
    word_stats_df = pair_counts_df.groupBy("word").agg(
        (F.sum("sightings") + _VOTE_SMOOTHING).alias("total"),
        F.sum(col("sightings") ** 2).alias("squares"),
        F.max("sightings").alias("most"),
    )
    # The probability that two occurrences of the word share a code, squared to downweight ambiguous words.
    weight = (col("squares") / col("total") ** 2) ** 2
    vote = weight * col("sightings") / col("total")
    return lookup_join(pair_counts_df, word_stats_df, ["word"]).select(
        "word", "code", vote.cast("decimal(28,24)").alias("vote")
    )


def suggest_from_names(df: DataFrame, name_col: str, votes_df: DataFrame) -> DataFrame:
    """Add ``suggested_code`` and ``confidence``. Each distinct name is scored once.

    The confidence is the code's share of the votes.
    """
    words_df = (
        df.select(name_col)
        .distinct()
        .withColumn("word", explode(_words(col(name_col))))
    )
    scores_df = (
        lookup_join(words_df, votes_df, ["word"], "inner")
        .groupBy(name_col, "code")
        .agg(F.sum("vote").alias("score"))
    )
    predictions_df = scores_df.groupBy(name_col).agg(
        F.max(struct("score", "code"))["code"].alias("suggested_code"),
        expr(
            "coalesce(try_divide(double(max(score)), double(sum(score))), 1 / count(*)) AS confidence"
        ),
    )
    return lookup_join(df, predictions_df, [name_col])


def measure_accuracy(
    predictions_df: DataFrame, code_col: str, training_df: DataFrame
) -> tuple[int, float | None]:
    """Return the number of rows whose true code occurs in ``training_df``, and the accuracy on those rows."""
    eval_df = lookup_join(
        predictions_df, training_df.select(code_col).distinct(), [code_col], "left_semi"
    )
    return tuple(
        eval_df.selectExpr(
            "count(*)", f"avg(int(suggested_code = `{code_col}`))"
        ).first()
    )
