"""An exact unigram language model, used as a baseline for other scores.

The vocabulary table grows with the corpus. The number of frequent words is bounded by definition, so they
are broadcast and looked up map-side. Only each text's rare words are joined to the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from quayside.llm.corpus import (
    salted_join,
    unwrap_row,
    text_or_empty,
    working_steps,
    wrap_row,
)
from quayside.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    run_sums,
    text_udf,
    text_slices,
)
from quayside.scratch import materialize

# Fewer than N words can each exceed 1/N of all tokens. Together with the length limit, this bounds the broadcast size.
_MAX_FREQUENT_WORDS = 2**21
_MAX_FREQUENT_BYTES = 24
_COUNTING_BYTES = 2**23


def unigram_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` to the corpus, and drop its text.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. ``base_score`` is the sum over
    them of log10((c + 0.5) / (N + 0.5 * (V + 1))), where the token occurs c times among the N tokens (V distinct)
    in ``training``. A null or empty text has only the end-of-text token. If ``training`` is empty, every score is 0.
    """
    with working_steps(docs.sparkSession) as keep_result:
        texts_df = training.select(text_or_empty().alias("text"))
        by_word = texts_df.mapInArrow(_count_words, "word binary, times long").groupBy(
            "word"
        )
        vocab_df = materialize(by_word.agg(F.sum("times").alias("times")))
        num_words, vocab_size = vocab_df.agg(F.sum("times"), count("*")).first()
        num_end_tokens = training.count()
        num_tokens, vocab_size = (num_words or 0) + num_end_tokens, vocab_size + (
            num_end_tokens > 0
        )

        # A token's lift is its log probability minus that of an unseen token.
        lifts_df = vocab_df.withColumn("lift", F.log10(2 * col("times") + 1))
        is_frequent = (col("times") > num_tokens / _MAX_FREQUENT_WORDS) & (
            length("word") <= _MAX_FREQUENT_BYTES
        )
        looked_up_df = docs.select(
            wrap_row(), _look_up(lifts_df.filter(is_frequent)).alias("found")
        )
        indexed_df = materialize(
            looked_up_df.select(
                col("row").dropFields("text").alias("row"),
                "found.*",
                monotonically_increasing_id().alias("number"),
            )
        )
        rare_words_df = indexed_df.select("number", explode("others").alias("word"))
        matched_df = salted_join(
            rare_words_df, lifts_df.filter(~is_frequent), ["word"], "inner"
        )
        rare_totals_df = matched_df.groupBy("number").agg(
            count("*").alias("n_rare"), F.sum("lift").alias("rare_lift")
        )
        unseen_log_prob = log10(0.5 / (num_tokens + 0.5 * (vocab_size + 1)))
        scores = {
            "n_tokens": col("n_words") + 1,
            "n_known": col("n_frequent") + col("n_rare") + int(num_end_tokens > 0),
            "train_tokens": lit(num_tokens).cast("long"),
            "base_score": (col("n_words") + 1) * unseen_log_prob
            + col("lift")
            + col("rare_lift")
            + log10(2 * num_end_tokens + 1),
        }
        return keep_result(
            unwrap_row(
                indexed_df.join(rare_totals_df, "number", "left").fillna(
                    0, ["n_rare", "rare_lift"]
                ),
                scores,
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNTING_BYTES):
            counts = (
                Words.of(pc.ascii_lower(batch["text"][row_slice]))
                .spellings()
                .value_counts()
            )
            yield pa.record_batch(counts.flatten(), ["word", "times"])


def _look_up(frequent_df: DataFrame) -> Column:
    broadcast_vocab = frequent_df.sparkSession.sparkContext.broadcast(
        frequent_df.select("word", "lift").toArrow().combine_chunks()
    )

    def look_up_frequent(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        word_bytes = words.spellings()
        lifts = (
            broadcast_vocab.value["lift"]
            .take(pc.index_in(word_bytes, broadcast_vocab.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        miss_counts = run_sums(lifts == 0, words.bounds)
        columns = {
            "n_words": words.counts,
            "n_frequent": words.counts - miss_counts,
            "lift": run_sums(lifts, words.bounds, np.float64),
            "others": to_list_array(
                lengths_to_offsets(miss_counts), word_bytes.filter(lifts == 0)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return text_udf(
        look_up_frequent,
        "n_words long, n_frequent long, lift double, others array<binary>",
    )("text")
