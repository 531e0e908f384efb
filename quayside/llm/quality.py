"""Quality filtering: two fixed rules, followed by outlier detection per language and source.

Fixed thresholds tuned for one language or site do not generalize to others. Instead, each language and
source gets a robust estimate of the mean and covariance of its text statistics, which tolerates up to 25%
low-quality documents. Documents are rejected based on their Mahalanobis distance under that estimate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    sqrt,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm.corpus import (
    ROW_KEY,
    filter_by_row_key,
    row_key,
    salted_join,
    working_steps,
)
from quayside.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_estimates,
    squared_distance,
    whitening_column,
)
from quayside.llm.words import (
    Words,
    is_ascii_letter,
    run_starts,
    run_sums,
    mix64,
    text_udf,
)
from quayside.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_short_words",
    "n_stutters",
)

# Feature expressions, each mapped to a minimum standard deviation that applies even to very uniform sources.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_words / n_lines)": 0.4,
    "sqrt(n_symbols / n_words)": 0.06,
    "n_dup_lines / n_lines": 0.12,
    "n_repeat_words / n_words": 0.07,
    "n_capitals / word_chars": 0.03,
    "n_non_letters / word_chars": 0.05,
    "n_short_words / n_words": 0.03,
    "n_stutters / n_words": 0.03,
}

# Word count at which sampling noise affects the statistics about as much as writing style does.
_NOISY_WORDS = 40
# Document count at which the source-level and language-level estimates are weighted equally.
_MIN_RELIABLE_ROWS = 100


def evaluate_quality(
    docs: DataFrame, support: float = 0.75, confidence: float = 0.9999
) -> DataFrame:
    """Return ``doc_id``, the text ``COUNTS``, ``base_failed``, ``distance``, ``kept`` and the row key for each row.

    A text fails the base rules if it has fewer than 10 words or over 20% of its words are in repeated 5-grams.
    These rows, including null and empty texts, have a null distance and are rejected. For the rest, a model is
    fitted per ``lang`` and ``source`` on the most concentrated ``support`` fraction of rows. A document is kept
    if its distance is within the ``confidence`` quantile expected under a normal distribution.

    Short texts get a higher tolerance, and small sources are shrunk towards the language-level estimate. Null is a
    regular language or source, duplicate rows are all counted, and the only document in a language is kept.
    """
    dimensions = len(STATISTICS)
    counts = text_udf(_count, ", ".join(f"{name} long" for name in COUNTS))("text")
    group_keys = [
        _group_key("lang").alias("language"),
        _group_key("lang", "source").alias("group"),
    ]
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = when(
        ~base_failed,
        array(
            *(expr(statistic) / min_std for statistic, min_std in STATISTICS.items())
        ),
    )
    with working_steps(docs.sparkSession) as persist:
        doc_counts = materialize(
            docs.select("doc_id", *row_key(), *group_keys, counts.alias("counts"))
        )
        featurized = doc_counts.select("*", "counts.*").withColumns(
            {"base_failed": base_failed, "point": features}
        )
        passed = featurized.filter("NOT base_failed")
        points = materialize(
            passed.select(explode(array("language", "group")).alias("group"), "point")
        )
        estimates = fit_robust_estimates(points, dimensions, support)
        models = materialize(
            _blend_estimates(
                passed.select("language", "group").distinct(), estimates, dimensions
            )
        )

        distance = sqrt(
            squared_distance(dimensions)
            * col("n_words")
            / (col("n_words") + _NOISY_WORDS)
        )
        is_kept = ~col("base_failed") & (
            col("distance") <= chi_squared_quantile(confidence, dimensions) ** 0.5
        )
        scored = salted_join(featurized, models, ["group"]).withColumn(
            "distance", distance
        )
        return persist(
            scored.select(
                "doc_id",
                *COUNTS,
                "base_failed",
                "distance",
                is_kept.alias("kept"),
                *ROW_KEY,
            )
        )


def drop_low_quality(
    docs: DataFrame, support: float = 0.75, confidence: float = 0.9999
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return filter_by_row_key(
        docs, evaluate_quality(docs, support, confidence).filter("kept")
    )


def _group_key(*columns: str) -> Column:
    return xxhash64(to_json(array(*(col(column).cast("string") for column in columns))))


def _blend_estimates(
    groups: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    language_estimates = estimates.selectExpr(
        "group AS language", "centre AS usual_centre", "scatter AS usual_scatter"
    )
    joined = salted_join(
        materialize(groups.join(estimates, "group")),
        language_estimates,
        ["language"],
        "inner",
    )
    # In small groups, outliers can skew the estimate and mask themselves, so the source's weight starts very low.
    weight = 1 / (1 + (_MIN_RELIABLE_ROWS / col("rows")) ** 2)
    centre, scatter = (
        zip_with(
            name,
            f"usual_{name}",
            lambda value, prior: weight * value + (1 - weight) * prior,
        )
        for name in ("centre", "scatter")
    )
    return joined.select(
        "group",
        centre.alias("centre"),
        whitening_column(scatter, dimensions).alias("whitening"),
    )


def _count(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data, hashes = words.data, words.hashes()
    byte_masks = {
        "word_chars": words.inside & (data & 0xC0 != 0x80),
        "n_symbols": np.any([data == symbol for symbol in SYMBOLS], axis=0),
        "n_capitals": (data >= ord("A")) & (data <= ord("Z")),
        "n_non_letters": words.inside & (data < 0x80) & ~is_ascii_letter(data),
    }
    word_masks = {
        "n_repeat_words": _in_repeated_windows(words, hashes),
        "n_short_words": words.lengths <= 3,
        "n_stutters": ~run_starts(words.owners, hashes),
    }
    counts = {name: run_sums(mask, words.offsets) for name, mask in byte_masks.items()}
    counts |= {name: run_sums(mask, words.bounds) for name, mask in word_masks.items()}
    doc_lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts["n_words"] = words.counts
    counts["n_lines"] = [len(lines) for lines in doc_lines]
    counts["n_dup_lines"] = [len(lines) - len(set(lines)) for lines in doc_lines]
    return pa.record_batch({name: counts[name] for name in COUNTS}).to_struct_array()


def _in_repeated_windows(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes, is_complete = words.windows(hashes, REPEAT_WINDOW)
    keys = (ngram_hashes + mix64(words.owners.astype(np.uint64)))[is_complete]
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    repeat_starts = np.flatnonzero(is_complete)[
        order[~(is_first & np.roll(is_first, -1))]
    ]
    covered = np.zeros(len(hashes), bool)
    covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
