from collections import Counter

import numpy as np
import pytest

from quayside.frames import local_frame
from quayside.llm.quality import drop_low_quality, evaluate_quality
from quayside.llm.robust_covariance import chi_squared_quantile, fit_robust_estimates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_corpus,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_chi_squared_quantiles_match_reference_values():
    assert [
        chi_squared_quantile(0.975, 2),
        chi_squared_quantile(0.5, 9),
    ] == pytest.approx([7.3778, 8.3428], abs=1e-4)


def test_group_estimates_are_robust_to_20_percent_outliers(spark, configure):
    configure({"spark.quayside.groupRows": 2000})
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    clusters = [
        (1, (50, -20), covariance, 4000),
        (1, (110, -80), np.eye(2), 1000),
        (2, (0, 0), 4 * covariance, 3000),
    ]
    rows = [
        (group, point)
        for group, *params in clusters
        for point in rng.multivariate_normal(*params).tolist()
    ]
    points_df = local_frame(
        spark, [*rows, (3, [7.0, 7.0])], {"group": "bigint", "point": "array<double>"}
    )
    contaminated, clean, singleton = sorted(
        fit_robust_estimates(points_df.coalesce(2), 2, 0.75).collect()
    )
    assert (contaminated.rows, contaminated.centre) == (
        5000,
        pytest.approx([50, -20], abs=1.5),
    )
    assert contaminated.scatter == pytest.approx(covariance.ravel(), rel=0.15)
    assert clean.scatter == pytest.approx(4 * covariance.ravel(), rel=0.15)
    assert (singleton.centre, singleton.scatter) == (
        pytest.approx([7, 7]),
        pytest.approx([1, 0, 0, 1]),
    )


def test_drops_low_quality_documents_unless_typical_of_their_group(spark):
    # Corrupt texts with table separators, symbols, repeated words, all caps and concatenated words.
    corruptions = [
        " | ".join,
        "### ".join,
        lambda words: " ".join(f"{word} {word}" for word in words),
        lambda words: " ".join(words).upper(),
        lambda words: " ".join(map("".join, zip(words[::3], words[1::3], words[2::3]))),
    ]
    clean_rows = [
        (n, generate_text(n, 30 + n), "en", ["web", "books", f"rare{n}"][n % 3])
        for n in range(300)
    ]
    corrupted_rows = [
        (1000 + n, corruptions[n % 5](generate_text(-n, 120).split()), "en", "web")
        for n in range(20)
    ]
    tabular_rows = [
        (2000 + n, " | ".join(generate_text(n, 120).split()), None, None)
        for n in range(60)
    ]
    filtered_df = drop_low_quality(
        create_corpus(spark, clean_rows + corrupted_rows + tabular_rows)
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        row[0] for row in clean_rows + tabular_rows if not base_counts(row[1])[-1]
    }


def test_base_counts_handle_edge_case_and_empty_corpora(spark, odd, empty):
    boundary_texts = ["a b c d e " * 2 + generate_text(1, n) for n in (39, 40)] + [
        "a a a a a a",
        "x\nx \nx\n \n \nx\r",
        "<#é*$%&|>",
    ]
    quality_df = evaluate_quality(
        odd.unionByName(
            create_corpus(spark, [(20, text) for text in boundary_texts]),
            allowMissingColumns=True,
        )
    )
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        map(base_counts, [row[1] for row in EDGE_CASE_ROWS] + boundary_texts)
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert evaluate_quality(empty).isEmpty()
