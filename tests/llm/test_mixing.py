from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, avg, col, lit

from quayside.frames import local_frame
from quayside.llm.mixing import mix_sources, explode_copies
from quayside.llm.queries import mix_by_source_order
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_corpus,
    split_words,
)


def create_weights_df(spark, weights):
    return local_frame(
        spark, list(weights.items()), {"source": "string", "weight": "double"}
    )


def group_by_source(mixed_df):
    rows_by_source = defaultdict(list)
    for row in mixed_df.drop("text").collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_are_capped_redistributed_and_met_despite_source_skew(spark, configure):
    configure({"spark.quayside.groupRows": 500})
    # Each source averages 5.5 words per document, and the total budget is 11,000 words.
    doc_counts = {"tiny": 50, "small": 200, "large": 1250, None: 400, "unwanted": 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = create_corpus(
        spark,
        [(n, "w " * (1 + n % 10), "en", source) for n, source in enumerate(sources)],
    )
    weights_df = create_weights_df(
        spark, {"tiny": 5.0, "small": 2.0, "large": 2.0, None: 2.0, "absent": 9.0}
    )
    mixed_df = mix_sources(docs, weights_df)
    targets = {"tiny": 550, "small": 2200, "large": 4125, None: 4125, "unwanted": 0}
    for source, rows in group_by_source(mixed_df).items():
        sampling_rate = targets[source] / (5.5 * doc_counts[source])
        assert (rows[0].source_size, rows[0].target) == (
            5.5 * doc_counts[source],
            pytest.approx(targets[source]),
        )
        assert abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 5
        assert all(abs(row.copies - sampling_rate) < 1 for row in rows)
    assert collect_row_counts(
        mix_sources(docs.repartition(4), weights_df), "doc_id", "copies"
    ) == collect_row_counts(mixed_df, "doc_id", "copies")
    assert collect_row_counts(explode_copies(mixed_df), "doc_id") == +Counter(
        {
            (doc_id,): copies
            for doc_id, copies in collect_row_counts(mixed_df, "doc_id", "copies")
        }
    )


def test_sampling_rates_match_unequal_inclusion_probabilities(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'web' AS source"
    )
    priority = array(lit(1), lit(4), lit(50))[col("doc_id") % 3]
    mixed_df = mix_sources(
        docs, create_weights_df(spark, {"web": 1.0}), budget=1.5, priority=priority
    )
    sampling_stats = sorted(
        mixed_df.groupBy(col("doc_id") % 3)
        .agg(avg("inclusion"), avg("copies") - 1)
        .collect()
    )
    assert [row[1] for row in sampling_stats] == pytest.approx([0.1, 0.4, 1])
    assert [row[2] for row in sampling_stats] == pytest.approx([0.1, 0.4, 1], abs=0.02)
    assert sum(row[2] for row in sampling_stats) == pytest.approx(1.5)


def test_mixing_handles_edge_case_and_empty_corpora(odd, empty):
    rows_by_source = group_by_source(mix_by_source_order(odd))
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in EDGE_CASE_ROWS)
    )
    for source, rows in rows_by_source.items():
        assert sorted(row.size for row in rows) == sorted(
            len(split_words(row[1])) for row in EDGE_CASE_ROWS if row[3] == source
        )
        assert abs(sum(row.size * row.copies for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )
        assert all(0 <= row.copies <= 2 and row.row == "mine" for row in rows)
    assert mix_by_source_order(empty).isEmpty()
