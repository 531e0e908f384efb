"""Tests for the built-in corpus jobs and the pipeline, run against the sample tables."""

import os
import struct
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import queries, queries_sql
from quayside.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_corpus,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize("name", ["line_dedup", "exact_dedup", "jaccard_join"])
def test_job_matches_reference_sql(spark, folder, duck, name):
    result_df = getattr(queries, name)(spark, folder)
    expected = duck.sql(getattr(queries_sql, f"{name.upper()}_SQL"))
    assert (result_df.columns, collect_row_counts(result_df, "*")) == (
        expected.columns,
        Counter(expected.fetchall()),
    )


def test_baseline_matches_sql_and_context_mixing_outperforms_it_on_held_out_texts(
    spark, folder, duck
):
    held_out_ids = [
        doc_id
        for (doc_id,) in duck.sql("SELECT doc_id FROM documents").fetchall()
        if crc32(b"%d" % doc_id) % 5 == 1
    ]
    duck.execute("CREATE TABLE held_out_ids AS SELECT unnest(?)", [held_out_ids])
    scored = sorted(queries.lm_scoring(spark, folder).collect())
    expected = sorted(duck.sql(queries_sql.UNIGRAM_BASELINE_SQL).fetchall())
    assert np.allclose([row[:6] for row in scored], expected, rtol=1e-10)
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = materialize(
        queries.toxicity(spark, data_dir).join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    overall_confusion_matrix = collect_row_counts(
        scored_df.filter("held_out"), "toxic", "predicted"
    )
    assert overall_confusion_matrix[1, 1] >= 10 * overall_confusion_matrix[1, 0]
    # Low-quality documents derived from toxic text keep the toxic label even when no detectable insult remains.
    detectable_df = scored_df.filter(
        "held_out AND NOT (toxic = 1 AND quality = 0 AND n_hits = 0)"
    )
    confusion_matrix = collect_row_counts(detectable_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 20 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 1
    )


def test_unsupervised_quality_rules_agree_with_labels(spark, folder):
    quality_df = queries.quality_rules(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(
        quality_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, True] >= 100 * max(confusion_matrix[1, False], 1)
    assert confusion_matrix[0, False] >= 15 * max(confusion_matrix[0, True], 1)


def test_checksums_match_texts_and_token_ids(spark, folder, duck):
    texts = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    sharded_df = queries.sharding(spark, folder)
    assert collect_row_counts(sharded_df, "doc_id", "text_crc32") == Counter(
        (doc_id, crc32(text.encode())) for doc_id, text in texts.items()
    )
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == 16 and max(shard_sizes) - sum(shard_sizes) / 16 <= max(
        len(text.encode()) for text in texts.values()
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packing(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_token_ids = token_ids[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == crc32(
            struct.pack(f"<{piece.length}I", *piece_token_ids)
        )


def test_stages_transform_edge_case_rows_and_preserve_schema(spark, data_root, odd):
    # Synthetic rows: a mild insult, a shared footer, and two near-duplicates whose lines all differ by one word.
    footer = "\nThis footer is on every page of the site."
    words = generate_text("twin", 300).split()
    synthetic_rows = [
        (20, f"{generate_text(20, 50)} you idiot"),
        (19, footer),
        *((n, generate_text(n, 50) + footer) for n in (21, 22, 23)),
    ]
    synthetic_rows += [
        (24, " ".join([*words, "one"])),
        (25, " ".join([*words, "other"])),
    ]
    docs = odd.unionByName(
        create_corpus(spark, synthetic_rows), allowMissingColumns=True
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd.dtypes
        docs = stage_outputs[name] = materialize(
            stage(spark, docs, str(data_root / "sf0.01"))
        )

    expected_ids = Counter((row[0],) for row in EDGE_CASE_ROWS + synthetic_rows[2:])
    assert collect_row_counts(
        stage_outputs["toxicity"], "doc_id"
    ) == expected_ids + Counter([(19,)])
    assert collect_row_counts(stage_outputs["line_dedup"], "doc_id") == expected_ids
    assert collect_row_counts(
        stage_outputs["line_dedup"].filter("text LIKE '%footer%'"), "doc_id"
    ) == {(23,): 1}
    assert collect_row_counts(
        stage_outputs["near_duplicates"], "doc_id"
    ) == expected_ids - Counter([(25,), (5,), (None,)])
    first_pieces_df = (
        stage_outputs["packing"].selectExpr("inline(pieces)").filter("start = 0")
    )
    assert (
        collect_row_counts(first_pieces_df, "doc_id")
        == collect_row_counts(stage_outputs["mixing"], "doc_id")
        != collect_row_counts(stage_outputs["near_duplicates"], "doc_id")
    )


def test_pipeline_cleans_up_intermediate_checkpoints(spark, data_root):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    sequences_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1
    assert (
        sequences_df.count() > 50
        and sequences_df.filter("n_tokens < 2048").count() <= 1
    )
