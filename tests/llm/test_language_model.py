import pickle
import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from math import log10
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import context_tables, language_model, unigram
from quayside.llm.context_mixing import (
    PrefixCode,
    TextStream,
    cells_from_counts,
    count_decisions,
    iter_counter_indices,
    table_offsets,
)
from quayside.llm.language_model import score_texts, train_language_model
from quayside.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    lower,
    generate_text,
    split_words,
)

TRAINING_ROWS = [(n, generate_text(n, 150)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_corpus(spark, TRAINING_ROWS), table_bits=18)


def test_distributed_counts_match_local_counts(model):
    counts = np.zeros(2 * table_offsets(18)[-1], np.int64)
    count_decisions(
        counts,
        TextStream(pa.array([text for _, text in TRAINING_ROWS])),
        model.mixer.code,
        18,
    )
    stripes = np.split(counts, range(2**13, len(counts), 2**13))
    assert np.array_equal(
        np.concatenate([cells_from_counts(stripe) for stripe in stripes]), model.cells
    )


def test_next_byte_probabilities_sum_to_one(model):
    stream = TextStream(pa.array(["ba de fi"]))
    total = 0
    for byte in range(256):
        stream.data[stream.starts + 4] = byte
        total += (
            model.mixer._predict(model.cells, stream, stream.starts + 4)
            .chances.astype(float)
            .prod()
        )
    assert total == pytest.approx(1, abs=1e-5)
    assert (
        PrefixCode.suiting(TextStream(pa.array([], pa.string()))).lengths.tolist()
        == [8] * 256
    )


def test_bits_per_byte_is_low_for_unseen_text_and_higher_for_corrupted_text(
    spark, model
):
    text = generate_text("unseen", 400)
    # Shuffle the characters to simulate corrupted text.
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    rows = list(
        enumerate([text, text[::-1], shuffled, f"  {text.replace('ba', 'BA')}\n"])
    )
    scored = sorted(score_texts(create_corpus(spark, rows), model).collect())
    original_bpb, reversed_bpb, shuffled_bpb, reformatted_bpb = (
        row.bits_per_byte for row in scored
    )
    assert original_bpb < 2.4 and original_bpb * 1.5 < min(reversed_bpb, shuffled_bpb)
    assert reformatted_bpb == pytest.approx(original_bpb)
    assert scored[0].score == pytest.approx(
        -log10(2) * original_bpb * (len(" ".join(text.split()).encode()) + 2)
    )


def test_prefix_code_and_mixer_train_on_all_texts_regardless_of_length(spark):
    texts = [generate_text(n, 4000) for n in range(8)] + ["qxj " * 5000]
    mixer = train_language_model(
        create_corpus(spark, list(enumerate(texts))), table_bits=18
    ).mixer
    assert all(
        map(np.array_equal, mixer.code, PrefixCode.suiting(TextStream(pa.array(texts))))
    )
    assert np.ptp(mixer.weights) > 0.1 and mixer.refinements.any()


def test_tables_scale_with_context_count_to_avoid_rare_word_collisions(spark):
    rng = random.Random(1)
    # Random strings simulate a large vocabulary of rare names.
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=11)) for _ in range(500))
        for _ in range(101)
    ]
    train_df = create_corpus(spark, list(enumerate(texts[1:] * 2)))
    model = train_language_model(train_df)
    assert (
        table_offsets(model.mixer.table_bits)[-1]
        > table_offsets(24)[-1]
        > len(model.cells)
    )
    unseen, seen = sorted(
        score_texts(create_corpus(spark, list(enumerate(texts[:2]))), model).collect()
    )
    assert seen.bits_per_byte < 1 and unseen.bits_per_byte > 4


def test_rare_context_among_frequent_contexts_is_not_treated_as_unseen():
    unseen, rare, *_ = cells_from_counts(np.array([0, 0, 0, 1] + [50, 50] * 10)) & 3
    assert (unseen, rare) == (0, 1)


@pytest.mark.parametrize("broadcast_cells", [0, 2**18])
def test_joined_and_broadcast_tables_produce_same_scores(
    spark, odd, empty, model, monkeypatch, broadcast_cells
):
    expected_df = score_texts(odd, model)
    monkeypatch.setattr(context_tables, "_MAX_BROADCAST_CELLS", broadcast_cells)
    monkeypatch.setattr(context_tables, "_JOINED_STRIPE", 2**16)
    joined_model = train_language_model(
        create_corpus(spark, TRAINING_ROWS), table_bits=18
    )
    assert len(joined_model.cells) < len(model.cells)
    scored_df = score_texts(odd, replace(joined_model, mixer=model.mixer))
    assert scored_df.dtypes == expected_df.dtypes
    assert np.allclose(
        *(
            sorted(df.select("n_bytes", "score").collect())
            for df in (scored_df, expected_df)
        )
    )
    assert score_texts(empty, joined_model).isEmpty()


def test_large_table_storage_and_lookup_requests_are_compact(spark, model):
    def measure_size(df):
        length_expr = " + ".join(
            f"length({name})" for name, dtype in df.dtypes if dtype == "binary"
        )
        return df.selectExpr(
            "count(*) AS rows", f"sum({length_expr}) / {text_bytes} AS per_byte"
        ).first()

    docs = create_corpus(spark, TRAINING_ROWS).coalesce(1)
    code = model.mixer.code
    table_bits = (14, 16, 18, 31)
    text_bytes = sum(len(text.encode()) for _, text in TRAINING_ROWS)
    bundle_df = docs.selectExpr(
        "0L AS bundle", "monotonically_increasing_id() AS number", "text"
    )
    table_size = measure_size(
        context_tables.count_tables(
            [docs.filter(f"doc_id % 2 = {fold}") for fold in (0, 1)], code, table_bits
        )
    )
    request_size = measure_size(context_tables._ask(bundle_df, code, table_bits))
    assert (
        request_size.rows <= 128
        and request_size.per_byte < 1.6
        and table_size.per_byte < 3.3
    )


def test_multi_wave_lookup_of_split_bundles_in_large_tables_matches_local_counts(
    spark, model, monkeypatch
):
    monkeypatch.setattr(context_tables, "_SLICE_BYTES", 2**7)
    monkeypatch.setattr(context_tables, "_MERGED_COUNTERS", 2**6)
    mixer, texts = model.mixer._replace(table_bits=(14, 16, 25, 44)), [
        generate_text(n % 12, 12) for n in range(120)
    ]
    stream, docs = TextStream(pa.array(texts)), create_corpus(
        spark, list(enumerate(texts))
    )
    counter_indices = np.sort(
        np.concatenate(
            list(iter_counter_indices(stream, mixer.code, mixer.table_bits))
        ),
        axis=None,
    )
    tables_df = context_tables.count_tables(
        [docs.filter(f"doc_id % 2 = {fold}") for fold in (0, 1)], *mixer[:2]
    )
    table_parts = context_tables.split_tables(
        materialize(tables_df), "cells", mixer.table_bits
    )

    def lookup_expected_cells(positions, edges, position_indices, steps):
        cell_indices = (
            stream.slots(positions, mixer.table_bits)[position_indices]
            + (steps >> 1)[:, None]
        )
        counts = np.diff(
            np.searchsorted(counter_indices, 2 * cell_indices[..., None] + np.arange(3))
        )
        return cells_from_counts(counts).reshape(cell_indices.shape)

    def score_batches(batches):
        for row_ids, cells, batch_stream in batches:
            yield pa.record_batch(
                {"number": row_ids, "bits": mixer.bits(cells, batch_stream)}
            )

    texts += [generate_text("unseen", 100), ""]
    stream, rows = TextStream(pa.array(texts)), [
        (n, n - n % 4, text) for n, text in enumerate(texts)
    ]
    split_bundles_df = spark.createDataFrame(
        sorted(rows, key=lambda row: row[0] % 7 > 0),
        "number long, bundle long, text string",
    )
    costs_df = context_tables.map_with_cells(
        split_bundles_df,
        *table_parts,
        *mixer[:2],
        score_batches,
        "number long, bits double",
        max_waves=2,
    )
    assert np.allclose(
        [row.bits for row in sorted(costs_df.collect())],
        mixer.bits(lookup_expected_cells, stream),
    )


def test_counting_large_tables_by_section_produces_same_model(
    spark, model, monkeypatch
):
    def spy_count_tables(*args):
        section_dfs.append(context_tables.count_tables(*args))
        return section_dfs[-1]

    section_dfs = []
    monkeypatch.setattr(language_model, "count_tables", spy_count_tables)
    monkeypatch.setattr(context_tables, "_LEAST_SECTION", 2**16, raising=False)
    sectioned_model = train_language_model(
        create_corpus(spark, TRAINING_ROWS), table_bits=18
    )
    stripes_by_section = [[row.stripe for row in df.collect()] for df in section_dfs]
    all_stripes = [stripe for stripes in stripes_by_section for stripe in stripes]
    assert (
        len(set(all_stripes))
        == len(all_stripes)
        > 3 * max(map(len, stripes_by_section))
    )
    assert np.array_equal(sectioned_model.cells, model.cells)
    assert np.allclose(sectioned_model.mixer.parameters(), model.mixer.parameters())


def test_fold_counts_are_stored_without_a_full_table_per_fold(spark, model):
    # Append random strings to the common words to simulate rare names that occur in only one fold.
    texts = [
        (n, text + "".join(random.Random(n).choices(ascii_lowercase + "   ", k=300)))
        for n, text in TRAINING_ROWS[:40]
    ]
    code = model.mixer.code
    table_bits = 21
    folds = {"first": texts[:20], "second": texts[20:]}
    tables_df = materialize(
        context_tables.count_tables(
            [create_corpus(spark, rows) for rows in folds.values()], code, table_bits
        )
    )
    for name, rows in folds.items():
        counts = np.zeros(2 * table_offsets(table_bits)[-1], np.int32)
        count_decisions(
            counts, TextStream(pa.array([text for _, text in rows])), code, table_bits
        )
        assert np.array_equal(
            context_tables.split_tables(tables_df, name, table_bits)[0],
            cells_from_counts(counts),
        )
    stored_columns = tables_df.drop("stripe", "places").toArrow().to_pydict()
    sizes = {name: sum(map(len, values)) for name, values in stored_columns.items()}
    assert sum(sizes.values()) < 2.5 * sizes["cells"]


def test_bucketed_join_shuffles_only_lookup_requests(
    spark, configure, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "quayside.scratch._shared_folder",
        lambda _: f"file://{tmp_path}/not a [pattern]",
    )
    docs = create_corpus(spark, TRAINING_ROWS[:20])
    tables_before = spark.catalog.listTables()
    joined_model = train_language_model(docs, table_bits=24)
    assert spark.catalog.listTables() == tables_before
    monkeypatch.setattr(context_tables, "materialize", explain_and_materialize)
    scored = sorted(score_texts(docs, joined_model).collect())
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 2
    configure({"spark.sql.shuffle.partitions": 5})
    assert sorted(score_texts(docs, joined_model).collect()) == scored


def test_prefix_code_pickles_compactly_and_losslessly(model):
    serialized = pickle.dumps(code := model.mixer.code)
    assert all(map(np.array_equal, pickle.loads(serialized), code))
    assert len(serialized) < sum(part.nbytes for part in code) / 3


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_text_stream_does_not_allocate_per_byte_index():
    texts = pa.array([text for _, text in TRAINING_ROWS])
    assert measure_peak_memory(lambda: TextStream(texts)) < 12 * texts.nbytes


def test_merging_partial_counts_copies_only_for_sorting():
    counter_indices = np.random.default_rng(0).integers(-1000, 2**20, 2**19, np.int32)
    partial_counts = [
        (chunk, np.full(len(chunk), 2**31 - 1, np.int32))
        for chunk in np.split(counter_indices, 8)
    ]
    unique_indices, counts = np.unique(counter_indices, return_counts=True)
    assert all(
        map(
            np.array_equal,
            context_tables._merge_partial_counts(partial_counts),
            (unique_indices, counts * (2**31 - 1)),
        )
    )
    assert measure_peak_memory(
        lambda: context_tables._merge_partial_counts(partial_counts)
    ) < 24 * len(counter_indices)


def test_spans_match_normalized_text_and_per_position_context_hashes():
    # Add synthetic edge cases: whitespace, control characters and an overlong word.
    texts = [row[1] or "" for row in EDGE_CASE_ROWS] + [
        " \t",
        "\x00 \x1f\n" + "W" * 40 + " a",
        generate_text("long", 40_000),
    ]
    stream = TextStream(pa.array(texts))
    expected_bytes = b"".join(
        b"".join(word.encode() + b" " for word in split_words(lower(text))) + b"\n"
        for text in texts
    )
    positions = stream.positions()
    spans = list(stream.spans())
    assert stream.data[positions].tobytes() == expected_bytes
    hashes = np.concatenate(
        [np.array(stream.hashes(span))[:, in_text] for span, in_text in spans], axis=1
    )
    assert np.array_equal(hashes, stream.hashes(positions))

    data = stream.data.tobytes()
    word_breaks = np.flatnonzero(np.isin(stream.data, list(b" \n")))
    word_starts = (
        np.maximum(
            word_breaks[np.searchsorted(word_breaks, positions) - lookback],
            positions - 16,
        )
        for lookback in (1, 2)
    )
    for context_hashes, starts in zip(
        hashes.tolist(), (positions - 2, positions - 4, *word_starts)
    ):
        # Contexts are hashed as integers, so trailing zero bytes do not affect the hash.
        contexts = [
            data[start:end].rstrip(b"\0") for start, end in zip(starts, positions)
        ]
        assert (
            len(set(zip(context_hashes, contexts)))
            == len(set(context_hashes))
            == len(set(contexts))
        )


@pytest.mark.parametrize(
    "values", [[], [0], [255, 1], [256], [2**16, 2**24], [-256, 2**31 - 1]]
)
def test_pack_round_trips_integers_of_any_width(values):
    assert (
        context_tables._unpack(
            context_tables._pack(np.array(values, np.int64))
        ).tolist()
        == values
    )


def test_scores_are_independent_of_chunk_size(spark, monkeypatch):
    def train_and_score():
        return sorted(
            score_texts(
                docs, train_language_model(docs.filter("doc_id > 3"), table_bits=24)
            ).collect()
        )

    docs = create_corpus(spark, TRAINING_ROWS[:12]).coalesce(1)
    expected = train_and_score()
    monkeypatch.setattr(context_tables, "_PIECE", 37)
    assert train_and_score() == expected


def test_scoring_handles_edge_case_and_empty_corpora(odd, empty):
    scored = (
        score_texts(odd, train_language_model(odd, table_bits=16))
        .select("score", "n_bytes", "row")
        .collect()
    )
    expected_sizes = [
        sum(len(word.encode()) + 1 for word in split_words(row[1])) + 1
        for row in EDGE_CASE_ROWS
    ]
    assert sorted(row.n_bytes for row in scored) == sorted(expected_sizes)
    assert all(-np.inf < row.score < 0 and row.row == "mine" for row in scored)
    empty_model = train_language_model(empty, table_bits=16)
    assert score_texts(
        odd.filter("doc_id = 1"), empty_model
    ).first().bits_per_byte == pytest.approx(8)
    assert score_texts(empty, empty_model).isEmpty()


@pytest.mark.parametrize("condition", ["source = 'web'", "false"])
def test_unigram_baseline_matches_local_counts_for_frequent_and_rare_words(
    odd, monkeypatch, condition
):
    monkeypatch.setattr(unigram, "_MAX_FREQUENT_WORDS", 40)
    tokenized_docs = [
        (row[3], [*split_words(lower(row[1])), ""]) for row in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token
        for source, tokens in tokenized_docs
        if source == "web" and condition != "false"
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for _, tokens in tokenized_docs
    )
    scored_df = unigram.unigram_scores(odd, odd.filter(condition))
    assert np.allclose(
        sorted(scored_df.select("n_tokens", "n_known", "base_score").collect()),
        expected,
    )
    assert scored_df.first().train_tokens == counts.total()
