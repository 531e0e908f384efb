import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import jaccard_join
from quayside.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from quayside.llm.parity_sketch import ShingleSets, Sketches
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_corpus,
    lower,
    generate_text,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def get_shingles(text, width):
    words = split_words(lower(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_jaccard_components(rows, width, threshold):
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= round(100 * threshold) * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    for i, row in enumerate(rows):
        component_id = min(
            (rows[j][0] for j in components[i] if rows[j][0] is not None), default=None
        )
        yield row[0], len(shingle_sets[i]), component_id, degrees[i]


def generate_near_duplicates(seed):
    """Generate star and chain clusters of near-duplicates of varying length, plus unrelated texts sharing a prefix."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 12, 25, 47, 60, 98, 200, 400):
        for is_chain in (False, True):
            base = generate_text(rng.random(), length).split()
            for _ in range(12):
                variant = list(base)
                for _ in range(rng.randrange(2 + length // 40)):
                    pos = rng.choice([len(variant), rng.randrange(len(variant) + 1)])
                    variant[pos : pos + rng.randrange(2)] = generate_text(
                        rng.random(), rng.randrange(2)
                    ).split()
                texts.append(" ".join(variant))
                base = variant if is_chain else base
    texts += [f"{generate_text('common', 60)} {generate_text(n, n)}" for n in range(60)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(1, 400),
    st.sampled_from(["1/3", "1/2", "4/5", "9/10", "1"]),
    st.randoms(use_true_random=False),
)
def test_signature_overlap_exceeds_min_slack_at_threshold(union_size, threshold, rng):
    threshold = Fraction(threshold)
    diff_size = int(union_size * (1 - threshold))
    start = rng.randrange(10**6)
    words = [f"w{start + n}" for n in range(union_size)]
    offset = rng.randint(0, diff_size)
    shingle_sets = ShingleSets.of(
        pa.array(
            [
                " ".join(words[offset:]),
                " ".join(words[: union_size - diff_size + offset]),
            ]
        ),
        1,
    )
    sketches = Sketches.of(shingle_sets, np.arange(2), threshold)
    signatures = [
        set(chunk) for chunk in np.split(sketches.signatures, sketches.offsets[1:-1])
    ]
    assert any(
        len(signatures[left] & signatures[right])
        > min(sketches.slack[left], sketches.slack[right])
        for left, right in combinations(range(len(signatures)), 2)
        if sketches.owners[left] != sketches.owners[right]
    )


@pytest.mark.parametrize("width, threshold, tile_rows", [(3, 0.9, 512), (2, 0.7, 5)])
def test_links_and_components_match_all_pairs_reference(
    spark, width, threshold, tile_rows
):
    rows = generate_near_duplicates(width)
    linked_df = link_similar_documents(
        create_corpus(spark, rows), width, threshold, tile_rows=tile_rows
    )
    assert collect_row_counts(linked_df, *RESULT_COLUMNS) == Counter(
        reference_jaccard_components(rows, width, threshold)
    )


def test_keeps_one_document_per_component_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.quayside.groupRows": 40}
    )
    monkeypatch.setattr(jaccard_join, "_MAX_BROADCAST_KEYS", 0)
    rows = generate_near_duplicates(5) + [
        (2000 + n, f"{generate_text('hot', 150)} {n // 2}") for n in range(150)
    ]
    expected = {
        (component_id,)
        for _, _, component_id, _ in reference_jaccard_components(rows, 5, 0.8)
    }
    assert collect_row_counts(
        drop_near_duplicates(create_corpus(spark, rows)), "doc_id"
    ) == Counter(expected)


def test_jaccard_join_handles_edge_case_and_empty_corpora(odd, empty):
    linked_df = link_similar_documents(odd, 3, 0.9)
    assert collect_row_counts(linked_df, *RESULT_COLUMNS) == Counter(
        reference_jaccard_components(EDGE_CASE_ROWS, 3, 0.9)
    )
    assert link_similar_documents(empty).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        link_similar_documents(odd, threshold=0)
