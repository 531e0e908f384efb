import os
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.packing import pack_sequences
from quayside.llm.round_robin import Mixture
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n.,'sSJIaΣ",
    "<|endoftext|>",
    "<|Endoftext|>",
    "\N{COMBINING CARON}",
    "\N{COMBINING DOT ABOVE}",
]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_round_trip(sequences, rows, sequence_length):
    """Assert that sequences are gapless, all but the last are full, and each token appears once at its recorded offset."""
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(sequence.n_tokens == sequence_length for sequence in sequences[:-1])
    actual = Counter()
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else sequence_length
        )
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            piece_tokens = enumerate(
                token_ids[offset : (offset := offset + piece.length)], piece.start
            )
            actual.update(
                (piece.doc_id, piece.doc_tokens, position, token)
                for position, token in piece_tokens
            )
        assert offset == sequence.n_tokens
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )
    assert actual == expected


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer, word_break = tokens.load_tokenizer(tokenizer_file(name))
    encoder = tokens.Encoder(tokenizer, word_break)
    assert (word_break is not None) == by_word

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)), min_size=1)
    )
    def assert_matches_reference(fragment_lists):
        texts = ["".join(fragments) for fragments in fragment_lists]
        token_ids, counts = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (token_ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            [len(ids) for ids in expected],
        )

    assert_matches_reference()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 9)), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_independent_blocks_drain_queues_with_bounded_deficits(
    queues, sequences_per_block
):
    lengths = [length for length, _ in queues]
    sequence_length = 16
    mixture = Mixture(lengths, [Fraction(weight) for _, weight in queues])
    emitted = np.zeros(len(queues))
    for start in range(0, mixture.total, sequence_length * sequences_per_block):
        for allocations in mixture.grants(
            start,
            min(start + sequence_length * sequences_per_block, mixture.total),
            sequence_length,
        ):
            assert allocations.min() >= 0 and allocations.sum() == min(
                sequence_length, mixture.total - emitted.sum()
            )
            emitted += allocations
            assert abs(mixture.due(int(emitted.sum())) - emitted).max() < 2
    assert emitted.tolist() == lengths


def test_sequences_match_target_proportions_until_a_source_is_exhausted(spark):
    rows = [
        (
            n,
            generate_text(n, 20 + n % 50),
            "en",
            ["web", "web", "books", None, f"rare{n}"][n % 5],
        )
        for n in range(100)
    ]
    packed_df = pack_sequences(
        create_corpus(spark, rows),
        tokenizer_file(),
        1,
        100,
        {"books": 0.5, None: 0.125},
        max_queues=1,
        block_windows=3,
    )
    sequences = sorted(packed_df.collect())
    assert_round_trip(sequences, rows, 100)
    token_counts = defaultdict(lambda: np.zeros(len(sequences)))
    for sequence in sequences:
        for piece in sequence.pieces:
            token_counts[piece.source][sequence.sequence_id] += piece.length
    exhaustion_index = int(token_counts["books"].sum() // 50)
    assert exhaustion_index > 20
    for source, target_tokens in (("books", 50), (None, 12.5)):
        assert (
            abs(
                np.cumsum(token_counts[source][:exhaustion_index] - target_tokens)
            ).max()
            <= 2
        )


def test_sources_sharing_a_queue_are_evenly_interleaved(spark):
    rows = [
        (n, generate_text(0, 5), "en", f"site{n // 8}" if n >= 8 else None)
        for n in range(8 * 300)
    ]
    sequences = sorted(
        pack_sequences(create_corpus(spark, rows), tokenizer_file(), 1).collect()
    )
    assert_round_trip(sequences, rows, 2048)
    total_tokens = sum(sequence.n_tokens for sequence in sequences)
    emitted = Counter({row[3]: 0 for row in rows})
    for sequence in sequences:
        for piece in sequence.pieces:
            emitted[piece.source] += piece.length
        assert (
            abs(np.array(list(emitted.values())) - emitted.total() / 300).max()
            <= total_tokens / len(rows) + 2
        )


def test_packing_handles_edge_case_and_empty_corpora(odd, empty):
    assert_round_trip(
        sorted(pack_sequences(odd, tokenizer_file(), 1).collect()), EDGE_CASE_ROWS, 2048
    )
    assert pack_sequences(empty, tokenizer_file(), 1).isEmpty()
    with pytest.raises(ValueError, match="proportions"):
        pack_sequences(odd, tokenizer_file(), 1, proportions={"web": 0.7, "books": 0.7})
