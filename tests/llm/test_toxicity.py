"""Tests for toxicity detection. The insults are either invented or as mild as the tests allow."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.frames import local_frame
from quayside.llm.lexicon import Lexicon, allowed_edits
from quayside.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text

LABEL_TYPES = {"doc_id": "bigint", "toxic": "int"}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[i] + (source_char != target_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def match_penalty(word, term):
    if term.endswith("+"):
        return 0.5 if word.startswith(term[:-1]) and word != term[:-1] else None
    return (
        edits if (edits := edit_distance(word, term)) <= allowed_edits(term) else None
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.from_regex(r"[abé]{1,11}\+?|a{27}[ab]{2}", fullmatch=True), max_size=8),
    st.lists(
        st.from_regex(r"[abéx]{1,12}|a{26}[ab]{1,9}", fullmatch=True), max_size=20
    ),
)
def test_lexicon_matches_nearest_term_by_edit_distance(terms, words):
    lexicon = Lexicon(terms)
    words += [
        word
        for term in terms
        for word in (term[1:], f"b{term}", f"x{term[1:]}x")
        if word and "+" not in word
    ]
    for word, term_index, edits in zip(
        words, *lexicon.match(pa.array(words, pa.string()))
    ):
        min_penalty = min(
            (
                penalty
                for candidate in terms
                if (penalty := match_penalty(word, candidate)) is not None
            ),
            default=None,
        )
        assert (
            (term_index == -1)
            if min_penalty is None
            else (match_penalty(word, lexicon.terms[term_index]), edits)
            == (min_penalty, int(min_penalty))
        )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You are a nitwit.",
        "what a nitwitt!",
        "such a N1TW1T",
        "né…blokhaed,you",
        "dunderheads all",
        "n*twit",
    ]
    abusive += [
        'He wrote "fine" but the nitwit wrote "good"',
        "it's the nitwit's fault, isn't it",
    ]
    benign = [
        'The word "nitwit" is old.',
        "Someone called me a nitwit.",
        "Il a dit « nitwit » hier",
        "a dunder",
    ]
    benign += [
        "She read out “you're a blockhead” and sighed.",
        "a nitwig is a plant",
        "dolts",
        "nothing here",
    ]
    model = ToxicityModel(
        Lexicon(
            ["nitwit", "blockhead", "blokhaedx", "dunder+", "dolt"], ordinary=["nitwig"]
        )
    )
    scored = score_toxicity(
        create_corpus(spark, list(enumerate(abusive + benign))), model
    ).collect()
    assert {row.text for row in scored if row.score >= 0.5} == set(abusive)
    assert all(
        row.text[hit.start : hit.end].lower() == hit.word
        for row in scored
        for hit in row.hits
    )
    assert [(hit.kind, hit.setting) for row in scored[:2] for hit in row.hits] == [
        ("word", "addressed"),
        ("misspelled", "plain"),
    ]


def test_learned_lexicon_generalizes_to_held_out_documents(spark):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(600):
        words = generate_text(doc_id, 80).split()
        if is_toxic := doc_id % 7 == 0:
            insults = [
                "snarfwit",
                "glorbag",
                f"krumb{generate_text(rng.random(), 1)}",
                f"krumb{generate_text(rng.random(), 1)}",
            ]
            words[40:40] = (
                rng.sample(insults, 2)
                if doc_id < 400
                else [rng.choice(["snarfwitt", *insults])]
            )
        rows.append((doc_id, " ".join(words + ["glorbang"] * (doc_id % 5 == 1))))
        labels.append((doc_id, int(is_toxic)))
    # Near-duplicates of a toxic text must not cause its rare benign words to be learned as toxic.
    rows += [
        (1000 + n, f"glorbag quince yarrow jasmine oleander {n}") for n in range(30)
    ]
    rows.append((999, "quince and yarrow"))
    docs = create_corpus(spark, rows)
    train_labels = labels[:400] + [(1000 + n, 1) for n in range(30)]
    model = train_toxicity(docs, local_frame(spark, train_labels, LABEL_TYPES))
    retained_ids = {row.doc_id for row in drop_toxic(docs, model).collect()}
    assert retained_ids == {doc_id for doc_id, is_toxic in labels if not is_toxic} | {
        999
    }


def test_near_duplicates_of_long_toxic_text_do_not_displace_rarer_terms(spark):
    rng = random.Random(5)
    # Random strings simulate the rare benign words of a long text.
    passage = " ".join("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(600))
    insults = {0: "snarfwit", 1: "glorbag"}
    rows = [
        (n, f"{generate_text(n, 80)} {insults.get(n % 40, '')}") for n in range(600)
    ]
    rows += [(1000 + n, f"{passage} {n}") for n in range(40)]
    labels_df = local_frame(
        spark, [(n, int(n >= 1000 or n % 40 in insults)) for n, _ in rows], LABEL_TYPES
    )
    assert train_toxicity(create_corpus(spark, rows), labels_df).lexicon.terms == [
        "glorbag",
        "snarfwit",
    ]
    with pytest.raises(ValueError, match="max_terms"):
        train_toxicity(create_corpus(spark, rows), labels_df, max_terms=1)


def test_toxicity_handles_edge_case_and_empty_corpora(spark, odd, empty):
    labels_df = local_frame(
        spark,
        [(1, 0), (2, None), (None, 1), (4, 1), (4, 0), (5, 0), (10, 0), (77, 1)],
        LABEL_TYPES,
    )
    model = train_toxicity(odd, labels_df, seed_terms=["One"])
    scores = score_toxicity(odd, model).select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.score >= 0.5] == [4]
    assert drop_toxic(odd, model).dtypes == odd.dtypes
    assert score_toxicity(empty, train_toxicity(empty, labels_df)).isEmpty()
