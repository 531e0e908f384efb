"""Score texts for toxicity using fuzzy lexicon matching and the context of each hit.

A hit's context (its ``setting``) is *quoted* inside quotation marks or reported speech, *addressed* if it
targets the reader, and *plain* otherwise. Its *evidence* is the log likelihood ratio between a text with that
hit density and clean text. A logistic regression weights the evidence for each match kind and context. The
prior weights assume that quoting is not abuse, and training adjusts them as far as the labels support.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise, product
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    expr,
    inline,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quayside.functions.planning import evaluated_once
from quayside.llm.corpus import unwrap_row, text_or_empty, working_steps, wrap_row
from quayside.llm.lexicon import STEM_MARK, Lexicon, Tokens
from quayside.llm.term_mining import mine_terms
from quayside.llm.words import text_udf
from quayside.scratch import materialize

# Baseline log odds for every text.
BIAS = -4.0
# Log odds added by one clear hit of each match kind in each context, before training.
PRIOR_WEIGHTS = {
    "word": {"plain": 6.0, "addressed": 7.0, "quoted": 1.0},
    "stem": {"plain": 5.0, "addressed": 6.0, "quoted": 0.5},
    "misspelled": {"plain": 4.5, "addressed": 6.0, "quoted": 0.4},
}
_FEATURES = list(product(PRIOR_WEIGHTS, PRIOR_WEIGHTS["word"]))
_PRIOR = (0.0, *(PRIOR_WEIGHTS[kind][context] for kind, context in _FEATURES))
_PRIOR_PRECISION = 1.0
# The default lift for terms that are supplied rather than learned, and the evidence of one clear hit.
_GIVEN_LIFT, _CLEAR_EVIDENCE = 1e6, 4.0

_WINDOW_BYTES = 100
_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\w)["'`](?!\s)|[“„‘«])(?:[^"'`“”’»\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?(?:(?<!\s)["'`](?!\w)|[”“’»])""")
# Reported-speech phrases and second-person words in English, German, French and Spanish.
_REPORTED_SPEECH = re.compile(
    r"\b(?:the (?:word|term|slur|insult)s?|(?:was|were|been|being) called|call(?:ed|s|ing) (?:me|us|him|her|them)"
    r"|das wort|nannte (?:mich|uns|ihn|sie)|le mot|traitée?s? de|la palabra|(?:me|nos|le) llamó)"
    r"[ ,:]+(?:\w+[ ,]+){0,2}\Z",
    re.IGNORECASE,
)
_SECOND_PERSON = r"\b(?:you|your|yourself|du|dich|dein|tu|toi|vous|tú|eres|usted)\b"
_SECOND_PERSON_BEFORE = re.compile(
    rf"{_SECOND_PERSON}[ ,'’]+(?:\w+[ ,]+){{0,4}}\Z", re.IGNORECASE
)
_SECOND_PERSON_AFTER = re.compile(rf"(?:[ ,]+\w+)?[ ,]+{_SECOND_PERSON}", re.IGNORECASE)

_HITS_SCHEMA = "array<struct<start long, end long, word string, term string, kind string, setting string, evidence double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier. Only the lexicon is required; the weights default to the prior."""

    lexicon: Lexicon
    lifts: Mapping[str, float] = field(default_factory=dict)
    weights: Sequence[float] = _PRIOR
    """The weight of the no-hits indicator, followed by one weight per match kind and context."""


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 3000,
    max_allowlist_size: int = 100_000,
) -> ToxicityModel:
    """Learn a lexicon extending ``seed_terms``, and its weights, from ``labels`` of ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of the id. Labels containing a null are
    ignored, an id or text with conflicting labels is treated as toxic, and texts are deduplicated.
    Without valid labels, the model consists of the seed terms and the prior weights.

    The model is serialized with every task, so its size is bounded: mining more than ``max_terms`` terms raises
    ``ValueError``, and only the ``max_allowlist_size`` most frequent harmless words that resemble a term are kept.
    """
    with working_steps(docs.sparkSession):
        examples_df = materialize(_select_training_examples(docs, labels, max_examples))
        lifts = mine_terms(examples_df, max_terms) | {
            term.lower(): _GIVEN_LIFT for term in seed_terms
        }
        annotated_df = materialize(
            examples_df.select(
                "example", "toxic", _find_hits(Lexicon(lifts), lifts).alias("hits")
            )
        )
        hits_df = annotated_df.select("example", "toxic", inline("hits"))
        inexact_hits_df = (
            hits_df.where("kind != 'word'")
            .select("word", "example", "toxic")
            .distinct()
        )
        votes_df = materialize(
            inexact_hits_df.groupBy("word").agg(
                expr("sum(IF(toxic, -1, 1)) AS clean_lead")
            )
        )
        allowlist_df = (
            votes_df.where("clean_lead > 0")
            .orderBy(desc("clean_lead"), "word")
            .limit(max_allowlist_size)
        )

        # Leave-one-out: exclude each example's own vote, so the weights account for unseen harmless words.
        retained_hits_df = hits_df.join(votes_df, "word", "left").where(
            "clean_lead IS NULL OR clean_lead <= IF(toxic, -1, 1)"
        )
        example_hits_df = retained_hits_df.groupBy("example").agg(
            expr("sort_array(collect_list((kind, setting, evidence))) AS hits")
        )
        samples_df = (
            annotated_df.drop("hits")
            .join(example_hits_df, "example", "left")
            .groupBy("toxic", array(*_features()))
            .count()
        )
        lexicon = Lexicon(lifts, (row.word for row in allowlist_df.collect()))
        return ToxicityModel(
            lexicon, lifts, _fit_logistic_regression(sorted(samples_df.collect()))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``hits`` that explain it, without a shuffle.

    Each hit has ``start`` and ``end`` in code points, plus ``word``, ``term``, ``kind``, ``setting`` and ``evidence``.
    The score depends only on the text. A null or empty text scores the same as any other text without hits.
    """
    annotated_df = docs.select(
        wrap_row(), evaluated_once(_find_hits(model.lexicon, model.lifts)).alias("hits")
    )
    log_odds = BIAS + sum(
        weight * feature for weight, feature in zip(model.weights, _features())
    )
    return unwrap_row(
        annotated_df, {"score": 1 / (1 + exp(-log_odds)), "hits": col("hits")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unwrap_row(
        score_toxicity(docs.select(wrap_row(), "text"), model).where(
            col("score") < threshold
        )
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    # Give toxic examples the lowest ids to keep their bitmaps small.
    example_id = row_number().over(Window.orderBy(desc("toxic"), *sort_keys)) - 1
    indexed_df = materialize(sampled_df.withColumn("example", example_id))
    texts_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(indexed_df), "doc_id"
    )
    return texts_df.groupBy("text").agg(
        F.min("example").alias("example"), F.max("toxic").alias("toxic")
    )


def _find_hits(lexicon: Lexicon, lifts: Mapping[str, float]) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_HITS_SCHEMA))

    def find_terms(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        term_idx, edits = lexicon.match(tokens.vocabulary)
        matches = {
            vocab_idx: (lexicon.terms[term_idx[vocab_idx]], edits[vocab_idx])
            for vocab_idx in np.flatnonzero(term_idx >= 0)
        }
        hit_indices = np.flatnonzero(term_idx[tokens.numbers] >= 0)
        hits_by_text = (
            hit_indices[low:high]
            for low, high in pairwise(np.searchsorted(hit_indices, tokens.words.bounds))
        )
        return pa.array(
            [
                list(_describe_hits(tokens, text_idx, hits, matches, lifts))
                for text_idx, hits in enumerate(hits_by_text)
            ],
            arrow_type,
        )

    return text_udf(find_terms, _HITS_SCHEMA)("text")


def _describe_hits(
    tokens: Tokens,
    text_idx: int,
    hit_indices: np.ndarray,
    matches: Mapping[int, tuple[str, int]],
    lifts: Mapping[str, float],
) -> Iterator[tuple]:
    """Yield a record for each hit in one text. ``matches`` maps a vocabulary index to its term and edit distance."""
    if not len(hit_indices):
        return
    words = tokens.words
    data = words.data[words.offsets[text_idx] : words.offsets[text_idx + 1]].tobytes()
    distinct_words = len(
        np.unique(tokens.numbers[words.bounds[text_idx] : words.bounds[text_idx + 1]])
    )
    density = len(set(tokens.numbers[hit_indices])) / distinct_words
    occurrences = Counter()
    end = end_byte = 0
    for word_idx in hit_indices:
        vocab_idx = tokens.numbers[word_idx]
        start_byte = words.starts[word_idx] - words.offsets[text_idx]
        start = end + len(data[end_byte:start_byte].decode())
        end_byte = start_byte + words.lengths[word_idx]
        end = start + len(data[start_byte:end_byte].decode())
        (term, edits), context = matches[vocab_idx], _classify_context(
            data, start_byte, end_byte
        )
        # Each repetition of a word contributes less evidence.
        occurrences[vocab_idx, context] += 1
        evidence = (
            log1p(lifts.get(term, _GIVEN_LIFT) * density)
            / occurrences[vocab_idx, context] ** 2
        )
        yield start, end, tokens.vocabulary[vocab_idx].as_py(), term, _classify_match(
            term, edits
        ), context, evidence


def _classify_match(term: str, edits: int) -> str:
    return "misspelled" if edits else "stem" if term.endswith(STEM_MARK) else "word"


def _classify_context(text: bytes, start: int, end: int) -> str:
    before = text[max(start - _WINDOW_BYTES, 0) : start].decode(errors="ignore")
    after = text[end : end + _WINDOW_BYTES].decode(errors="ignore")
    if (
        _REPORTED_SPEECH.search(before)
        or _OPEN_QUOTE.search(before)
        and _CLOSE_QUOTE.match(after)
    ):
        return "quoted"
    return (
        "addressed"
        if _SECOND_PERSON_BEFORE.search(before) or _SECOND_PERSON_AFTER.match(after)
        else "plain"
    )


def _features() -> list[Column]:
    """Build features from ``hits``: a no-hits indicator, then the hit strength for each match kind and context.

    The strength is 1 for one clear hit and saturates at 2. The indicator replaces a learned intercept, which the
    many clean texts would push low enough to outweigh any kind of hit absent from the training data.
    """

    def hit_strength(kind: str, context: str) -> Column:
        matching_hits = F.filter(
            "hits", lambda hit: (hit.kind == kind) & (hit.setting == context)
        )
        evidence = coalesce(
            aggregate(matching_hits, lit(0.0), lambda acc, hit: acc + hit.evidence),
            lit(0.0),
        )
        return 2 - F.pow(2.0, 1 - evidence / _CLEAR_EVIDENCE)

    return [
        when(array_size("hits") > 0, 0.0).otherwise(1.0),
        *(hit_strength(*feature) for feature in _FEATURES),
    ]


def _fit_logistic_regression(
    samples: Sequence[tuple[bool, list[float], int]],
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior on the initial weights, using damped Newton steps."""
    if not samples:
        return _PRIOR
    labels, features, counts = map(np.array, zip(*samples))
    weights = np.array(_PRIOR)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-BIAS - features @ weights))
        gradient = features.T @ (counts * (labels - probs)) - _PRIOR_PRECISION * (
            weights - _PRIOR
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _PRIOR_PRECISION * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / (1 + np.abs(step).max())
    return tuple(weights.tolist())
