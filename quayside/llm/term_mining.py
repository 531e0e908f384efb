"""Mine labelled examples for words and stems that indicate toxicity, and measure their lift.

Occurrences (the ``uses`` column) are counted once per distinct word per example. Repeating a word
does not increase the count, but different forms of the same stem do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    expr,
    lit,
    ln,
    map_keys,
    pmod,
    substring,
    when,
)

from quayside.llm.lexicon import MAX_TERM_LETTERS, STEM_MARK, Tokens
from quayside.llm.words import run_starts, slice_batches
from quayside.scratch import materialize

_MIN_LETTERS = 3
# The empty stem matches every word, so its counts are the totals.
_STEM_LETTERS = (0, *range(_MIN_LETTERS, 9))
# A term must be at least this many times more frequent in toxic examples than in clean ones.
_MIN_RATIO = 8
# Significance threshold: about one harmless term in exp(_MIN_SURPRISAL) would pass by chance.
_MIN_SURPRISAL = 12
# Rare words from a passage duplicated across many examples all co-occur. Real terms have few such co-occurring terms.
_COMPANION_OVERLAP, _MAX_COMPANY = 0.7, 1.5
_PAGE_CANDIDATES = 1024


def mine_terms(examples_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return predictive terms and their lifts from a bounded table of ``example`` (0-based), ``toxic`` and ``text``.

    A term's *lift* is its share of all selected terms' toxic occurrences, divided by its share of all clean
    occurrences. Every candidate is evaluated. Raises ``ValueError`` if more than ``max_terms`` remain.
    """
    by_term = examples_df.mapInArrow(
        _count_term_occurrences, "term string, toxic long, clean long"
    ).groupBy("term")
    counts_df = materialize(
        by_term.agg(F.sum("toxic").alias("uses"), F.sum("clean").alias("clean")).filter(
            "uses > 1"
        )
    )
    if not (totals := counts_df.filter(col("term") == STEM_MARK).first()):
        return {}
    expected_df = counts_df.select(
        "term",
        "uses",
        ((col("clean") + 0.5) * totals.uses / (totals.clean + 1)).alias("expected"),
    )
    candidates_df = expected_df.filter(f"uses >= {_MIN_RATIO} * expected").filter(
        _surprisal("uses") >= _MIN_SURPRISAL
    )
    if not (num_candidates := candidates_df.count()):
        return {}
    adjusted_df = _with_independent_uses(
        materialize(_with_example_bitmaps(candidates_df, examples_df.filter("toxic"))),
        num_candidates,
    )
    selected = _select_terms(
        adjusted_df.filter(_surprisal("independent_uses") >= _MIN_SURPRISAL), max_terms
    )
    return {
        row.term: row.uses
        / row.expected
        * totals.uses
        / sum(other.uses for other in selected)
        for row in selected
    }


def _iter_term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the terms and each occurrence's term index and text index, for whole words and for each stem length."""
    tokens = Tokens.of(texts)
    pairs = np.sort(tokens.numbers.astype(np.int64) * len(texts) + tokens.words.owners)
    word_idx, text_idx = np.divmod(pairs[run_starts(pairs)], len(texts))
    word_lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
    forms = [
        (
            tokens.vocabulary,
            (word_lengths >= _MIN_LETTERS) & (word_lengths <= MAX_TERM_LETTERS),
        )
    ]
    for length in _STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens.vocabulary, 0, length), STEM_MARK, ""
        )
        forms.append((stems, word_lengths > length))
    for strings, is_eligible in forms:
        terms = strings.dictionary_encode()
        mask = is_eligible[word_idx]
        yield terms.dictionary, terms.indices.to_numpy()[word_idx[mask]], text_idx[mask]


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for terms, term_idx, text_idx in _iter_term_occurrences(batch["text"]):
            toxic, clean = (
                np.bincount(term_idx[mask[text_idx]], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic, "clean": clean}
            ).filter(toxic + clean > 0)


def _with_example_bitmaps(
    candidates_df: DataFrame, examples_df: DataFrame
) -> DataFrame:
    """Add ``holders``, a sparse bitmap of the examples that contain each candidate term."""

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for terms, term_idx, text_idx in _iter_term_occurrences(batch["text"]):
                yield pa.record_batch(
                    {
                        "term": terms.take(term_idx),
                        "example": batch["example"].take(text_idx),
                    }
                )

    occurrences_df = examples_df.mapInArrow(
        find_occurrences, "term string, example int"
    ).join(candidates_df, "term")
    by_bitmap_word = occurrences_df.groupBy(
        *candidates_df.columns, expr("example div 64 AS word")
    )
    bits_df = by_bitmap_word.agg(expr("bit_or(shiftleft(1L, example % 64)) AS bits"))
    return bits_df.groupBy(candidates_df.columns).agg(
        expr("map_from_entries(collect_list((word, bits))) AS holders")
    )


def _with_independent_uses(candidates_df: DataFrame, num_candidates: int) -> DataFrame:
    """Add ``independent_uses`` with a block nested loop: a task buffers one page and streams all candidates."""
    num_pages = -(-num_candidates // _PAGE_CANDIDATES)
    bitmap_width = (
        candidates_df.agg(F.max(array_max(map_keys("holders")))).first()[0] + 1
    )

    def score_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("page", "passing"),
        )
        for _, rows in groups:
            page = list(rows)
            columns = {
                name: [candidate[name] for candidate in page]
                for name in ("term", "uses", "expected")
            }
            yield pa.record_batch(
                columns
                | {
                    "independent_uses": _count_independent_uses(
                        page, next(groups)[1], bitmap_width
                    )
                }
            )

    buffered_df = candidates_df.withColumns(
        {"page": pmod(F.hash("term"), lit(num_pages)), "passing": lit(False)}
    )
    streamed_df = candidates_df.selectExpr(
        "*", f"explode(sequence(0, {num_pages - 1})) AS page", "true AS passing"
    )
    sort_keys = [
        "page",
        "passing",
        substring("term", 1, _MIN_LETTERS),
        "uses",
        desc("term"),
    ]
    paged_df = (
        buffered_df.union(streamed_df)
        .repartition(num_pages, "page")
        .sortWithinPartitions(*sort_keys)
    )
    return materialize(
        paged_df.mapInArrow(
            score_pages,
            "term string, uses long, expected double, independent_uses double",
        )
    )


def _select_terms(candidates_df: DataFrame, max_terms: int) -> list[Row]:
    """Greedily select non-overlapping terms by surprisal. A broader term must clearly outscore a more specific one."""
    score = _surprisal("uses") * when(
        col("term").endswith(STEM_MARK), F.pow(1.02, F.length("term"))
    ).otherwise(1.5)
    selected: list[Row] = []
    terms: list[str] = []
    for row in candidates_df.orderBy(
        score.desc(), desc("uses"), "term"
    ).toLocalIterator():
        term = row.term
        if not any(
            _stem_matches(term, other) or _stem_matches(other, term) for other in terms
        ):
            if len(selected) >= max_terms:
                raise ValueError(
                    f"the labels give more than {max_terms} terms: raise max_terms"
                )
            selected.append(row)
            terms.append(term)
    return selected


def _surprisal(count_col: str) -> Column:
    """Return the negative log Chernoff bound on the observed count, given the ``expected`` count at the clean rate."""
    return col(count_col) * (ln(col(count_col) / col("expected")) - 1)


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_MARK) and term.startswith(stem.removesuffix(STEM_MARK))


def _count_independent_uses(
    page: Sequence[dict], all_candidates: Iterable[dict], bitmap_width: int
) -> np.ndarray:
    """Count each candidate's occurrences, treating the examples it shares with many co-occurring terms as one.

    ``all_candidates`` must be sorted by prefix. Only the first co-occurring term per prefix is counted.
    """

    def to_bitmap(row: dict) -> np.ndarray:
        bitmap, (word_idx, bits) = (
            np.zeros(bitmap_width, np.int64),
            np.array(row["holders"], np.int64).T,
        )
        bitmap[word_idx] = bits
        return bitmap.view(np.uint64)

    def popcount(bitmap: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmap).sum(axis=-1, dtype=np.int64)

    bitmaps = np.array([to_bitmap(row) for row in page])
    prefixes = np.array([row["term"][:_MIN_LETTERS] for row in page])
    example_counts = popcount(bitmaps)
    cooccurrence = np.zeros(len(page))
    shared = np.zeros_like(bitmaps)
    for prefix, group in groupby(
        all_candidates, lambda other: other["term"][:_MIN_LETTERS]
    ):
        unmatched = prefixes != prefix
        for other_bitmap in map(to_bitmap, group):
            intersection = popcount(bitmaps & other_bitmap)
            jaccard = intersection / (
                example_counts + popcount(other_bitmap) - intersection
            )
            matched = unmatched & (jaccard >= _COMPANION_OVERLAP)
            # Two terms that always co-occur with the candidate weigh as much as several with partial overlap.
            cooccurrence[matched] += jaccard[matched] ** 4
            shared[matched] |= other_bitmap
            unmatched &= ~matched
    uses = np.array([row["uses"] for row in page])
    return np.where(
        cooccurrence <= _MAX_COMPANY,
        uses,
        uses * (popcount(bitmaps & ~shared) + 1) / example_counts,
    )
