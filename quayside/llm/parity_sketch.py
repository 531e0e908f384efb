"""Shingle sets, parity sketches, and pairwise comparison of a few hundred sets within a task.

In a parity sketch, each shingle toggles the bit indexed by its hash. Shingles common to two sets cancel
out, so the Hamming distance between sketches is at most the size of the sets' symmetric difference.
Similar sets differ in at most ``d`` shingles. If their sketches are split into blocks, the pigeonhole
principle guarantees that at least one of any ``d + 1`` blocks matches.

For joins, the sketch has 2**64 bits and each block is represented by a *signature*, the XOR of the hashes
of its set bits. For filtering candidate pairs, the same sketch is folded into a few machine words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
    mix64,
)

# Use more blocks than the pigeonhole principle requires, so that a set can skip high-frequency signatures.
_BLOCKS_PER_DIFFERENCE = 1.5
_FOLDED_BITS_PER_DIFFERENCE = 6


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order and concatenated into a flat array."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ``width``-word shingles from ASCII-lowercased texts. A shorter text with any words yields one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, is_shingle = words.windows(words.hashes(), width)
        is_shingle[words.bounds[:-1][words.counts > 0]] = True
        hashes = hashes[is_shingle]
        text_ids = words.owners[is_shingle]
        for start, end in pairwise(
            lengths_to_offsets(run_sums(is_shingle, words.bounds)).tolist()
        ):
            hashes[start:end].sort()
        is_first = run_starts(text_ids, hashes)
        return cls(
            hashes[is_first],
            lengths_to_offsets(np.bincount(text_ids[is_first], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit hashes per set that together form its fingerprint."""
        return [
            run_sums(hashes, self.offsets, np.uint64).view(np.int64)
            for hashes in (self.values, mix64(self.values))
        ]


@dataclass(frozen=True)
class Sketches:
    """One or two sketches per set: one for each size band that could contain the smaller set of a similar pair."""

    owners: np.ndarray
    bands: np.ndarray
    slack: np.ndarray
    """Number of signatures each sketch can drop while still sharing at least one with every similar set."""
    signatures: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, sets: ShingleSets, set_ids: np.ndarray, threshold: Fraction
    ) -> Sketches:
        """Build sketches for the sets indexed by ``set_ids``. Each of these sets must be non-empty."""
        numer, denom = threshold.as_integer_ratio()
        upper_bounds = _band_upper_bounds(threshold)
        sizes = sets.sizes[set_ids]
        first_band = np.searchsorted(upper_bounds, -(-sizes * numer // denom))
        n_bands = np.searchsorted(upper_bounds, sizes) - first_band + 1
        owners = np.repeat(set_ids, n_bands)
        bands = concat_ranges(first_band, n_bands)
        sizes = np.repeat(sizes, n_bands)
        n_required = (
            np.minimum(sizes, upper_bounds[bands]) * (denom - numer) // numer + 1
        )
        n_blocks = (
            _BLOCKS_PER_DIFFERENCE
            * (upper_bounds[bands] * (denom - numer) // numer + 1)
        ).astype(np.uint64)

        bits = sets.values[concat_ranges(sets.offsets[owners], sizes)]
        sketch_ids = np.repeat(np.arange(len(owners)), sizes)
        block_ids = (bits >> 32) * n_blocks[sketch_ids] >> 32
        starts = np.flatnonzero(run_starts(sketch_ids, block_ids))
        values, sketch_ids, block_ids = (
            np.bitwise_xor.reduceat(mix64(bits), starts),
            sketch_ids[starts],
            block_ids[starts],
        )

        # Empty blocks match across unrelated sets, so use them only when there are too few non-empty blocks.
        offsets = lengths_to_offsets(np.bincount(sketch_ids, minlength=len(owners)))
        n_missing = np.maximum(n_required - np.diff(offsets), 0)
        empty_blocks = [
            np.setdiff1d(
                np.arange(n_blocks[i], dtype=np.uint64),
                block_ids[offsets[i] : offsets[i + 1]],
            )[: n_missing[i]]
            for i in np.flatnonzero(n_missing)
        ]
        values = np.insert(
            values,
            np.repeat(offsets[1:], n_missing),
            np.concatenate([values[:0], *empty_blocks]),
        )
        counts = np.diff(offsets) + n_missing
        signatures = values ^ np.repeat(mix64(bands.astype(np.uint64) + 1), counts)
        return cls(
            owners,
            bands,
            counts - n_required,
            signatures.view(np.int64),
            lengths_to_offsets(counts),
        )


def _band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Bands are wide enough that a set's smaller matches span at most two."""
    bounds = [1]
    while bounds[-1] < 2**31:
        bounds.append(ceil((bounds[-1] + 1) * max(2, 1 / threshold)))
    return np.array(bounds)


def similar_pairs(
    sets: ShingleSets,
    candidates: np.ndarray,
    threshold: Fraction,
    groups: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set's index with its ``candidates`` (a boolean matrix) that meet the Jaccard similarity threshold.

    Sets with the same label in ``groups`` are not compared. The caller may merge groups between yields.
    """
    numer, denom = threshold.as_integer_ratio()
    sizes = sets.sizes
    bitmaps = _fold_to_bitmaps(
        sets,
        1
        + _FOLDED_BITS_PER_DIFFERENCE
        * int(np.median(sizes))
        * (denom - numer)
        // numer
        // 64,
    )
    unique_hashes, shingle_ids = np.unique(sets.values, return_inverse=True)
    last_seen_in = np.full(len(unique_hashes), -1, np.int32)
    for probe in np.flatnonzero(candidates.any(axis=1)):
        others = np.flatnonzero(
            candidates[probe]
            if groups is None
            else candidates[probe] & (groups != groups[probe])
        )
        max_distance = (
            (sizes[probe] + sizes[others]) * (denom - numer) // (denom + numer)
        )
        hamming = np.bitwise_count(bitmaps[others] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        others = others[
            np.maximum(hamming, abs(sizes[others] - sizes[probe])) <= max_distance
        ]
        if len(others):
            last_seen_in[shingle_ids[sets.offsets[probe] : sets.offsets[probe + 1]]] = (
                probe
            )
            in_probe = (
                last_seen_in[
                    shingle_ids[concat_ranges(sets.offsets[others], sizes[others])]
                ]
                == probe
            )
            overlap = run_sums(in_probe, lengths_to_offsets(sizes[others]))
            yield probe, others[
                denom * overlap >= numer * (sizes[probe] + sizes[others] - overlap)
            ]


def _fold_to_bitmaps(sets: ShingleSets, n_words: int) -> np.ndarray:
    bitmaps = np.zeros(len(sets.sizes) * n_words, np.uint64)
    word_idx = np.repeat(np.arange(0, len(bitmaps), n_words), sets.sizes) + (
        (sets.values >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (sets.values & 63))
    return bitmaps.reshape(-1, n_words)
