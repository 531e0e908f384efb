"""Bitwise text prediction with online logistic context mixing, run within a single Spark task.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). Each byte is encoded
as a few binary decisions. For each decision, four predictors look up their hashed context in a count table: the
last two bytes, the last four, the current word prefix, and that prefix with the previous word. A mixer sums their
log odds, using a weight set gated by each predictor's evidence level. An adaptive probability map refines the sum.
During scoring, the mixer keeps adapting to the blocks of the text that it has already scored.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.words import (
    is_white_space,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)

_END, _SPACE = b"\n "
# Maximum context length in bytes. Texts are separated by this many end markers, so no context spans two texts.
_MAX_CONTEXT_BYTES = 16
# Each predictor's table size as a right shift of the largest, used when a single size is given for all tables.
_TABLE_SHIFTS = (4, 1, 0, 0)
_NUM_PREDICTORS = len(_TABLE_SHIFTS)
NODES = 256
# Most contexts are rare and use only a few cells, so this keeps the load factor and collision rate low.
_CELLS_PER_CONTEXT = 32
# Short contexts are few but use many cells each, so sizing by context count alone would make their tables too small.
_MIN_TABLE_BITS = 22
# Each step repeated once per predictor. Adding whole rows is several times faster than broadcasting a column.
_WIDE_STEPS = np.repeat(np.arange(2 * NODES, dtype=np.int64), _NUM_PREDICTORS).reshape(
    -1, _NUM_PREDICTORS
)
_ONES = np.ones(_NUM_PREDICTORS, np.float32)
# 2**64 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MAX_TREES, _LEAST_TREE_SIGHTINGS = 384, 200

# A cell stores fixed-point log odds with this scale factor. Its two lowest bits hold one of four evidence levels.
_ODDS_UNIT = 2048
_EVIDENCE_STEPS = (1, 4, 32)
_MAX_LOG_ODDS = 12
_NUM_GATES = 4**_NUM_PREDICTORS
_NUM_KNOTS = 2 * _MAX_LOG_ODDS + 1

_CHUNK_BYTES = 2**14
_FIRST_BLOCK, _LARGEST_BLOCK = 128, 4096
_FITTING_BATCH, _FITTING_RATE = 1024, 0.08
_SCORING_LEARNING_RATE = 0.1

TableBits = int | tuple[int, ...]
"""Log2 of the number of cells, either for the largest table or for each table."""

Positions = np.ndarray | slice
"""Indices into a stream. A slice is read as a view, which is several times faster than gathering."""

Cells = np.ndarray | Callable[..., np.ndarray]
"""The full tables, or a function that maps positions and their ``decisions`` to one row of cells per decision."""


class PrefixCode(NamedTuple):
    """Encodes each byte as the binary decisions on its path through a Huffman tree.

    The most frequent one- and two-byte contexts each have a dedicated tree for the next byte. Any byte can
    be encoded in any context, but a typical byte takes about three decisions instead of eight.
    """

    trees: np.ndarray
    """Index of the tree's first leaf, for each pair of preceding bytes."""
    leaves: np.ndarray
    """Path ID for each tree and byte."""
    offsets: np.ndarray
    lengths: np.ndarray
    steps: np.ndarray
    """Path steps, encoded as ``2 * node`` for a left branch and ``2 * node + 1`` for a right branch."""

    @classmethod
    def suiting(cls, stream: TextStream) -> PrefixCode:
        return cls.from_counts(
            *np.unique(stream.triples(stream.positions()), return_counts=True)
        )

    @classmethod
    def from_counts(cls, trigrams: np.ndarray, counts: np.ndarray) -> PrefixCode:
        """Build a code from byte trigrams (see ``TextStream.triples``) and their counts."""
        symbols, pairs = trigrams & 0xFF, trigrams >> 8
        # The word predictor sees only one byte at the start of a word, so the tree there must not depend on more.
        in_word = (pairs >> 8 != _SPACE) & (pairs >> 8 != _END)
        contexts = np.concatenate([(pairs >> 8) - 256, pairs[in_word]])
        ngrams = contexts << 8 | np.concatenate([symbols, symbols[in_word]])
        ngram_counts = np.concatenate([counts, counts[in_word]])
        unique_contexts, context_ids = np.unique(contexts, return_inverse=True)
        context_counts = np.bincount(context_ids, ngram_counts)
        top_ids = np.argsort(-context_counts, kind="stable")[:_MAX_TREES]

        prior = (np.bincount(symbols, counts, 256) + 1 + counts.sum() / 2**16) / (
            counts.sum() + 256
        )
        trees = np.zeros(2**16, np.int32)
        weights = [prior]
        for context in np.sort(
            unique_contexts[top_ids][context_counts[top_ids] >= _LEAST_TREE_SIGHTINGS]
        ):
            trees[
                context if context >= 0 else (context + 256 << 8) + np.arange(256)
            ] = 256 * len(weights)
            in_context = ngrams >> 8 == context
            weights.append(
                np.bincount(ngrams[in_context] & 0xFF, ngram_counts[in_context], 256)
                + 8 * prior
            )
        paths = list(chain(*map(_huffman_paths, weights)))
        # Deduplicate paths across trees. Sorting by descending weight gives frequent paths a small range of low IDs.
        unique_paths = dict.fromkeys(
            paths[leaf] for leaf in np.argsort(-np.concatenate(weights), kind="stable")
        )
        path_ids = {path: path_id for path_id, path in enumerate(unique_paths)}
        leaves = np.fromiter(map(path_ids.get, paths), np.int32)
        lengths = np.fromiter(map(len, path_ids), np.uint8)
        return cls(
            trees,
            leaves,
            lengths_to_offsets(lengths).astype(np.int32),
            lengths,
            np.fromiter(chain(*path_ids), np.uint16),
        )

    def __reduce__(self) -> tuple:
        """Pickle in compressed form. Every step ships the code, and Spark leaves large tasks on each executor's disk."""
        payload = pickle.dumps((self.trees, self.leaves, self.lengths, self.steps))
        return _deserialize_prefix_code, (
            pa.compress(payload, "zstd", asbytes=True),
            len(payload),
        )

    @property
    def path_bits(self) -> int:
        return len(self.lengths).bit_length()

    def paths(self, stream: TextStream, positions: Positions) -> np.ndarray:
        return self.leaves.take(
            self.trees.take(stream.pairs_before(positions)) + stream.data[positions]
        )

    def decisions(
        self, stream: TextStream, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the decision offsets of the bytes at ``positions``, and each decision's byte index and step."""
        return self.spell(self.paths(stream, positions))

    def spell(self, path_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand path IDs into binary decisions, in the format returned by ``decisions``."""
        offsets = lengths_to_offsets(self.lengths.take(path_ids))
        byte_indices = np.zeros(offsets[-1], np.intp)
        byte_indices[offsets[1:-1]] = 1
        np.cumsum(byte_indices, out=byte_indices)
        shifts = self.offsets.take(path_ids) - offsets[:-1]
        return (
            offsets,
            byte_indices,
            self.steps.take(shifts.take(byte_indices) + np.arange(offsets[-1])),
        )


def _deserialize_prefix_code(packed: bytes, size: int) -> PrefixCode:
    trees, leaves, lengths, steps = pickle.loads(pa.decompress(packed, size, "zstd"))
    return PrefixCode(
        trees, leaves, lengths_to_offsets(lengths).astype(np.int32), lengths, steps
    )


def _huffman_paths(weights: np.ndarray) -> list[tuple[int, ...]]:
    """Return each byte's Huffman path. Nodes are numbered by descending weight to keep hot nodes close together."""
    heap = sorted((weight, ~byte) for byte, weight in enumerate(weights.tolist()))
    children = {}
    for node in reversed(range(len(heap) - 1)):
        (left_weight, left), (right_weight, right) = heapq.heappop(heap), heap[0]
        children[node] = left, right
        heapq.heapreplace(heap, (left_weight + right_weight, node))
    paths = {0: ()}
    for node, (left, right) in sorted(children.items()):
        paths[left], paths[right] = (*paths[node], 2 * node), (
            *paths[node],
            2 * node + 1,
        )
    return [paths[~byte] for byte in range(len(weights))]


class TextStream:
    """Normalized texts as a byte stream: ASCII-lowercased, with one space after each word and an end marker per text."""

    def __init__(self, texts: pa.Array):
        lowered = pc.ascii_lower(texts).fill_null("")
        raw, offsets = raw_bytes(
            pc.binary_join_element_wise(
                lowered, *pa.array([" " * _MAX_CONTEXT_BYTES, " "], lowered.type)
            )
        )
        is_space = is_white_space(raw)
        normalized = np.maximum(raw, is_space * np.uint8(_SPACE))
        keep_mask = ~is_space
        keep_mask[1:] |= ~is_space[:-1]
        marker_indices = offsets[1:, None] - np.arange(1, _MAX_CONTEXT_BYTES + 1)
        normalized[marker_indices], keep_mask[marker_indices] = _END, True
        text_offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        self.starts = text_offsets[:-1] + _MAX_CONTEXT_BYTES
        self.lengths = np.diff(text_offsets) - (_MAX_CONTEXT_BYTES - 1)
        self._padded = np.concatenate(
            [np.full(2 * _MAX_CONTEXT_BYTES, _END, np.uint8), normalized[keep_mask]]
        )
        self.data = self._padded[_MAX_CONTEXT_BYTES:]

        # Distance from each position back to each of the previous two word boundaries.
        self._reaches = np.ones((2, len(self.data)), np.uint8)
        is_boundary = ((self._padded == _SPACE) | (self._padded == _END)).view(np.uint8)
        for start in range(0, len(self.data), 8 * _CHUNK_BYTES):
            word_lengths, bigram_lengths = self._reaches[
                :, start : start + 8 * _CHUNK_BYTES
            ]
            boundary_counts = np.zeros_like(word_lengths)
            for distance in range(1, _MAX_CONTEXT_BYTES):
                boundary_counts += is_boundary[start + _MAX_CONTEXT_BYTES - distance :][
                    : len(word_lengths)
                ]
                word_lengths += (boundary_counts < 1).view(np.uint8)
                bigram_lengths += (boundary_counts < 2).view(np.uint8)

    def positions(self) -> np.ndarray:
        return np.flatnonzero(self._in_text())

    def pairs_before(self, positions: Positions) -> np.ndarray:
        """Pack the two bytes before each position into an integer, with the most recent as the high byte."""
        high_byte, low_byte = (
            self._padded[_MAX_CONTEXT_BYTES - distance : -distance][positions]
            for distance in (1, 2)
        )
        return (high_byte * np.uint16(256) + low_byte).astype(np.intp)

    def triples(self, positions: Positions) -> np.ndarray:
        """Return the packed trigram at each position: the preceding pair, then the current byte as the low byte."""
        return self.pairs_before(positions) << 8 | self.data[positions]

    def chunks(self) -> Iterator[np.ndarray]:
        """Iterate over all text positions in chunks that fit in the CPU cache."""
        return _chunks(self.positions(), _CHUNK_BYTES)

    def spans(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices covering ``data`` that fit in the CPU cache, each with a mask of its text ``positions``."""
        in_text = self._in_text()
        for start in range(0, len(in_text), _CHUNK_BYTES):
            span = slice(start, start + _CHUNK_BYTES)
            yield span, in_text[span]

    def hashes(
        self, positions: Positions, predictors: Sequence[int] = range(_NUM_PREDICTORS)
    ) -> list[np.ndarray]:
        """Return each predictor's 64-bit context hash at each position."""
        recent_bytes = self._eight_bytes(positions, 8)
        contexts = [
            recent_bytes >> 48 - 16 * predictor
            for predictor in predictors
            if predictor < 2
        ]
        for context_lengths in (
            self._reaches[predictor - 2] for predictor in predictors if predictor >= 2
        ):
            unused_bits = 8 * (_MAX_CONTEXT_BYTES - context_lengths[positions])
            context = (
                self._eight_bytes(positions, _MAX_CONTEXT_BYTES) >> unused_bits
            ) * _GOLDEN_RATIO_64
            context += recent_bytes >> (unused_bits - 64) * (unused_bits > 64)
            contexts.append(context ^ context >> 29)
        return [context * _GOLDEN_RATIO_64 for context in contexts]

    def slots(
        self,
        positions: Positions,
        table_bits: TableBits,
        predictors: Sequence[int] = range(_NUM_PREDICTORS),
    ) -> np.ndarray:
        """Return the table index of the hashed context for each position (row) and predictor (column)."""
        slots = np.empty((len(self.data[positions]), len(predictors)), np.int64)
        starts = table_offsets(table_bits)
        for column, predictor, hashes in zip(
            slots.T, predictors, self.hashes(positions, predictors)
        ):
            column[:] = (hashes >> 64 - bits_per_table(table_bits)[predictor]) + starts[
                predictor
            ]
        return slots

    def _eight_bytes(self, positions: Positions, distance: int) -> np.ndarray:
        """Read the little-endian uint64 that starts ``distance`` bytes before each position."""
        windows = np.ndarray(
            len(self.data),
            "<u8",
            self._padded,
            _MAX_CONTEXT_BYTES - distance,
            strides=(1,),
        )
        return np.require(windows[positions], requirements="CA")

    def _in_text(self) -> np.ndarray:
        in_text = np.ones(len(self.data), bool)
        in_text[:_MAX_CONTEXT_BYTES] = False
        in_text[
            (self.starts + self.lengths)[:, None] + np.arange(_MAX_CONTEXT_BYTES - 1)
        ] = False
        return in_text


def table_bits_for(context_counts: Iterable[float]) -> tuple[int, ...]:
    """Return log2 table sizes that fit each predictor's distinct context count, with no upper limit."""
    required_bits = (
        int(count * _CELLS_PER_CONTEXT).bit_length() for count in context_counts
    )
    return tuple(
        map(
            max,
            zip_longest(required_bits, bits_per_table(_MIN_TABLE_BITS), fillvalue=0),
        )
    )


def bits_per_table(table_bits: TableBits) -> tuple[int, ...]:
    return (
        tuple(table_bits - shift for shift in _TABLE_SHIFTS)
        if isinstance(table_bits, int)
        else table_bits
    )


def table_offsets(table_bits: TableBits) -> list[int]:
    """Return each predictor's start offset in the concatenated tables, followed by the total size."""
    return list(
        accumulate((2**bits + NODES for bits in bits_per_table(table_bits)), initial=0)
    )


def iter_counter_indices(
    stream: TextStream, code: PrefixCode, table_bits: TableBits
) -> Iterator[np.ndarray]:
    """Yield, per chunk, the index of the counter to increment for each decision (row) and predictor (column)."""
    for positions in stream.chunks():
        _, byte_indices, steps = code.decisions(stream, positions)
        yield _counter_indices(stream.slots(positions, table_bits), byte_indices, steps)


def count_decisions(
    counts: np.ndarray, stream: TextStream, code: PrefixCode, table_bits: TableBits
) -> None:
    """Add a stream's decisions to ``counts``, which holds a left and a right branch count for each cell."""
    for indices in iter_counter_indices(stream, code, table_bits):
        np.add.at(counts, indices.ravel(), counts.dtype.type(1))


def _counter_indices(
    slots: np.ndarray, byte_indices: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return the counter index, ``2 * cell_index + branch``, for each decision and predictor."""
    return (2 * slots).take(byte_indices, axis=0) + _WIDE_STEPS.take(steps, axis=0)


def _chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def cells_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert a range of counts to table cells. Each cell depends only on its own counts, and is 0 if both are 0."""
    left_counts, right_counts = counts.reshape(-1, 2).T
    evidence = np.searchsorted(_EVIDENCE_STEPS, left_counts + right_counts, "right")
    log_odds = np.clip(
        np.log((right_counts + 0.25) / (left_counts + 0.25)),
        -_MAX_LOG_ODDS,
        _MAX_LOG_ODDS,
    )
    return (np.rint(log_odds * _ODDS_UNIT / 4) * 4 + evidence).astype(np.int16)


class _DecisionFeatures(NamedTuple):
    """Features and labels for a batch of decisions, independent of the mixer's learned parameters."""

    inputs: np.ndarray
    gates: np.ndarray
    first_knots: np.ndarray
    signs: np.ndarray
    """The observed branch: 1 for right, -1 for left."""

    def mixed(self, weights: np.ndarray, refinements: np.ndarray) -> _Prediction:
        """Mix the inputs into a prediction, using one row of ``weights`` per decision."""
        log_odds = ((weights * self.inputs) @ _ONES).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        knots = self.first_knots + (log_odds + (_MAX_LOG_ODDS + 0.5)).astype(np.uint16)
        probs = 1 / (1 + np.exp(-self.signs * (log_odds + refinements.take(knots))))
        return _Prediction(self.inputs, knots, probs, self.signs * (1 - probs))


class _Prediction(NamedTuple):
    inputs: np.ndarray
    knots: np.ndarray
    chances: np.ndarray
    """Predicted probability of the observed outcome."""
    errors: np.ndarray
    edges: np.ndarray | None = None
    """Offsets that split the decisions into blocks."""


class Mixer(NamedTuple):
    code: PrefixCode
    table_bits: TableBits
    weights: np.ndarray
    """One weight per gate and predictor."""
    refinements: np.ndarray
    """Additive corrections to the mixed log odds, indexed by node and rounded log odds."""

    @classmethod
    def untrained(cls, code: PrefixCode, table_bits: TableBits) -> Mixer:
        weights = np.full(
            (_NUM_GATES, _NUM_PREDICTORS), 1.2 / _NUM_PREDICTORS, np.float32
        )
        return cls(code, table_bits, weights, np.zeros(NODES * _NUM_KNOTS, np.float32))

    def parameters(self) -> np.ndarray:
        """Return a flat copy of the weights, ordered by predictor, followed by the refinements."""
        return np.concatenate([*self.weights.T, self.refinements])

    def having(self, parameters: np.ndarray) -> Mixer:
        weights, refinements = np.split(parameters, [self.weights.size])
        return self._replace(
            weights=weights.reshape(_NUM_PREDICTORS, _NUM_GATES).T.copy(),
            refinements=refinements,
        )

    def learn(
        self, training_data: Iterable[tuple[Cells, TextStream]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train online with one pass of AdaGrad. Each stream must be held out from the cells it is paired with.

        Returns the trained ``parameters`` and each one's sum of squared gradients, which measures its support.
        """
        parameters = self.parameters()
        rng = np.random.default_rng(0)
        bytes_seen = 0
        grad_sq_sum = np.zeros(len(parameters))
        weights, refinements = np.split(parameters, [self.weights.size])
        for cells, stream in training_data:
            # Updates shrink as training progresses, so the batch size can grow.
            batch_size = min(
                _FITTING_BATCH + bytes_seen // _FITTING_BATCH, _CHUNK_BYTES
            )
            positions = rng.permutation(stream.positions())
            for batch in self._batches(cells, stream, positions, batch_size):
                pred = batch.mixed(
                    weights.reshape(_NUM_PREDICTORS, _NUM_GATES).T.take(
                        batch.gates, axis=0
                    ),
                    refinements,
                )
                weight_grads = [
                    np.bincount(batch.gates, pred.errors * log_odds, _NUM_GATES)
                    for log_odds in pred.inputs.T
                ]
                grad = np.concatenate(
                    [*weight_grads, np.bincount(pred.knots, pred.errors)]
                )
                # Parameters past this slice belong to rare nodes that do not occur in the batch.
                active = slice(len(grad))
                grad_sq_sum[active] += grad**2
                parameters[active] += (
                    _FITTING_RATE * grad / np.sqrt(1 + grad_sq_sum[active])
                )
            bytes_seen += len(positions)
        return parameters, grad_sq_sum

    def bits(self, cells: Cells, stream: TextStream) -> np.ndarray:
        """Return each text's code length in bits. Weights adapt independently for each text."""
        total_nats = np.zeros(len(stream.starts))
        weight_deltas = np.zeros((len(total_nats), _NUM_PREDICTORS), np.float32)
        for text_indices, starts, lengths in _iter_blocks(stream):
            pred = self._predict(
                cells,
                stream,
                concat_ranges(starts, lengths),
                weight_deltas[text_indices],
                lengths,
            )
            total_nats[text_indices] -= np.add.reduceat(
                np.log(pred.chances), pred.edges[:-1]
            )
            grads = [
                pred.errors[start:end] @ pred.inputs[start:end]
                for start, end in pairwise(pred.edges.tolist())
            ]
            weight_deltas[text_indices] += (
                _SCORING_LEARNING_RATE * np.array(grads) / (lengths[:, None] + 512)
            )
        return total_nats / np.log(2)

    def _predict(
        self,
        cells: Cells,
        stream: TextStream,
        positions: np.ndarray,
        weight_deltas: np.ndarray | None = None,
        block_lengths: np.ndarray | None = None,
    ) -> _Prediction:
        """Predict the decisions at ``positions``. With ``block_lengths``, each block has its own ``weight_deltas``."""
        offsets, features = self._look_up(cells, stream, positions)
        offsets = offsets[
            [0, -1] if block_lengths is None else lengths_to_offsets(block_lengths)
        ]
        weights = (
            self.weights.ravel()
            if weight_deltas is None
            else self.weights.ravel() + np.tile(weight_deltas, _NUM_GATES)
        )
        rows = features.gates + np.repeat(
            _NUM_GATES * np.arange(len(offsets) - 1), np.diff(offsets)
        )
        selected_weights = weights.reshape(-1, _NUM_PREDICTORS).take(rows, axis=0)
        return features.mixed(selected_weights, self.refinements)._replace(
            edges=offsets
        )

    def _batches(
        self, cells: Cells, stream: TextStream, positions: np.ndarray, size: int
    ) -> Iterator[_DecisionFeatures]:
        """Yield features in batches of ``size`` positions. Cells do not change, so one lookup covers many batches."""
        for chunk in _chunks(positions, _CHUNK_BYTES // size * size):
            offsets, features = self._look_up(cells, stream, chunk)
            for start, end in pairwise([*offsets[:-1:size].tolist(), None]):
                yield _DecisionFeatures(*(values[start:end] for values in features))

    def _look_up(
        self, cells: Cells, stream: TextStream, positions: np.ndarray
    ) -> tuple[np.ndarray, _DecisionFeatures]:
        """Return the decision offsets of the bytes at ``positions``, and the features of those decisions."""
        offsets, byte_indices, steps = self.code.decisions(stream, positions)
        if callable(cells):
            cell_values = cells(positions, offsets, byte_indices, steps)
        else:
            cell_values = cells.take(
                _counter_indices(
                    stream.slots(positions, self.table_bits), byte_indices, steps
                )
                >> 1,
                mode="clip",
            )
        # A single multiplication packs the two lowest bits of a row's four cells into the highest byte.
        gates = cell_values.view(np.uint64).ravel() & np.uint64(0x0003_0003_0003_0003)
        gates *= np.uint64(2**56 + 2**42 + 2**28 + 2**14)
        gates >>= 56
        inputs = cell_values * np.float32(1 / _ODDS_UNIT)
        signs = (steps & 1) * np.float32(2) - 1
        return offsets, _DecisionFeatures(
            inputs, gates.view(np.int64), (steps >> 1) * _NUM_KNOTS, signs
        )


def _iter_blocks(
    stream: TextStream,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the first block of every text, then the second, and so on, in chunks that fit in the CPU cache."""
    offset, block_size = 0, _FIRST_BLOCK
    while len(text_indices := np.flatnonzero(stream.lengths > offset)):
        for chunk in _chunks(text_indices, _CHUNK_BYTES // block_size):
            yield chunk, stream.starts[chunk] + offset, np.minimum(
                stream.lengths[chunk] - offset, block_size
            )
        offset = offset + block_size
        block_size = min(2 * block_size, _LARGEST_BLOCK)
