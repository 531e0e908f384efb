"""Splitting and hashing the words of many texts at once, inside a task.

Texts are handled in slices of a few megabytes, so a task's memory follows its longest text and not its input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BytePredicate = Callable[[np.ndarray], np.ndarray]

SLICE_BYTES = 2**21


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts that cover the array, each of at most ``size`` bytes and one more text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    firsts = np.flatnonzero(
        run_starts(lengths_to_offsets(lengths)[:-1] // size)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows by the ``text_slices`` of their ``text``.

    After each batch, freed memory goes back to the system. A worker would else keep it through all its later tasks.
    """
    for batch in batches:
        yield from (batch[part] for part in text_slices(batch["text"]))
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def text_udf(
    compute: Callable[[pa.Array], pa.Array], kind: str
) -> Callable[[Column | str], Column]:
    """A function of a text column, of the SQL type ``kind``. ``compute`` gets slices of texts, none of them null."""

    def by_slice(texts):
        return pa.concat_arrays(
            [compute(texts[part].fill_null("")) for part in text_slices(texts)]
        )

    by_slice.__name__ = compute.__name__
    return arrow_udf(by_slice, kind)


def word_count(text: Column | str) -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(Words.of(texts).counts)

    return text_udf(count_words, "long")(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sums of the consecutive runs that ``offsets`` cuts ``values`` into. Runs may be empty."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """The runs that ``offsets`` cuts ``values`` into, each as its bytes."""
    edges = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, edges, pa.py_buffer(values)]
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offsets between them."""
    wide = texts.cast(pa.large_binary())
    _, edges, data = wide.buffers()
    offsets = np.frombuffer(edges, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of several texts, as spans of their bytes."""

    data: np.ndarray
    offsets: np.ndarray
    """Cuts ``data`` into texts."""
    inside: np.ndarray
    """Whether each byte belongs to a word."""
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    """Cuts the words into texts."""

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        separates: BytePredicate = is_white_space,
        clings: BytePredicate | None = None,
    ) -> Words:
        """``clings`` tells for each byte but the first whether it may continue the word before it."""
        data, offsets = raw_bytes(texts)
        inside = ~separates(data)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        if clings:
            joined[1:-1] &= clings(data)
        joined[offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        lasts = np.flatnonzero(inside & ~joined[1:])
        return cls(
            data,
            offsets,
            inside,
            starts,
            lasts + 1 - starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def spellings(self) -> pa.BinaryArray:
        return to_binary_array(lengths_to_offsets(self.lengths), self.data[self.inside])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        pieces = (self.lengths + 7) // 8
        skipped = 8 * concat_ranges(np.zeros_like(pieces), pieces)
        remaining = (np.repeat(self.lengths, pieces) - skipped).astype(np.uint64)
        values = eights[np.repeat(self.starts, pieces) + skipped] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return run_sums(
            mix64(values ^ mix64(remaining)), lengths_to_offsets(pieces), np.uint64
        )

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, a hash of it and the next words of its text, ``width`` at most, and whether they are all."""
        ahead = np.repeat(self.bounds[1:], self.counts) - np.arange(len(hashes))
        combined = hashes.copy()
        for step in range(1, min(width, len(hashes))):
            longer = mix64(combined[:-step]) + hashes[step:]
            np.copyto(combined[:-step], longer, where=ahead[:-step] > step)
        return mix64(combined), ahead >= width
