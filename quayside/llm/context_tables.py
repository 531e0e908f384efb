"""Distributed hash tables of context counts that may not fit in a single process's memory.

The tables are stored as a Spark table with one row per *stripe* (a contiguous range of cells), so task size is
independent of context skew and input size. Short-context tables are broadcast up to a size limit. The rest are
joined: each *bundle* of texts sends one lookup request per stripe, and is then processed together with the responses.
The table is bucketed by stripe, so the join shuffles only the requests, never the stripes.

Requests consist of *events*: a context's slot and the prefix-code path of the following byte. The lookup expands each
path into one cell per binary decision. Responses preserve request order, so they do not need to include positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quayside.llm.context_mixing import (
    NODES,
    Cells,
    PrefixCode,
    TextStream,
    TableBits,
    bits_per_table,
    cells_from_counts,
    table_offsets,
)
from quayside.llm.corpus import shuffle_partitions, text_or_empty
from quayside.llm.words import lengths_to_offsets, run_starts, text_slices
from quayside.scratch import materialize
from quayside.sources.buckets import MAX_BUCKETS, save_as_bucketed_table

_MAX_BROADCAST_CELLS = 2**24
# Each bundle emits one row per stripe, so stripes are wide. Small tables use narrower stripes for parallelism.
_NARROWEST_STRIPE = 2**14
_JOINED_STRIPE = 2**24
_LEAST_STRIPES = 64
_SLICE_BYTES = 2**20
# Bundles get one text slice per this many cells, capped by task memory. This keeps request rows from being sparse.
_CELLS_PER_SLICE, _MAX_BUNDLE_SLICES = 2**28, 4
_MERGED_COUNTERS = 2**21
# Large arrays are processed in chunks that fit in the CPU cache and avoid allocating fresh memory.
_PIECE = 2**14
# Minimum cells per section. Smaller sections do not justify another scan of the texts.
_LEAST_SECTION = 2**28
# Bitmask of the corpus halves that use a position. Usually only one does, and its cell then equals the combined cell.
_USERS = {"first": 1, "second": 2, "both": 3}
# Most cells hold one of a few low-count values, which are encoded as one byte. The highest byte marks all other values.
_RARE = 255
_USUAL_CELLS = cells_from_counts(np.stack(np.divmod(np.arange(_RARE + 1), 16), axis=1))
_CELL_BYTES = np.full(2**16, _RARE, np.uint8)
_CELL_BYTES[_USUAL_CELLS] = np.arange(_RARE + 1)

TextsWithCells = Iterator[tuple[pa.Array, Cells, TextStream]]
"""Batches of texts as (row IDs, cells used for prediction, text stream) tuples."""


def iter_text_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[TextStream]:
    return (
        TextStream(batch["text"][part])
        for batch in batches
        for part in text_slices(batch["text"], _SLICE_BYTES)
    )


def fits_broadcast(table_bits: TableBits) -> bool:
    return table_offsets(table_bits)[-1] <= _MAX_BROADCAST_CELLS


def table_sections(table_bits: TableBits, max_sections: int) -> list[range]:
    """Split all table positions into equal ranges. Tables are sized to their contexts, so the load is balanced."""
    size = table_offsets(table_bits)[-1]
    num_sections = min(max(size // _LEAST_SECTION, 1), max_sections)
    return [
        range(size * i // num_sections, size * (i + 1) // num_sections)
        for i in range(num_sections)
    ]


def count_tables(
    halves: Iterable[DataFrame],
    code: PrefixCode,
    table_bits: TableBits,
    section: range | None = None,
) -> DataFrame:
    """Build the count tables from two corpus halves, with one row per stripe.

    ``places`` holds the occupied positions, ``cells`` their combined values, and ``users`` the halves that use them.
    ``first`` and ``second`` hold the per-half cells for positions used by both halves.
    ``stripe`` is the stripe's start position. Each stripe overlaps the next by the maximum cell offset of a path.
    If ``section`` (from ``table_sections``) is given, only stripes that start in it are returned.
    """

    def decode_counters(row: dict) -> tuple[np.ndarray, np.ndarray]:
        _, event_idx, steps = code.spell(_unpack(row["paths"]))
        offsets = (steps >> 1 << 2) + (steps & 1) + 2 * row["half"]
        return (4 * _unpack_positions(row)).take(event_idx) + offsets, _unpack(
            row["times"]
        ).take(event_idx)

    def aggregate_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (stripe, width), rows in groupby(
            _iter_rows(batches), itemgetter("stripe", "width")
        ):
            counter_ids, counts = _merge_partial_counts(map(decode_counters, rows))
            in_range = slice(
                *np.searchsorted(counter_ids, np.int32([0, 4 * (width + NODES)]))
            )
            packed = (
                pa.array([value], pa.binary())
                for value in _pack_stripe(counter_ids[in_range], counts[in_range])
            )
            yield pa.record_batch(
                [pa.array([stripe], pa.int64()), *packed], ["stripe", *columns]
            )

    columns = ["places", "users", "cells", "first", "second"]
    section = range(table_offsets(table_bits)[-1]) if section is None else section
    first_df, second_df = (
        _count_events_by_stripe(texts_df, code, table_bits, section)
        for texts_df in halves
    )
    counts_df = first_df.withColumn("half", lit(0)).union(
        second_df.withColumn("half", lit(1))
    )
    sorted_df = _repartition_by_stripe(counts_df, table_bits).sortWithinPartitions(
        "stripe"
    )
    return sorted_df.mapInArrow(
        aggregate_stripes,
        ", ".join(["stripe long", *(f"{name} binary" for name in columns)]),
    )


def write_stripes(
    parts: Sequence[DataFrame], folder: str, table_bits: TableBits
) -> DataFrame:
    """Write a table bucketed by stripe. Within ``working_steps``, only one part's shuffle is on disk at a time."""
    return save_as_bucketed_table(
        parts, folder, "stripe", _num_buckets(parts[0].sparkSession, table_bits)
    )


def split_tables(
    tables: DataFrame, column: str, table_bits: TableBits
) -> tuple[np.ndarray, DataFrame | None]:
    """Split a cell ``column`` into an array to broadcast and the stripes to join (``None`` if everything fits)."""
    half = (
        []
        if column == "cells"
        else ["users", lit(_USERS[column]).alias("half"), col(column).alias("shared")]
    )
    stripes_df = tables.select("stripe", "places", "cells", *half)
    broadcast_end = table_offsets(table_bits)[_joined_predictors(table_bits).start]
    cells = np.zeros(broadcast_end, np.int16)
    for row in _iter_rows(
        stripes_df.filter(col("stripe") < broadcast_end).toArrow().to_batches()
    ):
        cells[row["stripe"] + _unpack_positions(row)] = _get_stripe_cells(row)
    return cells, (
        None
        if fits_broadcast(table_bits)
        else stripes_df.filter(col("stripe") >= broadcast_end)
    )


def assign_bundles(rows: DataFrame, table_bits: TableBits) -> DataFrame:
    """Add a row ID (``number``) and a ``bundle`` ID to rows with a ``text``. Both are stable once materialized."""
    size = _SLICE_BYTES * min(
        max(table_offsets(table_bits)[-1] // _CELLS_PER_SLICE, 1), _MAX_BUNDLE_SLICES
    )

    def get_bundle_ids(row_ids, text_sizes):
        is_start = run_starts(
            lengths_to_offsets(text_sizes.to_numpy() + 1)[:-1] // size
        )
        return row_ids.filter(is_start).take(np.cumsum(is_start) - 1)

    numbered_df = rows.withColumns(
        {"number": monotonically_increasing_id(), "text": text_or_empty()}
    )
    return numbered_df.withColumn(
        "bundle", arrow_udf(get_bundle_ids, "long")("number", octet_length("text"))
    )


def map_with_cells(
    texts_df: DataFrame,
    cells: np.ndarray,
    stripes_df: DataFrame | None,
    code: PrefixCode,
    table_bits: TableBits,
    func: Callable[[TextsWithCells], Iterator[pa.RecordBatch]],
    schema: str,
    max_waves: int = 1,
) -> DataFrame:
    """Apply ``func`` to each partition of texts from ``assign_bundles``, with their cells from ``split_tables``.

    If there are enough bundles to keep all cores busy, the join runs in up to ``max_waves`` sequential waves.
    Within ``working_steps``, only one wave's requests and responses are then on disk at a time.
    """
    sc = texts_df.sparkSession.sparkContext
    broadcast_var = sc.broadcast(_pack_cells(cells))

    def attach_broadcast_cells(batches: Iterator[pa.RecordBatch]) -> TextsWithCells:
        broadcast = _unpack_cells(broadcast_var.value)
        for batch in batches:
            for part in text_slices(batch["text"], _SLICE_BYTES):
                yield batch["number"][part], broadcast, TextStream(batch["text"][part])

    def attach_joined_cells(batches: Iterator[pa.RecordBatch]) -> TextsWithCells:
        broadcast = _unpack_cells(broadcast_var.value)
        for _, group in groupby(_iter_rows(batches), itemgetter("bundle")):
            rows = list(group)
            # Within a bundle, each run's responses sort directly after its first text.
            is_text = np.array([row["stripe"] is None for row in rows])
            for start, end in pairwise(
                [*np.flatnonzero(is_text[:-1] & ~is_text[1:]), len(rows)]
            ):
                yield from _attach_run_cells(
                    rows[start:end], broadcast, code, table_bits
                )

    def process_wave(df: DataFrame) -> DataFrame:
        responses_df = _lookup_cells(
            _repartition_by_stripe(_ask(df, code, table_bits), table_bits),
            stripes_df,
            code,
        )
        combined_df = df.select("bundle", "number", "text").unionByName(
            responses_df, allowMissingColumns=True
        )
        sorted_df = combined_df.repartition("bundle").sortWithinPartitions(
            "bundle", "number", "stripe"
        )
        return sorted_df.mapInArrow(
            lambda batches: func(attach_joined_cells(batches)), schema
        )

    if stripes_df is None:
        return texts_df.select("number", "text").mapInArrow(
            lambda batches: func(attach_broadcast_cells(batches)), schema
        )
    num_waves = min(
        max(texts_df.filter("number = bundle").count() // sc.defaultParallelism, 1),
        max_waves,
    )
    wave_id = pmod(xxhash64("bundle"), lit(num_waves))
    return reduce(
        DataFrame.union,
        [
            materialize(process_wave(texts_df.filter(wave_id == i)))
            for i in range(num_waves)
        ],
    )


def _attach_run_cells(
    rows: list[dict], broadcast: np.ndarray, code: PrefixCode, table_bits: TableBits
) -> TextsWithCells:
    """Pair a run of texts with its lookup responses, recomputing the requests to map each cell back to its byte."""
    texts = [row for row in rows if row["stripe"] is None]
    joined = _joined_predictors(table_bits)
    row_ids, streams = zip(*_iter_text_slices(texts))
    responses = [row["cells"] for row in rows if row["stripe"] is not None]
    cells = np.empty(len(broadcast) + sum(map(_cell_count, responses)), np.int16)
    _fill_buffer(cells, chain([broadcast], map(_unpack_cells, responses)))
    buffer, end, dtype = (
        _allocate_event_buffer(streams),
        len(broadcast),
        np.min_scalar_type(len(cells)),
    )
    joined_offsets = [np.empty(len(buffer), dtype) for _ in joined]
    for offsets, (_, chunks) in zip(
        joined_offsets, _iter_events(streams, code, table_bits, joined)
    ):
        for events, is_new, source_idx in _group_events_in_place(
            _fill_buffer(buffer, chunks), code.path_bits
        ):
            lengths = code.lengths.take(events & 2**code.path_bits - 1)
            ends = np.cumsum(lengths * is_new, dtype=dtype) + end
            offsets[source_idx], end = ends - lengths, int(ends[-1])
    del buffer

    def get_cells(
        bases: np.ndarray,
        positions: np.ndarray,
        bounds: np.ndarray,
        event_idx: np.ndarray,
        steps: np.ndarray,
    ):
        result = np.empty((len(event_idx), joined.stop), np.int16)
        nodes = steps >> 1
        step_idx = np.arange(len(event_idx))
        for predictor, base in enumerate(
            bases.take(positions, axis=0).T.astype(np.intp, order="C")
        ):
            idx = (
                (base - bounds[:-1]).take(event_idx) + step_idx
                if predictor in joined
                else base.take(event_idx) + nodes
            )
            result[:, predictor] = cells.take(idx)
        return result

    cursor = 0
    for stream_row_ids, stream in zip(row_ids, streams):
        bases = np.empty((len(stream.data), joined.stop), dtype)
        for span, in_text in stream.spans():
            columns = bases[span].T
            size = np.count_nonzero(in_text)
            for column, slots in zip(
                columns, stream.slots(span, table_bits, range(joined.start)).T
            ):
                column[:] = slots
            for column, offsets in zip(columns[joined.start :], joined_offsets):
                column[in_text] = offsets[cursor : cursor + size]
            cursor += size
        yield stream_row_ids, partial(get_cells, bases), stream


def _joined_predictors(table_bits: TableBits) -> range:
    """Return the predictors to join, starting at the first whose table no longer fits in the broadcast."""
    ends = table_offsets(table_bits)[1:]
    return range(sum(end <= _MAX_BROADCAST_CELLS for end in ends), len(ends))


def _num_buckets(spark: SparkSession, table_bits: TableBits) -> int:
    target_buckets = max(
        table_offsets(table_bits)[-1] // _JOINED_STRIPE,
        spark.sparkContext.defaultParallelism,
    )
    return min(target_buckets, shuffle_partitions(spark), MAX_BUCKETS)


def _repartition_by_stripe(rows: DataFrame, table_bits: TableBits) -> DataFrame:
    return rows.repartition(_num_buckets(rows.sparkSession, table_bits), "stripe")


def _count_events_by_stripe(
    df: DataFrame, code: PrefixCode, table_bits: TableBits, section: range
) -> DataFrame:
    """Pre-aggregate a few text slices at a time into each stripe's distinct events and their counts (``times``)."""
    widths = [_stripe_width(bits) for bits in bits_per_table(table_bits)]
    spans = _section_slots(section, table_bits)

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for streams in batched(iter_text_streams(batches), _MAX_BUNDLE_SLICES):
            buffer = _allocate_event_buffer(streams)
            for predictor, chunks in _iter_events(streams, code, table_bits, spans):
                span = spans[predictor]
                low, high = (
                    span.start - NODES << code.path_bits,
                    span.stop + NODES << code.path_bits,
                )
                events = _fill_buffer(
                    buffer,
                    (
                        chunk.compress((chunk >= low) & (chunk < high))
                        for chunk in chunks
                    ),
                )
                events.sort()
                starts = np.flatnonzero(run_starts(events))
                counts = np.diff(starts, append=len(events))
                stripes = _iter_stripes(
                    events.take(starts),
                    code,
                    table_bits,
                    predictor,
                    span,
                    overlap=NODES,
                )
                rows = [
                    row | {"width": widths[predictor], "times": _pack(counts[part])}
                    for row, part in stripes
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return df.select("text").mapInArrow(
        count_events,
        "stripe long, places binary, paths binary, width long, times binary",
    )


def _section_slots(section: range, table_bits: TableBits) -> dict[int, range]:
    """Map each predictor with stripes starting in ``section`` to the slot range those stripes cover in its table."""
    spans = {}
    for predictor, (bits, start) in enumerate(
        zip(bits_per_table(table_bits), table_offsets(table_bits))
    ):
        bounds = (
            min(max(position - start, 0), 2**bits)
            for position in (section.start, section.stop)
        )
        if span := range(*(bound + -bound % _stripe_width(bits) for bound in bounds)):
            spans[predictor] = span
    return spans


def _ask(texts_df: DataFrame, code: PrefixCode, table_bits: TableBits) -> DataFrame:
    """Build lookup requests listing the events each ``bundle`` needs from each joined ``stripe``.

    A scan may split a bundle into runs of consecutive texts. Each run has its own requests, keyed by its first
    ``number``.
    """

    def get_run_key(item: tuple[int, dict]) -> tuple[int, int]:
        index, row = item
        return row["bundle"], row["number"] - index

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bundle, _), run in groupby(enumerate(_iter_rows(batches)), get_run_key):
            rows = [row for _, row in run]
            key, streams = {"bundle": bundle, "number": rows[0]["number"]}, [
                stream for _, stream in _iter_text_slices(rows)
            ]
            buffer = _allocate_event_buffer(streams)
            for predictor, chunks in _iter_events(
                streams, code, table_bits, _joined_predictors(table_bits)
            ):
                grouped = _group_events_in_place(
                    _fill_buffer(buffer, chunks), code.path_bits
                )
                deduplicated = _fill_buffer(
                    buffer, (events.compress(is_new) for events, is_new, _ in grouped)
                )
                span = range(2 ** bits_per_table(table_bits)[predictor])
                requests = _iter_stripes(
                    deduplicated, code, table_bits, predictor, span
                )
                yield pa.RecordBatch.from_pylist([key | row for row, _ in requests])

    schema = "bundle long, number long, stripe long, places binary, paths binary"
    return texts_df.select("bundle", "number", "text").mapInArrow(
        build_requests, schema
    )


def _lookup_cells(
    requests_df: DataFrame, stripes_df: DataFrame, code: PrefixCode
) -> DataFrame:
    """Look up the ``cells`` for each request. A task loads one stripe at a time and streams its requests."""

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occupied = []
        cells = np.zeros(_JOINED_STRIPE + NODES, np.int16)
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["turn"] == 1:
                    cells[occupied], occupied = 0, []
                if stripe_row := row["stored"]:
                    cells[occupied := _unpack_positions(stripe_row)] = (
                        _get_stripe_cells(stripe_row)
                    )
                _, event_idx, steps = code.spell(_unpack(row["paths"]))
                responses.append(
                    _pack_cells(
                        cells.take(
                            _unpack_positions(row).take(event_idx) + (steps >> 1)
                        )
                    )
                )
            yield batch.select(["bundle", "number", "stripe"]).append_column(
                "cells", pa.array(responses, pa.binary())
            )

    ranked_df = requests_df.withColumn(
        "turn", row_number().over(Window.partitionBy("stripe").orderBy("number"))
    )
    lookup_df = stripes_df.select(
        col("stripe").alias("key"), struct("*").alias("stored")
    )
    # Join the stripe data to its first request only, to avoid copying it onto every request.
    joined_df = ranked_df.join(
        lookup_df.hint("merge"), expr("stripe = key AND turn = 1"), "left"
    )
    sorted_df = joined_df.drop("key").sortWithinPartitions("stripe", "turn")
    return sorted_df.mapInArrow(
        process_requests, "bundle long, number long, stripe long, cells binary"
    )


def _iter_text_slices(rows: list[dict]) -> Iterator[tuple[pa.Array, TextStream]]:
    row_ids, texts = (
        pa.array([row[name] for row in rows]) for name in ("number", "text")
    )
    return (
        (row_ids[part], TextStream(texts[part]))
        for part in text_slices(texts, _SLICE_BYTES)
    )


def _iter_events(
    parts: Sequence[TextStream],
    code: PrefixCode,
    table_bits: TableBits,
    predictors: Iterable[int],
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each predictor's events in chunks: one per byte, with the slot in the high bits and the path below it."""

    def iter_chunks(predictor: int) -> Iterator[np.ndarray]:
        for stream, span, in_text, paths in spans:
            (hashes,) = stream.hashes(span, [predictor])
            hashes >>= 64 - bits_per_table(table_bits)[predictor]
            hashes <<= code.path_bits
            yield (hashes.view(np.int64) | paths)[in_text]

    spans = [
        (part, span, in_text, code.paths(part, span))
        for part in parts
        for span, in_text in part.spans()
    ]
    return ((predictor, iter_chunks(predictor)) for predictor in predictors)


def _allocate_event_buffer(parts: Iterable[TextStream]) -> np.ndarray:
    return np.empty(sum(stream.lengths.sum() for stream in parts), np.int64)


def _fill_buffer(buffer: np.ndarray, pieces: Iterable[np.ndarray]) -> np.ndarray:
    """Copy ``pieces`` one at a time into the start of ``buffer`` and return a view of the filled prefix."""
    end = 0
    for chunk in pieces:
        buffer[end : end + len(chunk)] = chunk
        end += len(chunk)
    return buffer[:end]


def _pieces(size: int) -> Iterator[slice]:
    return (slice(start, min(start + _PIECE, size)) for start in range(0, size, _PIECE))


def _group_events_in_place(
    events: np.ndarray, path_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group events by stripe, making nearly all duplicates adjacent. This overwrites ``events``.

    Yields chunks of (events, mask of events that differ from their predecessor, original indices).

    Sorting values is several times faster than ``argsort``, so each sort key stores its event's index in the low bits.
    The remaining bits hold the lowest byte of the path and the high bits of the slot. Events that differ only in the
    ``residual`` bits may be interleaved, in which case they are requested more than once.
    """
    index_bits = len(events).bit_length()
    previous = -1
    low_bits = max(int(events.max()).bit_length() + 8 + index_bits - 63, path_bits)
    keys = events
    residual = np.empty(len(events), np.min_scalar_type(2**low_bits - 1 >> 8))
    for chunk in _pieces(len(events)):
        values = events[chunk]
        residual[chunk] = (values & 2**low_bits - 1) >> 8
        keys[chunk] = (
            values >> low_bits << 8 | values & 0xFF
        ) << index_bits | np.arange(chunk.start, chunk.stop)
    keys.sort()
    for chunk in _pieces(len(keys)):
        prefixes = keys[chunk] >> index_bits
        source_idx = keys[chunk] & 2**index_bits - 1
        values = (
            prefixes >> 8 << low_bits
            | residual.take(source_idx).astype(np.int64) << 8
            | prefixes & 0xFF
        )
        is_new = values != np.append(previous, values[:-1])
        previous = values[-1]
        yield values, is_new, source_idx


def _stripe_width(bits: int) -> int:
    return min(max(2**bits // _LEAST_STRIPES, _NARROWEST_STRIPE), _JOINED_STRIPE)


def _iter_stripes(
    events: np.ndarray,
    code: PrefixCode,
    table_bits: TableBits,
    predictor: int,
    span: range,
    overlap: int = 0,
) -> Iterator[tuple[dict, slice]]:
    """Yield a packed row and its slice of the ordered ``events`` for each non-empty stripe in ``span``.

    Each stripe also includes events within ``overlap`` slots of its boundaries.
    """
    bits = bits_per_table(table_bits)[predictor]
    table_offset = table_offsets(table_bits)[predictor]
    starts = np.arange(span.start, span.stop, width := _stripe_width(bits))
    bounds = [
        np.searchsorted(events, starts + offset << code.path_bits)
        for offset in (-overlap, width + overlap)
    ]
    for start, low, high in np.stack([starts, *bounds], axis=1)[
        np.less(*bounds)
    ].tolist():
        values = events[part := slice(low, high)]
        deltas = (values >> code.path_bits) - start
        deltas[1:] = deltas[1:] - deltas[:-1]
        yield {
            "stripe": table_offset + start,
            "places": _pack(deltas),
            "paths": _pack(values & 2**code.path_bits - 1),
        }, part


def _merge_partial_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stripe's sorted distinct counter IDs and their summed counts. Memory scales with the distinct IDs."""

    def merge_pending() -> tuple[np.ndarray, np.ndarray]:
        id_arrays, count_arrays = zip(*pending)
        pending.clear()
        keys = np.concatenate(id_arrays, dtype=np.int64)
        counts = np.concatenate(count_arrays)
        del id_arrays, count_arrays
        for chunk in _pieces(len(keys)):
            keys[chunk] = keys[chunk] << 32 | np.arange(chunk.start, chunk.stop)
        keys.sort()
        distinct_ids = np.empty(len(keys), np.int32)
        end = 0
        for chunk in _run_aligned_slices(keys, 32):
            ids = keys[chunk] >> 32
            ends = np.flatnonzero(np.append(ids[1:] != ids[:-1], True))
            sums = np.cumsum(
                counts.take(keys[chunk] & 2**32 - 1), dtype=np.int64
            ).take(ends)
            # Reuse the already consumed part of the keys array to store the sums.
            distinct_ids[end : end + len(ends)], keys[end : end + len(ends)] = ids.take(
                ends
            ), np.diff(sums, prepend=0)
            end += len(ends)
        return distinct_ids[:end], keys[:end]

    pending, remaining_capacity = [], _MERGED_COUNTERS
    for part in parts:
        pending.append(part)
        if (remaining_capacity := remaining_capacity - len(part[0])) < 0:
            pending.append(merge_pending())
            remaining_capacity = max(_MERGED_COUNTERS, len(pending[0][0]))
    return merge_pending()


def _run_aligned_slices(sorted_values: np.ndarray, low_bits: int) -> Iterator[slice]:
    """Yield slices like ``_pieces``, keeping values that differ only in their ``low_bits`` in the same chunk."""
    starts = np.searchsorted(
        sorted_values, sorted_values[:: 2 * _PIECE] >> low_bits << low_bits
    )
    return starmap(slice, pairwise([*np.unique(starts).tolist(), len(sorted_values)]))


def _pack_stripe(counter_ids: np.ndarray, times: np.ndarray) -> list[bytes]:
    """Serialize a stripe's ``_merge_partial_counts`` result into the binary columns of ``count_tables``."""

    def encode_chunk(chunk: slice) -> list[np.ndarray]:
        positions = counter_ids[chunk] >> 2
        offsets = counter_ids[chunk] & 3
        is_start = run_starts(positions)
        counts = np.zeros((4, size := np.count_nonzero(is_start)), np.int64)
        counts.ravel()[offsets * size + np.cumsum(is_start) - 1] = times[chunk]
        half_flags = (counts[0] | counts[1] > 0) + (
            counts[2] | counts[3] > 0
        ) * np.uint8(2)
        shared_counts = counts.compress(half_flags == _USERS["both"], axis=1)
        cells = map(
            _encode_short_cells,
            (counts[:2] + counts[2:], shared_counts[:2], shared_counts[2:]),
        )
        return [positions.compress(is_start), half_flags, *chain(*cells)]

    chunks = list(_run_aligned_slices(counter_ids, 2)) or [slice(0)]
    positions, half_flags, *cells = map(np.concatenate, zip(*map(encode_chunk, chunks)))
    positions[1:] -= positions[:-1]
    return [
        _pack(positions),
        _compress(half_flags),
        *starmap(_pack_short_cells, batched(cells, 2)),
    ]


def _unpack_positions(row: dict) -> np.ndarray:
    return np.cumsum(_unpack(row["places"]), dtype=np.int64)


def _get_stripe_cells(row: dict) -> np.ndarray:
    """Decode the cells at a stripe's occupied positions, for the row's ``half`` if present or else for all texts."""
    cells = _unpack_cells(row["cells"])
    if "half" in row:
        half_flags = _decompress(row["users"])
        cells *= half_flags == row["half"]
        cells[half_flags == _USERS["both"]] = _unpack_cells(row["shared"])
    return cells


def _pack(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, least significant first, omitting high planes that no value needs."""
    values = values.astype(np.int32, copy=False)
    width = max((int(values.view(np.uint32).max(initial=0)).bit_length() + 7) // 8, 1)
    return bytes([width]) + _compress(
        *((values >> 8 * byte).astype(np.uint8) for byte in range(width))
    )


def _unpack(packed: bytes) -> np.ndarray:
    *lower_planes, highest_plane = _decompress(packed[1:]).reshape(packed[0], -1)
    values = highest_plane.astype(np.int32)
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def _pack_cells(cells: np.ndarray) -> bytes:
    byte_codes = _CELL_BYTES.take(cells.view(np.uint16))
    return _pack_short_cells(byte_codes, cells.compress(byte_codes == _RARE))


def _encode_short_cells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode two rows of counts (0 bits, 1 bits) as one byte per cell, computing full values only for rare cells."""
    zero_counts, one_counts = counts.astype(np.uint8)
    byte_codes = (
        zero_counts * np.uint8(16)
        | one_counts
        | (counts[0] | counts[1] >= 16) * np.uint8(_RARE)
    )
    return byte_codes, cells_from_counts(counts.compress(byte_codes == _RARE, axis=1).T)


def _pack_short_cells(short: np.ndarray, rare: np.ndarray) -> bytes:
    return len(short).to_bytes(4) + _compress(short, rare)


def _cell_count(packed: bytes) -> int:
    return int.from_bytes(packed[:4])


def _unpack_cells(packed: bytes) -> np.ndarray:
    byte_codes, rare = np.split(_decompress(packed[4:]), [size := _cell_count(packed)])
    cells = _fill_buffer(
        np.empty(size, np.int16),
        (_USUAL_CELLS.take(byte_codes[chunk]) for chunk in _pieces(size)),
    )
    cells[np.flatnonzero(byte_codes == _RARE)] = rare.view(np.int16)
    return cells


def _compress(*parts: np.ndarray) -> bytes:
    """Compress each part as a separate zstd frame with its own entropy coding. They decompress as one buffer."""
    frames = (pa.compress(part, "zstd", asbytes=True) for part in parts)
    return sum(part.nbytes for part in parts).to_bytes(4) + b"".join(frames)


def _decompress(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed[4:], int.from_bytes(packed[:4]), "zstd"), np.uint8
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
