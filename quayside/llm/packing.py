"""Pack documents into fixed-length token windows that each match the target source proportions.

Documents are tokenized in their input partitions and assigned to a per-source queue. Token totals per source
and task determine each document's queue offset, so only sources that share a queue need sorting. The output
is split into blocks of windows. The mixture maps each block to a range of each queue, a single shuffle groups
the tokens by block, and each block's windows are filled using deficit round-robin.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, spark_partition_id

from quayside.frames import ddl, local_frame
from quayside.llm.corpus import salted_join, text_or_empty, working_steps
from quayside.llm.round_robin import Mixture
from quayside.llm.tokens import Encoder, load_tokenizer
from quayside.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    slice_batches,
)
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_running_columns, running_total
from quayside.scratch import materialize

_PIECE_NUMERIC_FIELDS = ("start", "length", "doc_tokens", "offset")


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    proportions: Mapping[str | None, float] | None = None,
    pad_id: int = 0,
    max_queues: int = 255,
    block_windows: int = 256,
) -> DataFrame:
    """Pack documents into one row per window: ``sequence_id``, ``n_tokens``, ``input_ids`` and document ``pieces``.

    ``input_ids`` are encoded as little-endian uint32. Each piece records its ``doc_id`` and ``source``, its
    ``start`` and ``length`` within the document's ``doc_tokens``, and its ``offset`` in the window.
    Each document is terminated with ``end_id``, and every token belongs to exactly one piece. Only the last
    window can be short, and it is padded unless its length is a power of two.

    ``proportions`` sets each source's fraction of a window. Unlisted sources split the remainder by token count,
    so by default every window matches the corpus distribution. No tokens are dropped or repeated: when a source
    is exhausted, its share is redistributed. Listed sources and the ``max_queues`` largest others get dedicated
    queues. The rest share one queue, in which their documents are evenly interleaved.

    Input order is preserved within each source. Null or empty text yields only ``end_id``, a null source is
    treated as a regular source, and duplicate rows are all packed.
    """
    proportions = proportions or {}
    if min(proportions.values(), default=0) < 0 or sum(proportions.values()) > 1 + 1e-9:
        raise ValueError("proportions must not be negative, nor add up to more than 1")
    spark = docs.sparkSession
    tokenizer, word_break = load_tokenizer(tokenizer_file)
    id_dtype = np.min_scalar_type(max(end_id, *tokenizer.get_vocab().values()))
    with working_steps(spark) as persist:
        tokenizer_bc = spark.sparkContext.broadcast(
            {"tokenizer": (tokenizer, word_break)}
        )
        tokenized = persist(_tokenize(docs, tokenizer_bc, end_id, id_dtype))
        runs = materialize(
            tokenized.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
        )
        queues, mixture = _plan_queues(runs, proportions, max_queues)
        queued = salted_join(runs, queues, ["source"]).fillna(0, "queue")
        run_ends = with_running_columns(
            queued, ["queue"], ["source", "task"], {"end": running_total(col("tokens"))}
        )
        run_offsets = persist(
            run_ends.withColumn("run_start", expr("end - tokens"))
            .drop("end")
            .hint("rebalance")
        )
        placed = _place(tokenized, run_offsets)
        if mixture.sent(mixture.total)[0]:
            placed = placed.filter("queue > 0").unionByName(
                persist(_interleave(tokenized, run_offsets).select(placed.columns))
            )

    segments = _split_at_block_boundaries(
        placed, mixture, window * block_windows, id_dtype
    )
    return _fill_blocks(segments, mixture, window, block_windows, id_dtype, pad_id)


def _tokenize(
    docs: DataFrame, tokenizer_bc: Broadcast, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents into ``ids``, adding the partition ID (``task``) and offset per task and source (``place``)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = tokenizer_bc.value.setdefault(
            "encoder", Encoder(*tokenizer_bc.value["tokenizer"])
        )
        source_totals = Counter()
        for batch in slice_batches(batches):
            ids, counts = encoder.encode(batch["text"])
            terminated = np.insert(ids, np.cumsum(counts), end_id).astype(id_dtype)
            offsets = []
            for source, count in zip(batch["source"].to_pylist(), counts.tolist()):
                offsets.append(source_totals[source])
                source_totals[source] += count + 1
            new_cols = {
                "place": offsets,
                "doc_tokens": counts + 1,
                "ids": to_binary_array(lengths_to_offsets(counts + 1), terminated),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough} | new_cols
            )

    texts = docs.select(
        "doc_id",
        col("source").cast("string"),
        spark_partition_id().alias("task"),
        text_or_empty().alias("text"),
    )
    passthrough = dict(texts.drop("text").dtypes)
    return texts.mapInArrow(
        encode_batches, f"{ddl(passthrough)}, place long, doc_tokens long, ids binary"
    )


def _plan_queues(
    runs: DataFrame, proportions: Mapping[str | None, float], max_queues: int
) -> tuple[DataFrame, Mixture]:
    """Return the ``source`` to dedicated ``queue`` mapping and the mixture. All other sources share queue 0."""
    sizes = materialize(runs.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    is_listed = coalesce(
        col("source").isin([name for name in proportions if name is not None]),
        lit(False),
    )
    is_listed |= col("source").isNull() & lit(None in proportions)
    dedicated = (
        sizes.orderBy(is_listed.desc(), desc("tokens"), "source")
        .limit(len(proportions) + max_queues)
        .collect()
    )
    total = sizes.agg(F.sum("tokens")).first()[0] or 0

    unlisted_tokens = total - sum(
        tokens for source, tokens in dedicated if source in proportions
    )
    token_weight = Fraction(max(1 - sum(proportions.values()), 0)) / max(
        unlisted_tokens, 1
    )
    shared_tokens = total - sum(tokens for _, tokens in dedicated)
    weights = [
        Fraction(proportions.get(source, tokens * token_weight))
        for source, tokens in dedicated
    ]
    assignments = [
        (source, queue_id) for queue_id, (source, _) in enumerate(dedicated, start=1)
    ]
    queues = local_frame(
        runs.sparkSession, assignments, {"source": "string", "queue": "int"}
    )
    return queues, Mixture(
        [shared_tokens, *(tokens for _, tokens in dedicated)],
        [shared_tokens * token_weight, *weights],
    )


def _place(tokenized: DataFrame, run_offsets: DataFrame) -> DataFrame:
    """Add each document's ``queue`` and queue offset (``place``), assuming a queue's sources are concatenated."""
    return lookup_join(
        tokenized, run_offsets.drop("tokens"), ["task", "source"]
    ).withColumn("place", expr("run_start + place"))


def _interleave(tokenized: DataFrame, run_offsets: DataFrame) -> DataFrame:
    """Order the shared queue's documents by the relative position of their midpoint within their source."""
    by_source = Window.partitionBy("source")
    range_cols = {
        "source_start": F.min("run_start").over(by_source),
        "source_tokens": F.sum("tokens").over(by_source),
    }
    shared_docs = _place(
        tokenized, materialize(run_offsets.filter("queue = 0").withColumns(range_cols))
    ).filter("queue = 0")
    with_progress = materialize(
        shared_docs.selectExpr(
            "*", "(place - source_start + doc_tokens / 2) / source_tokens AS progress"
        )
    )
    ends = with_running_columns(
        with_progress,
        ["queue"],
        ["progress", "place"],
        {"end": running_total(col("doc_tokens"))},
    )
    return ends.withColumn("place", expr("end - doc_tokens"))


def _split_at_block_boundaries(
    placed: DataFrame, mixture: Mixture, block_tokens: int, id_dtype: np.dtype
) -> DataFrame:
    """Split each document into one row per ``block`` it spans, with that segment's ``start`` offset and ``ids``."""
    blocks = range(mixture.total // block_tokens + 2)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent_before = cache(lambda block: mixture.sent(block * block_tokens).tolist())

        def iter_segments(
            queue: int, queue_offset: int, length: int
        ) -> Iterator[tuple[int, int]]:
            start = 0
            while start < length:
                next_block = bisect_right(
                    blocks,
                    queue_offset + start,
                    key=lambda block: sent_before(block)[queue],
                )
                yield next_block - 1, start
                start = sent_before(next_block)[queue] - queue_offset

        for batch in batches:
            documents = zip(
                *(batch[name].to_pylist() for name in ("queue", "place", "doc_tokens"))
            )
            segments = [
                (row, *segment)
                for row, document in enumerate(documents)
                for segment in iter_segments(*document)
            ]
            row, block, start = np.array(segments).T
            data, offsets = raw_bytes(batch["ids"])
            ids = to_binary_array(
                np.append(offsets[row] + start * id_dtype.itemsize, len(data)), data
            )
            new_cols = {"block": block, "start": start, "ids": ids}
            yield pa.record_batch(
                {name: batch[name].take(row) for name in passthrough} | new_cols
            )

    passthrough = dict(
        placed.select("doc_id", "source", "doc_tokens", "queue", "place").dtypes
    )
    return placed.select(*passthrough, "ids").mapInArrow(
        split_documents, f"{ddl(passthrough)}, block long, start long, ids binary"
    )


def _fill_blocks(
    segments: DataFrame,
    mixture: Mixture,
    window: int,
    block_windows: int,
    id_dtype: np.dtype,
    pad_id: int,
) -> DataFrame:
    def fill_block(block: pa.Table) -> pa.Table:
        (batch,) = (
            block.sort_by([("queue", "ascending"), ("place", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        data, offsets = raw_bytes(batch["ids"])
        ids = data.view(id_dtype)
        first_window = batch["block"][0].as_py() * block_windows
        grants = mixture.grants(
            first_window * window, first_window * window + len(ids), window
        )
        segment_starts = offsets[:-1] // id_dtype.itemsize
        segment_idx, src_offsets, lengths = _pieces(grants, segment_starts)

        packed = ids[concat_ranges(src_offsets, lengths)].astype("<u4")
        if (len(ids) % window).bit_count() > 1:
            packed = np.pad(packed, (0, -len(ids) % window), constant_values=pad_id)
        bounds = np.minimum(np.arange(len(grants) + 1) * window, len(packed))
        dest_offsets = lengths_to_offsets(lengths)[:-1]
        pieces = {
            "doc_id": batch["doc_id"].take(segment_idx),
            "source": batch["source"].take(segment_idx),
            "start": (batch["start"].to_numpy() - segment_starts)[segment_idx]
            + src_offsets,
            "length": lengths,
            "doc_tokens": batch["doc_tokens"].take(segment_idx),
            "offset": dest_offsets % window,
        }
        return pa.table(
            {
                "sequence_id": first_window + np.arange(len(grants)),
                "n_tokens": grants.sum(axis=1),
                "input_ids": to_binary_array(bounds, packed),
                "pieces": to_list_array(
                    np.searchsorted(dest_offsets, bounds),
                    pa.record_batch(pieces).to_struct_array(),
                ),
            }
        )

    piece_schema = ddl(
        dict(segments.select("doc_id", "source").dtypes)
        | dict.fromkeys(_PIECE_NUMERIC_FIELDS, "long")
    )
    schema = f"sequence_id long, n_tokens long, input_ids binary, pieces array<struct<{piece_schema}>>"
    return segments.groupBy("block").applyInArrow(fill_block, schema)


def _pieces(
    grants: np.ndarray, segment_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's segment index, offset in the concatenated queues and length, in output order.

    A piece ends at the next grant or document boundary.
    """
    grant_starts = lengths_to_offsets(grants.T.ravel())
    bounds = np.union1d(grant_starts, segment_starts)
    queue, window = np.divmod(
        np.searchsorted(grant_starts, bounds[:-1], "right") - 1, len(grants)
    )
    order = np.lexsort((queue, window))
    src_offsets = bounds[order]
    return (
        np.searchsorted(segment_starts, src_offsets, "right") - 1,
        src_offsets,
        np.diff(bounds)[order],
    )
