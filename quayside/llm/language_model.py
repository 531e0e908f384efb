"""Train a context-mixing model on a corpus and score documents by their bits per byte under that model.

Training reads the texts to estimate table sizes, to count their contexts into hash tables of those sizes, and to
fit the mixer. If the tables fit in a broadcast, scoring is one pass without a shuffle. Larger tables are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, xxhash64

from quayside.llm.context_mixing import Mixer, PrefixCode, TextStream, table_bits_for
from quayside.llm.context_tables import (
    TextsWithCells,
    assign_bundles,
    count_tables,
    map_with_cells,
    split_tables,
    write_stripes,
    iter_text_streams,
    table_sections,
)
from quayside.llm.corpus import unwrap_row, text_or_empty, working_steps, wrap_row
from quayside.llm.words import text_udf
from quayside.scratch import materialize, step_folder
from quayside.session import preferring

# The number of distinct contexts is estimated from the minimum hash in each of 2**10 buckets.
_BUCKET_BITS = 10
_BUCKET_WIDTH = 2 ** (64 - _BUCKET_BITS)
# Large tables are counted in sections and joined in waves. More passes use less disk, but each rereads texts or tables.
_SECTIONS = 4
_WAVES_PER_HALF = 2
_SCORING_WAVES = 8
_SETTINGS = {
    # The numbered copy of the texts shares disk space with the tables.
    "spark.sql.parquet.compression.codec": "zstd",
    # A stripe's lookup requests are large rows, so limit how many are buffered in memory that cannot spill.
    "spark.sql.windowExec.buffer.in.memory.threshold": "256",
}


@dataclass(frozen=True)
class LanguageModel:
    mixer: Mixer
    cells: np.ndarray
    """The tables that are small enough to broadcast."""
    stripes: DataFrame | None = None
    """The remaining tables, if any. Valid only within the ``scratch_scope`` that the model was trained in."""


def train_language_model(
    docs: DataFrame, table_bits: int | None = None
) -> LanguageModel:
    """Train a model whose predictors count every byte of every text.

    Each predictor's table grows with its number of distinct contexts, unless ``table_bits`` fixes the sizes.

    The prefix code and the mixer are also fitted on every byte. For the mixer, each half of the texts is predicted
    from the counts of the other half. Tasks train independently and are averaged, so its weights vary slightly
    with the partitioning. Duplicate rows are counted each time. With no rows, every bit has probability 0.5.
    """
    if table_bits is not None and table_bits < 12:
        raise ValueError("table_bits must be at least 12")
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    model_dir = step_folder(spark)
    with preferring(spark, _SETTINGS), working_steps(spark):
        code, context_counts = _fit_code_and_estimate_contexts(texts)
        mixer = Mixer.untrained(code, table_bits or table_bits_for(context_counts))
        folds = [
            texts.filter(pmod(xxhash64("doc_id", "text"), lit(2)) == fold)
            for fold in (0, 1)
        ]
        sections = table_sections(mixer.table_bits, _SECTIONS)
        section_counts = [
            count_tables(folds, code, mixer.table_bits, section) for section in sections
        ]
        tables = write_stripes(section_counts, step_folder(spark), mixer.table_bits)
        learned = _learn(folds[0], tables, "second", mixer).union(
            _learn(folds[1], tables, "first", mixer)
        )
        cells, stripes = split_tables(tables, "cells", mixer.table_bits)
        saved_stripes = (
            None
            if stripes is None
            else write_stripes([stripes], model_dir, mixer.table_bits)
        )
        return LanguageModel(_average_mixers(learned, mixer), cells, saved_stripes)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte``.

    The model input is the words with ASCII letters lowercased, a space after each, and an end marker, so a null
    or empty text has one byte. A score depends only on the text, not on the surrounding rows.
    """
    scored = (
        _score_by_broadcast(docs, model)
        if model.stripes is None
        else _score_by_join(docs, model)
    )
    bits = col("cost.bits")
    n_bytes = col("cost.bytes")
    return unwrap_row(
        scored,
        {
            "score": -log10(2) * bits,
            "n_bytes": n_bytes,
            "bits_per_byte": bits / n_bytes,
        },
    )


def _score_by_broadcast(docs: DataFrame, model: LanguageModel) -> DataFrame:
    code, *mixer_state = model.mixer
    # Broadcast plain values only: unlike a task, a broadcast does not ship the library's classes.
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"cells": model.cells, "code": tuple(code), "learned": mixer_state}
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        # Copy the table into NumPy-owned memory once per worker. That memory uses huge pages, which speed up lookups.
        cells = model_broadcast.value["cells"] = np.require(
            model_broadcast.value["cells"], requirements="O"
        )
        stream = TextStream(texts)
        bits = Mixer(
            PrefixCode(*model_broadcast.value["code"]),
            *model_broadcast.value["learned"],
        ).bits(cells, stream)
        return pa.record_batch(
            {"bits": bits, "bytes": stream.lengths}
        ).to_struct_array()

    return docs.select(
        wrap_row(),
        text_udf(score_batch, "bits double, bytes long")("text").alias("cost"),
    )


def _score_by_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    mixer = model.mixer
    schema = "number long, bits double, bytes long"

    def score_batches(batches: TextsWithCells) -> Iterator[pa.RecordBatch]:
        for row_ids, cells, stream in batches:
            yield pa.record_batch(
                {
                    "number": row_ids,
                    "bits": mixer.bits(cells, stream),
                    "bytes": stream.lengths,
                }
            )

    with preferring(docs.sparkSession, _SETTINGS), working_steps(
        docs.sparkSession
    ) as keep:
        rows = keep(
            assign_bundles(docs.select(wrap_row(), "text"), mixer.table_bits).drop(
                "text"
            )
        )
        texts = rows.select("number", "bundle", "row.text").withColumn(
            "text", text_or_empty()
        )
        table_args = model.cells, model.stripes, mixer.code, mixer.table_bits
        costs = keep(
            map_with_cells(texts, *table_args, score_batches, schema, _SCORING_WAVES)
        )
    return rows.join(
        costs.select("number", struct("bits", "bytes").alias("cost")), "number"
    )


def _fit_code_and_estimate_contexts(texts: DataFrame) -> tuple[PrefixCode, list[float]]:
    """Fit a prefix code to all texts and estimate the number of distinct contexts for each predictor."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**24, np.int64)
        min_hashes = defaultdict(lambda: np.full(2**_BUCKET_BITS, _BUCKET_WIDTH))
        for stream in iter_text_streams(batches):
            for span, in_text in stream.spans():
                np.add.at(counts, stream.triples(span)[in_text], 1)
                for predictor, hashes in enumerate(
                    span_hashes[in_text] for span_hashes in stream.hashes(span)
                ):
                    buckets = hashes >> 64 - _BUCKET_BITS
                    low_bits = hashes & _BUCKET_WIDTH - 1
                    np.minimum.at(
                        min_hashes[predictor],
                        buckets.view(np.int64),
                        low_bits.view(np.int64),
                    )
        trigrams = np.flatnonzero(counts > 0)
        yield pa.record_batch(
            [pa.nulls(len(trigrams), pa.int64()), trigrams, counts[trigrams]],
            column_names,
        )
        for predictor, minima in min_hashes.items():
            yield pa.record_batch(
                [np.full(len(minima), predictor), np.arange(len(minima)), minima],
                column_names,
            )

    column_names = ["predictor", "key", "value"]
    stats = materialize(
        texts.select("text").mapInArrow(
            compute_stats, "predictor long, key long, value long"
        )
    )
    trigram_counts = (
        stats.filter("predictor IS NULL").groupBy("key").agg(F.sum("value")).toArrow()
    )
    buckets = (
        stats.dropna()
        .groupBy("predictor", "key")
        .agg((F.min("value") / _BUCKET_WIDTH).alias("gap"))
    )
    densities = (
        buckets.groupBy("predictor").agg(expr("count_if(gap < 1) / sum(gap)")).collect()
    )
    code = PrefixCode.from_counts(
        *(column.to_numpy() for column in trigram_counts.columns)
    )
    return code, [density * 2**_BUCKET_BITS for _, density in sorted(densities)]


def _learn(texts: DataFrame, tables: DataFrame, column: str, mixer: Mixer) -> DataFrame:
    """Train the mixer in each task and return that task's ``value`` and ``support`` for each ``parameter``."""

    def train_partition(batches: TextsWithCells) -> Iterator[pa.RecordBatch]:
        values, support = mixer.learn((cells, stream) for _, cells, stream in batches)
        yield pa.record_batch(
            {"parameter": np.arange(len(values)), "value": values, "support": support}
        )

    cells, stripes = split_tables(tables, column, mixer.table_bits)
    rows = assign_bundles(texts.select("text"), mixer.table_bits)
    schema = "parameter long, value float, support double"
    with working_steps(texts.sparkSession) as keep:
        stable_rows = rows if stripes is None else materialize(rows)
        table_args = cells, stripes, mixer.code, mixer.table_bits
        return keep(
            map_with_cells(
                stable_rows, *table_args, train_partition, schema, _WAVES_PER_HALF
            )
        )


def _average_mixers(learned: DataFrame, mixer: Mixer) -> Mixer:
    """Average parameters across tasks, weighted by support so those seen by few tasks are not diluted by the rest."""
    parameters = mixer.parameters()
    by_parameter = learned.filter("support > 0").groupBy("parameter")
    for parameter, value in by_parameter.agg(
        expr("sum(value * support) / sum(support)")
    ).collect():
        parameters[parameter] = value
    return mixer.having(parameters)
