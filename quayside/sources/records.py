"""Tabular input whose records are already parsed into string fields.

Throughout the library, a *records* DataFrame has ``batch_date``, ``file_name``, a number that increases
within the file (``num_ligne`` or ``record_id``), and the feed's business columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_running_columns, position, running_total
from quayside.outcomes import NULL_VALUE
from quayside.scratch import materialize
from quayside.spec import FeedSpec

_FILE_KEY = ["batch_date", "file_name"]
_BIT_INDEX_EXPR = "int(record_id & 63)"


def record_types(spec: FeedSpec) -> dict[str, str]:
    return {
        "record_id": "bigint",
        "batch_date": "date",
        "file_name": "string",
        **dict.fromkeys(spec.columns, "string"),
    }


def number_records(
    records: DataFrame, among: DataFrame | None = None, id_span: int | None = None
) -> DataFrame:
    """Add ``num_ligne``, the 1-based row number within each file, ordered by ``record_id``.

    To number a subset, such as the rejects, pass all records from the same files as ``among``.
    To avoid a sort, ids are packed into 64-bit bitmaps and row numbers are derived from bit counts.
    Pass ``id_span``, an upper bound on the id range of any file, to skip computing file sizes.
    """
    among = records if among is None else among
    block = shiftright("record_id", 6)
    bitmaps = among.groupBy(*_FILE_KEY, block.alias("_block")).agg(
        expr(f"bit_or(shiftleft(1L, {_BIT_INDEX_EXPR})) AS _ids")
    )
    running_columns = {"_so_far": running_total(bit_count("_ids"))}
    max_blocks = None if id_span is None else id_span // 64 + 2
    block_counts = with_running_columns(
        bitmaps,
        _FILE_KEY,
        ["_block"],
        running_columns,
        sized_by=among,
        largest=max_blocks,
    )
    return lookup_join(
        records.withColumn("_block", block), block_counts, ["_block", *_FILE_KEY]
    ).selectExpr(
        *records.columns,
        f"_so_far - bit_count(shiftrightunsigned(_ids, {_BIT_INDEX_EXPR})) + 1 AS num_ligne",
    )


def to_daily_records(
    df: DataFrame, spec: FeedSpec, time: str, order: Sequence[str] = ()
) -> DataFrame:
    """Convert a Parquet table with a ``time`` column to numbered records, one batch per calendar day.

    Rows within a day are ordered by ``time``, then ``order``. Rows with a null time have no batch date,
    so they are assigned to the latest batch and rejected.
    """
    event_date = col(time).cast("date")
    latest_date = df.agg(F.max(event_date)).first()[0] or date.today()
    sort_columns = list(dict.fromkeys([time, *order, *spec.columns]))
    records = df.select(
        coalesce(event_date, lit(latest_date)).alias("batch_date"),
        lit(spec.name.lower()).alias("file_name"),
        when(event_date.isNull(), NULL_VALUE).alias("defect"),
        when(
            event_date.isNull(),
            to_json(struct(*sort_columns), {"ignoreNullFields": "false"}),
        ).alias("line_text"),
        # Break ties by storage location so that even exact duplicates can be split into ranges for numbering.
        xxhash64("_metadata.file_path", "_metadata.row_index").alias("_stored_at"),
        *sort_columns,
    )
    numbered_df = with_running_columns(
        records, _FILE_KEY, [*sort_columns, "_stored_at"], {"num_ligne": position()}
    )
    # A load reads its records more than once, so materialize them to avoid repeating the sort.
    return materialize(
        numbered_df.select(
            "batch_date", "file_name", "num_ligne", *spec.columns, "defect", "line_text"
        )
    )
