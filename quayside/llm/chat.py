"""Build training text from conversation event logs.

An event log has the columns ``conv_id``, ``turn`` (message position), ``seq`` (event sequence number),
``kind``, ``role`` and ``text``. The event kinds are:

* ``message`` starts a turn with its text, and ``edit`` replaces that text;
* ``delta`` appends a streamed chunk of text;
* ``regenerate`` also replaces the text, and discards all earlier events in subsequent turns;
* ``delete`` removes the turn, until a non-delta event sets it again.

The log is partitioned by conversation, sorted, reduced to final messages and rendered in one streaming pass.
Long conversations are split into parts, which are processed by separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.chat_template import ChatTemplate, Turn
from quayside.llm.corpus import working_steps
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_running_columns, position

Record = dict[str, Any]

_SETTING_KINDS = ("message", "edit", "regenerate")
_FIRST, _LAST = -(2**63), 2**63 - 1
_OUTPUT_ROWS = 256
# Maximum number of conversations to select for renumbering with a broadcast join. Above this, all are renumbered.
_MAX_BROADCAST_IDS = 1_000_000

_PART = "part long, n_parts long, text string, loss_spans array<struct<start long, end long>>"
_AUDIT = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    events: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its rendered ``text`` and the ``loss_spans`` of ``loss_roles``.

    Spans are half-open ``[start, end)`` code point ranges. A conversation's full text is its ``n_parts`` parts
    concatenated in order. A conversation with up to ``turns_per_part`` turns numbered from 0 has a single part.

    Duplicate events are applied once, and ties on ``seq`` are broken by kind (deltas and deletes last), role
    and text. Null text defaults to an empty string, a null kind defaults to ``message``, and unknown kinds are
    ignored. A null ``seq`` sorts first and a null ``turn`` sorts last. Each turn takes its latest non-empty role,
    defaulting to an empty string. Rows with a null ``conv_id`` are treated as one conversation.
    """
    template = template or ChatTemplate()
    log_df = events.selectExpr(
        "conv_id",
        f"coalesce(turn, {_LAST}) AS turn",
        f"coalesce(seq, {_FIRST}) AS seq",
        "coalesce(kind, 'message') AS kind",
        "role",
        "coalesce(text, '') AS text",
    ).withColumn("part", expr(f"turn div {turns_per_part}"))

    # A part only needs to know whether preceding parts exist, and the seq of their latest regenerate event.
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_metadata_df = (
        log_df.groupBy("conv_id", "part")
        .agg(expr(f"max(IF(kind = 'regenerate', seq, {_FIRST})) AS horizon"))
        .withColumns(
            {
                "horizon": F.max("horizon").over(preceding_window),
                "n_parts": count("*").over(conv_window),
            }
        )
    )
    sort_keys = [
        "conv_id",
        "part",
        "turn",
        "seq",
        ~col("kind").isin(*_SETTING_KINDS),
        "kind",
        "role",
        "text",
    ]
    partitioned_df = log_df.unionByName(
        part_metadata_df, allowMissingColumns=True
    ).repartition("conv_id", "part")

    def render_parts(rows: Iterable[Record]) -> Iterator[Record]:
        for (conv_id, part), part_rows in groupby(rows, itemgetter("conv_id", "part")):
            horizon, n_parts = itemgetter("horizon", "n_parts")(next(part_rows))
            turns = _resolve_final_turns(
                part_rows, _FIRST if horizon is None else horizon
            )
            text, spans = template.render(turns, loss_roles, opens=horizon is None)
            yield {
                "conv_id": conv_id,
                "part": part,
                "n_parts": n_parts,
                "text": text,
                "loss_spans": spans,
            }

    return _map_partitions(
        partitioned_df.sortWithinPartitions(*sort_keys), render_parts, _PART
    )


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert a table of ``conv_id``, ``turn``, ``role`` and ``text`` to an event log with one message per row.

    Turns are renumbered from 0, ordered by turn (nulls last), role and text, so duplicate rows remain separate turns.
    Most conversations are already numbered this way, so their text does not need to be shuffled.
    """
    rows = turns_df.selectExpr(
        "conv_id",
        f"coalesce(turn, {_LAST}) AS turn",
        "role",
        "coalesce(text, '') AS text",
    )
    is_gapless = expr(
        "min(turn) = 0 AND max(turn) = count(*) - 1 AND count(DISTINCT turn) = count(*) AS gapless"
    )
    with working_steps(turns_df.sparkSession) as materialize:
        misnumbered_ids_df = materialize(
            rows.groupBy("conv_id")
            .agg(is_gapless)
            .where("NOT gapless")
            .select("conv_id")
        )
    if misnumbered_ids_df.count() <= _MAX_BROADCAST_IDS:
        gapless_df, misnumbered_df = (
            lookup_join(rows, broadcast(misnumbered_ids_df), ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        numbered_df = gapless_df.unionByName(_renumber_turns(misnumbered_df))
    else:
        numbered_df = _renumber_turns(rows)
    return numbered_df.selectExpr(
        "conv_id", "turn", "turn + 1 AS seq", "'message' AS kind", "role", "text"
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse ``format_conversations`` output into per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Single-part conversations are audited before the
    shuffle. Partial digests cannot be merged, so each multi-part conversation is streamed through one task in order.
    """
    template = template or ChatTemplate()

    def audit_single_part(rows: Iterable[Record]) -> Iterator[Record]:
        return (
            (
                _audit_conversation(row["conv_id"], [row], template)
                if row["n_parts"] == 1
                else row
            )
            for row in rows
        )

    def audit_multi_part(rows: Iterable[Record]) -> Iterator[Record]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            first = next(conv_rows)
            yield (
                first
                if first["text"] is None
                else _audit_conversation(conv_id, chain([first], conv_rows), template)
            )

    parts = formatted_df.select("conv_id", "part", "n_parts", "text", "loss_spans")
    partitioned_df = _map_partitions(
        parts, audit_single_part, f"{_PART}, {_AUDIT}"
    ).repartition("conv_id")
    return _map_partitions(
        partitioned_df.sortWithinPartitions("conv_id", "part"), audit_multi_part, _AUDIT
    )


def _renumber_turns(turns_df: DataFrame) -> DataFrame:
    ordered_df = with_running_columns(
        turns_df, ["conv_id"], ["turn", "role", "text"], {"place": position()}
    )
    return ordered_df.selectExpr("conv_id", "place - 1 AS turn", "role", "text")


def _audit_conversation(
    conv_id: Any, parts: Iterable[Record], template: ChatTemplate
) -> Record:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for text, spans in map(itemgetter("text", "loss_spans"), parts):
        for role, content in template.parse(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(text)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _resolve_final_turns(events: Iterable[Record], horizon: int) -> Iterator[Turn]:
    """Replay events sorted by turn and ``seq`` into final messages, skipping events with ``seq`` below ``horizon``."""
    for _, turn_events in groupby(events, itemgetter("turn")):
        role = ""
        chunks = []
        is_deleted = False
        cutoff_seq = horizon
        for event, _ in groupby(turn_events):
            if event["seq"] < cutoff_seq or event["kind"] not in (
                *_SETTING_KINDS,
                "delta",
                "delete",
            ):
                continue
            role = event["role"] or role
            if event["kind"] == "delta":
                chunks.append(event["text"])
            else:
                chunks = [event["text"]]
                is_deleted = event["kind"] == "delete"
            if event["kind"] == "regenerate":
                horizon = event["seq"]
        if chunks and not is_deleted:
            yield role, "".join(chunks)


def _map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterable[Record]], Iterator[Record]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's records. The output has ``conv_id`` plus the columns in ``schema``."""
    output_schema = StructType.fromDDL(
        f"conv_id {dict(rows.dtypes)['conv_id']}, {schema}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in batched(
            transform(row for batch in batches for row in batch.to_pylist()),
            _OUTPUT_ROWS,
        ):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(transform_batches, output_schema)
