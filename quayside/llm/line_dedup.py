"""Remove boilerplate lines that many documents share, such as menus, licences and footers.

Lines are exploded and hashed, documents are counted per hash, and the positions to drop are joined
back to their documents. Only that last join shuffles any text. Very common lines do not cause skew:
their documents are counted and looked up by salt, and only the per-salt counts are combined in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    unhex,
    when,
)

from quayside.functions.planning import evaluated_once
from quayside.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    ascii_lower,
    row_key,
    shuffle_partitions,
    unwrap_row,
    text_or_empty,
    working_steps,
    wrap_row,
)
from quayside.scratch import materialize

_HASH_BYTES = 16
_SALTS_PER_TASK = 4


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines repeated across many documents, and add ``n_lines`` (before dropping) and ``n_dropped``.

    A line's deduplication key is the line with whitespace trimmed and ASCII letters lowercased. If a key has
    at least ``min_length`` code points and occurs under at least ``min_documents`` ids, its lines are dropped
    from all but the document with the largest of those ids. Other lines are kept unchanged and in order.

    Every row is returned. A null or empty text is one empty line, and a text that loses all its
    lines becomes empty. Rows that share an id count as one document, and null ids sort first.
    """
    with working_steps(docs.sparkSession) as keep:
        lines = materialize(_hash_lines(docs, min_length))
        drop_positions = keep(_positions_to_drop(lines, min_documents))
    return _reassemble_documents(
        docs.select(wrap_row(), *row_key()).join(drop_positions, ROW_KEY, "left")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(
        "doc_id", *row_key(), split(text_or_empty(), "\n").alias("lines")
    )
    stripped = lines.select(
        "doc_id", *ROW_KEY, posexplode("lines").alias("position", "line")
    ).withColumn("line", evaluated_once(btrim("line", lit(WHITE_SPACE))))
    digest = substring(unhex(sha2(ascii_lower(col("line")), 256)), 1, _HASH_BYTES)
    return (
        stripped.filter(length("line") >= min_length)
        .withColumn("hash", digest)
        .drop("line")
    )


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    # Derive the salt from the id so that no document is counted under two salts.
    salted = lines.withColumn(
        "salt",
        pmod("id_hash", _SALTS_PER_TASK * shuffle_partitions(lines.sparkSession)),
    )
    doc_hashes = salted.select("hash", "salt", "doc_id").distinct()
    by_salt = doc_hashes.groupBy("hash", "salt").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    hash_window = Window.partitionBy("hash")
    repeated = by_salt.withColumns(
        {
            "documents": F.sum("documents").over(hash_window),
            "keeper": F.max("keeper").over(hash_window),
        }
    ).filter(col("documents") >= min_documents)
    duplicates = salted.join(repeated, ["hash", "salt"]).filter(
        "NOT (doc_id <=> keeper)"
    )
    return duplicates.groupBy(ROW_KEY).agg(collect_set("position").alias("dropped"))


def _reassemble_documents(marked_docs: DataFrame) -> DataFrame:
    text = coalesce(col("row.text"), lit(""))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    return unwrap_row(
        # Without evaluated_once, a downstream filter on the text would split it again for each of its lines.
        marked_docs.withColumn("lines", evaluated_once(split(text, "\n"))),
        {
            "text": when(col("dropped").isNull(), text).otherwise(deduplicated_text),
            "n_lines": size("lines").cast("long"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
        },
    )
