"""Exact deduplication using a three-stage aggregation, so no duplicate group is shuffled whole to one task.

Each task first pre-aggregates its own duplicates. The partial results are merged by digest and salt,
and then by digest across salts. Every stage also groups by the full content, so a hash collision
cannot merge different texts. A text with a unique digest has no duplicates, so an initial digest-only
pass filters those out, which lets most of a typical corpus skip the three stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from quayside.functions.planning import evaluated_once
from quayside.llm.corpus import (
    ROW_KEY,
    filter_by_row_key,
    row_key,
    text_or_empty,
    without_white_space,
    working_steps,
)
from quayside.operators.hot_keys import get_max_group_rows
from quayside.scratch import materialize

Transform = Callable[[Column], Column]

_LEAST_SALTS = 16
# Broadcast up to this many repeated digests to filter rows during the scan. Above that, fall back to an anti join.
_MAX_BROADCAST_DIGESTS = 1_000_000


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Transform = without_white_space,
    digest: Transform = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the content ``digest`` and the row key for each row.

    Texts are duplicates if they are equal after ``normalize``. The row with the most code points in its
    original text is kept, with ties broken by smallest ID (nulls last). Null texts are treated as empty.
    Identical rows all count toward ``group_size``, and exactly one row per group is marked ``kept``.
    """
    keyed_df = docs.select("doc_id", *row_key(), text_or_empty().alias("text"))
    content = normalize(col("text"))
    with working_steps(docs.sparkSession) as persist_result:
        counts_df = materialize(
            keyed_df.groupBy(digest(content).alias("digest")).agg(
                count("*").alias("group_size"),
                *(first(name).alias(name) for name in ("doc_id", *ROW_KEY)),
            )
        )
        unique_df = counts_df.filter("group_size = 1").withColumns(
            {"keep_id": col("doc_id"), "kept": lit(True)}
        )
        repeated_df = counts_df.filter("group_size > 1")
        num_groups, max_group_size = repeated_df.agg(
            count("*"), F.max("group_size")
        ).first()
        num_salts = max(
            _LEAST_SALTS, (max_group_size or 0) // get_max_group_rows(docs.sparkSession)
        )

        if num_groups <= _MAX_BROADCAST_DIGESTS:
            hashed_df = keyed_df.withColumn("digest", evaluated_once(digest(content)))
            candidates_df = hashed_df.join(
                broadcast(repeated_df.select("digest")), "digest", "left_semi"
            )
        else:
            candidates_df = keyed_df.join(unique_df, ROW_KEY, "left_anti").withColumn(
                "digest", digest(content)
            )
        salted_df = materialize(
            _merge_by_salt(candidates_df.withColumn("content", content), num_salts)
        )
        return persist_result(_merge_salted_groups(salted_df).unionByName(unique_df))


def drop_copies(
    docs: DataFrame, normalize: Transform = without_white_space
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their original columns."""
    return filter_by_row_key(
        docs, find_exact_duplicates(docs, normalize).filter("kept")
    )


def _merge_by_salt(df: DataFrame, num_salts: int) -> DataFrame:
    """Aggregate to one row per content and salt, with ``members`` sorted so the preferred row is first.

    All rows in a partition share a salt, so partial aggregation shuffles each distinct content once per task.
    """
    member = struct(
        (-length("text")).alias("brevity"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        *ROW_KEY,
    )
    return (
        df.select(
            "digest",
            "content",
            (spark_partition_id() % num_salts).alias("salt"),
            member.alias("member"),
        )
        .groupBy("digest", "salt", "content")
        .agg(sort_array(collect_list("member")).alias("members"))
        .withColumn("salted_group", monotonically_increasing_id())
    )


def _merge_salted_groups(df: DataFrame) -> DataFrame:
    groups_df = df.groupBy("digest", "content").agg(
        F.min(struct(col("members")[0].alias("member"), "salted_group")).alias(
            "winner"
        ),
        F.sum(size("members")).alias("group_size"),
        collect_list("salted_group").alias("salted_groups"),
    )
    canonical_df = groups_df.select(
        "winner", "group_size", explode("salted_groups").alias("salted_group")
    )
    members_df = df.join(canonical_df, "salted_group").select(
        "*", posexplode("members").alias("place", "member")
    )
    return members_df.select(
        "member.doc_id",
        col("winner.member.doc_id").alias("keep_id"),
        "group_size",
        expr("place = 0 AND salted_group = winner.salted_group").alias("kept"),
        "digest",
        *(f"member.{name}" for name in ROW_KEY),
    )
