"""Fuzzy matching and clustering for entity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, levenshtein

from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

# Approximate number of ids per salt bucket (tile) when joining records with the same text.
TILE_SIZE = 256


def find_pairs_within_one_edit(
    rows: DataFrame, id_column: str, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Return id pairs that share ``blocking_keys`` and have an edit distance of at most 1 in ``text_column``.

    ``rows`` must have unique ids and no nulls. The result has ``id_a`` < ``id_b``, the ``blocking_keys``
    columns and ``distance``. To avoid all-pairs comparison within a block, distinct texts are
    joined on keys that only true matches share, so the cost scales with input and output size.
    """
    records = materialize(
        rows.select(
            col(id_column).alias("id"), col(text_column).alias("text"), *blocking_keys
        )
    )
    tile_count = ceil(count("*") / TILE_SIZE).alias("tiles")
    text_counts = materialize(
        records.groupBy(*blocking_keys, "text").agg(
            tile_count, count("*").alias("holders")
        )
    )
    exact_matches = text_counts.filter("holders > 1").selectExpr(
        *blocking_keys, "text", "text AS other_text", "tiles", "0 AS distance"
    )
    matches = exact_matches.unionByName(
        _find_one_edit_text_pairs(text_counts, blocking_keys)
    )

    # Salt the join to handle skew: replicate each left record once per tile of the matching text.
    salted_join_keys = [*blocking_keys, "other_text", "tile"]
    left_df = lookup_join(
        records, _prevent_broadcast(matches), [*blocking_keys, "text"], "inner"
    ).withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
    right_df = lookup_join(
        records, text_counts.filter("tiles > 1"), [*blocking_keys, "text"]
    ).selectExpr(
        "id AS other_id",
        *blocking_keys,
        "text AS other_text",
        "pmod(xxhash64(id), coalesce(tiles, 1)) AS tile",
    )
    # Use a fixed partition count, because Spark would size partitions by the join's input, not its output.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left_df.repartition(num_partitions, *salted_join_keys)
        .join(_prevent_broadcast(right_df), salted_join_keys)
        .filter("distance = 1 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            *blocking_keys,
            "distance",
        )
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates size from the compressed files and ignores the extra rows produced by ``explode``.
    """
    return df.hint("merge")


def _find_one_edit_text_pairs(
    text_counts: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Return pairs ``text`` < ``other_text`` at edit distance 1 within a block, with the latter's ``tiles``.

    Two distinct texts are one edit apart if and only if both split into ``prefix + x + suffix``, where each
    x is one character or empty. A text of length n has 2n + 1 such splits, which are hashed into join keys.
    """
    multi_text_blocks = (
        text_counts.groupBy(*blocking_keys).count().filter("count > 1").drop("count")
    )
    splits = (
        materialize(
            lookup_join(
                text_counts,
                _prevent_broadcast(multi_text_blocks),
                blocking_keys,
                "left_semi",
            )
        )
        .withColumn("cut", expr("explode(sequence(0, 2 * length(text)))"))
        .selectExpr(
            *blocking_keys,
            "text",
            "tiles",
            "xxhash64(left(text, int(cut / 2)), int(cut / 2), substring(text, int((cut + 3) / 2))) AS reading",
        )
    )
    other_splits = _prevent_broadcast(splits.withColumnRenamed("text", "other_text"))
    candidate_pairs = lookup_join(
        splits.drop("tiles"), other_splits, [*blocking_keys, "reading"], "inner"
    ).filter("text < other_text")
    # The distance check is only needed to rule out hash collisions.
    distinct_pairs = candidate_pairs.select(
        *blocking_keys, "text", "other_text", "tiles"
    ).distinct()
    return distinct_pairs.withColumn(
        "distance", levenshtein("text", "other_text")
    ).filter("distance = 1")


def cluster_ids(
    rows: DataFrame, id_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Cluster ids linked transitively by equal ``match_keys``. Rows with a null in any key add no edges.

    Returns every id with ``cluster_id`` (the minimum id in its cluster) and ``cluster_size``. Ids
    with the same key values are linked to the minimum id in their group rather than pairwise.
    """
    non_null_df = rows.select(id_column, *match_keys).dropna()
    duplicate_groups = (
        non_null_df.groupBy(*match_keys)
        .agg(F.min(id_column).alias("_least"), F.max(id_column).alias("_greatest"))
        .filter("_least < _greatest")
    )
    components = connected_components(
        lookup_join(non_null_df, duplicate_groups, match_keys, "inner").select(
            id_column, "_least"
        )
    )
    cluster_sizes = components.groupBy(col("root").alias("cluster_id")).agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = (
        rows.select(id_column)
        .distinct()
        .join(components.withColumnRenamed("node", id_column), id_column, "left")
        .select(id_column, coalesce("root", id_column).alias("cluster_id"))
    )
    return lookup_join(clustered_df, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )
