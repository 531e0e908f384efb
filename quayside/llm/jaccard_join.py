"""Exact Jaccard similarity self-join of documents on their word shingles, using parity sketches.

1. Documents with identical shingle sets are deduplicated.
2. The sets' sketches are joined on their block signatures, per size band. Each set keeps only as many of its
   rarest blocks as the pigeonhole principle requires, so common passages alone produce no candidates.
3. A block's *leader* is the set with the smallest key that contains it. Sets are grouped by the leaders of the
   blocks they kept, so a set is shuffled once per leader rather than once per block. A pair is compared only
   under the first leader that the two have in common.
4. Sets that are highly similar to their first leader form its *core*, within which no pairs are compared. This
   makes a group of near-duplicates linear in cost. The rest of a group is split into tiles of bounded size.
5. Each tile is filtered by Hamming distance and verified against the shingles. It returns a row per set, not per pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from quayside.frames import ddl
from quayside.llm.corpus import (
    ROW_KEY,
    filter_by_row_key,
    row_key,
    salted_join,
    text_or_empty,
    working_steps,
)
from quayside.llm.parity_sketch import ShingleSets, Sketches, similar_pairs
from quayside.llm.words import (
    to_list_array,
    lengths_to_offsets,
    run_starts,
    run_sums,
    slice_batches,
    text_udf,
)
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

# Up to this many candidates are fetched by broadcasting an 8-byte key for each. Above that, a shuffle join is used.
_MAX_BROADCAST_KEYS = 2_000_000
_SHINGLES_PER_TILE_ROW = 1024
_SKETCHES = (
    "array<struct<sketch long, slack int, unchecked array<long>, shared array<long>>>"
)


def link_similar_documents(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``, ``kept`` and the row key for each row.

    A document's shingle set is its distinct n-grams of ``width`` words, with ASCII letters lowercased; a shorter
    text is one shingle. Shingles are compared by 64-bit hashes. Two rows are linked if the Jaccard similarity of
    their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that row is marked ``kept``.

    A text without words has no links, and duplicate rows link to each other. Null ids sort last.

    Counting links has a cost for every link outside a core. If ``count_links`` is false, ``n_links`` is null,
    the core radius is doubled, and sets that are already connected are not compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with working_steps(docs.sparkSession) as keep:
        sketched = materialize(_build_sketches(docs, width, min_similarity))
        rows = sketched.drop("sketches")
        by_set = rows.filter("n_shingles > 0").groupBy("key", "check", "n_shingles")
        sets = materialize(
            by_set.agg(F.min("node").alias("node"), count("*").alias("copies"))
        )
        candidates = materialize(
            sets.join(
                _find_signature_leaders(
                    materialize(_filter_candidate_sketches(sketched))
                ),
                "key",
            )
        )
        members = materialize(_with_shingles(candidates, docs, width))
        cores = materialize(
            _assign_cores(
                members, (1 + min_similarity) / 2 if count_links else min_similarity
            )
        )
        matches = materialize(
            _compare_within_tiles(
                _assign_tiles(members, cores, tile_rows), min_similarity, count_links
            )
        )

        edges = matches.select("node", "root").union(cores.select("node", "core"))
        per_set = sets.join(connected_components(edges), "node", "left")
        if count_links:
            per_set = per_set.join(
                _count_links_to_other_sets(cores, matches), "node", "left"
            )
        n_links = expr(
            "copies - 1 + coalesce(links, 0)" if count_links else "CAST(NULL AS bigint)"
        )
        set_results = per_set.select(
            "key",
            "check",
            coalesce("root", "node").alias("root"),
            n_links.alias("n_links"),
        )
        labeled = salted_join(rows, set_results, ["key", "check"]).withColumn(
            "root", coalesce("root", "node")
        )
        return keep(
            labeled.select(
                "node.doc_id",
                "n_shingles",
                col("root.doc_id").alias("component_id"),
                coalesce("n_links", lit(0 if count_links else None)).alias("n_links"),
                expr("node = root").alias("kept"),
                *(f"node.{name}" for name in ROW_KEY),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component of ``link_similar_documents``."""
    return filter_by_row_key(
        docs,
        link_similar_documents(docs, width, threshold, count_links=False).filter(
            "kept"
        ),
    )


def _node_id() -> Column:
    """Build the struct that identifies a row in the graph and sorts by document id, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", *row_key()).alias("node")


def _build_sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return the size, ``key`` and ``check`` of each row's shingle set, with ``sketches`` once per set and task.

    A sketch's id is its set's key plus one bit for its band.

    Signatures that repeat within a task are marked ``shared`` immediately. Only their first occurrence is
    left ``unchecked``, to be matched against other tasks, so no signature is a hot key in the large shuffle.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known_shared = set(), np.zeros(0, np.int64)
        for batch in slice_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            digests, checks = sets.digests()
            keys = digests >> 1
            unseen = {
                set_id: row
                for row, set_id in enumerate(zip(keys.tolist(), checks.tolist()))
                if set_id not in seen
            }
            seen.update(unseen)
            sketches = Sketches.of(
                sets,
                np.intersect1d(np.fromiter(unseen.values(), int), sets.sizes.nonzero()),
                threshold,
            )
            unchecked, shared, known_shared = _classify_signatures(
                sketches.signatures, known_shared
            )
            fields = {
                "sketch": keys[sketches.owners] << 1 | sketches.bands & 1,
                "slack": sketches.slack.astype(np.int32),
            }
            for name, mask in (("unchecked", unchecked), ("shared", shared)):
                fields[name] = to_list_array(
                    lengths_to_offsets(run_sums(mask, sketches.offsets)),
                    sketches.signatures[mask],
                )
            row_offsets = lengths_to_offsets(
                np.bincount(sketches.owners, minlength=len(batch))
            )
            columns = {
                "node": batch["node"],
                "n_shingles": sets.sizes,
                "key": keys,
                "check": checks,
            }
            yield pa.record_batch(
                columns
                | {
                    "sketches": to_list_array(
                        row_offsets, pa.record_batch(fields).to_struct_array()
                    )
                }
            )

    texts = docs.select(_node_id(), text_or_empty().alias("text"))
    node_ddl = ddl(dict(texts.select("node").dtypes))
    return texts.mapInArrow(
        sketch_batches,
        f"{node_ddl}, n_shingles long, key long, check long, sketches {_SKETCHES}",
    )


def _classify_signatures(
    signatures: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the first occurrences and the shared signatures, and the updated, sorted ``known_shared``."""
    order = np.argsort(signatures)
    ordered = signatures[order]
    is_first = run_starts(ordered) & (
        np.searchsorted(known_shared, ordered)
        == np.searchsorted(known_shared, ordered, "right")
    )
    is_repeated = ~(is_first & np.roll(run_starts(ordered), -1))
    unchecked, shared = np.empty((2, len(order)), bool)
    unchecked[order], shared[order] = is_first, is_repeated
    return (
        unchecked,
        shared,
        np.sort(np.concatenate([known_shared, ordered[is_first & is_repeated]])),
    )


def _filter_candidate_sketches(sketched: DataFrame) -> DataFrame:
    """Keep the sketches that share more ``signatures`` with others than their ``slack``; the rest cannot match."""
    sketches = sketched.select(inline("sketches"))

    def explode_signatures(column: str) -> DataFrame:
        return sketches.select("sketch", "slack", explode(column).alias("signature"))

    window = Window.partitionBy("signature")
    checked = explode_signatures("unchecked").withColumn(
        "met", F.min("sketch").over(window) < F.max("sketch").over(window)
    )
    shared = checked.filter("met").drop("met").union(explode_signatures("shared"))
    by_sketch = shared.groupBy("sketch", "slack").agg(
        collect_set("signature").alias("signatures")
    )
    return by_sketch.filter("size(signatures) > slack")


def _find_signature_leaders(candidate_sketches: DataFrame) -> DataFrame:
    """For each set's ``key``, return the sorted ``leaders`` of its rarest signatures (prefix filtering)."""
    signatures = candidate_sketches.select(
        "sketch", "slack", explode("signatures").alias("signature")
    )
    blocks = signatures.groupBy("signature").agg(
        expr("struct(count(*) AS holders, min(sketch) AS leader) AS block")
    )
    by_sketch = salted_join(signatures, blocks, ["signature"], "inner").groupBy(
        "sketch", "slack"
    )
    rarest = by_sketch.agg(
        expr(
            "slice(sort_array(collect_list(block)), 1, int(count(*) - slack)) AS blocks"
        )
    )
    leaders_expr = "array_distinct(transform(filter(blocks, one -> one.holders > 1), one -> shiftright(one.leader, 1)))"
    sketch_leaders = rarest.selectExpr(
        "shiftright(sketch, 1) AS key", f"{leaders_expr} AS led"
    )
    merged = sketch_leaders.groupBy("key").agg(
        expr("sort_array(array_distinct(flatten(collect_list(led)))) AS leaders")
    )
    return merged.filter("size(leaders) > 0")


def _with_shingles(candidates: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, width)
        return to_list_array(sets.offsets, sets.values.view(np.int64))

    texts = docs.select(*row_key(), "text")
    keyed_candidates = candidates.select("*", *(f"node.{name}" for name in ROW_KEY))
    if candidates.count() <= _MAX_BROADCAST_KEYS:
        keys = broadcast(keyed_candidates.select(xxhash64(*ROW_KEY).alias("wanted")))
        texts = texts.join(keys, xxhash64(*ROW_KEY) == col("wanted"), "left_semi")
    candidate_texts = texts.dropDuplicates(ROW_KEY).join(keyed_candidates, ROW_KEY)
    return candidate_texts.select(
        *candidates.columns,
        text_udf(compute_shingles, "array<long>")("text").alias("shingles"),
    )


def _assign_cores(members: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Drop the shingles and add each member's ``core``: its first leader if similar enough, otherwise itself.

    Jaccard distance is a metric, so sets within half the allowed distance of one leader all link to each other.
    """
    with_pivot = members.withColumn("pivot", col("leaders")[0])
    pivots = members.selectExpr("key AS pivot", "node AS centre", "shingles AS theirs")
    used_pivots = pivots.join(
        with_pivot.filter("pivot != key").select("pivot").distinct(),
        "pivot",
        "left_semi",
    )
    paired = salted_join(with_pivot, used_pivots.dropDuplicates(["pivot"]), ["pivot"])
    numerator, denominator = min_similarity.as_integer_ratio()
    overlap = array_size(array_intersect("shingles", "theirs")).cast("long")
    is_similar = (denominator + numerator) * overlap >= numerator * (
        col("n_shingles") + array_size("theirs")
    )
    core = when(expr("pivot != key") & is_similar, col("centre")).otherwise(col("node"))
    return paired.select(*members.drop("shingles").columns, core.alias("core"))


def _assign_tiles(members: DataFrame, cores: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each member to every tile that needs it.

    A tile pairs the chunks ``low`` and ``high`` of a leader's group. The group's largest core occupies the
    last chunks, which are not paired with one another.
    """
    load = greatest(lit(1), col("n_shingles") / _SHINGLES_PER_TILE_ROW).cast("long")
    memberships = cores.select(
        "*", load.alias("load"), posexplode("leaders").alias("rank", "leader")
    )
    groups = (
        memberships.groupBy("leader", "core")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(F.max(struct("load", "core")).alias("main"), F.sum("load").alias("total"))
        .selectExpr(
            "leader",
            "main.core AS main_core",
            f"ceil((total - main.load) / {tile_rows}) AS rim_chunks",
            f"ceil(main.load / {tile_rows}) AS core_chunks",
        )
    )
    chunked = salted_join(
        memberships, groups.filter("rim_chunks > 0"), ["leader"], "inner"
    ).selectExpr(
        "key",
        "check",
        "core",
        "leader",
        "slice(leaders, 1, rank) AS earlier",
        "IF(core = main_core, rim_chunks + pmod(check, core_chunks), pmod(check, rim_chunks)) AS chunk",
        "rim_chunks + IF(core = main_core, 0, core_chunks) AS partners",
    )
    paired = members.join(chunked, ["key", "check"]).withColumn(
        "other", expr("explode(sequence(0, partners - 1))")
    )
    tile_key = [
        "leader",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
    ]
    return paired.selectExpr(
        *tile_key,
        "chunk",
        "node",
        "copies",
        "xxhash64(core) AS core",
        "earlier",
        "shingles",
    )


def _compare_within_tiles(
    tiles: DataFrame, threshold: Fraction, count_links: bool
) -> DataFrame:
    """For each set with a match in a tile, return its component's ``root`` there and its count of ``links`` to rows."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles = tile["shingles"].combine_chunks()
        copies = tile["copies"].to_numpy()
        sets = ShingleSets(
            shingles.values.to_numpy().view(np.uint64),
            shingles.offsets.to_numpy().astype(np.int64),
        )
        roots = np.arange(len(tile))
        links = np.zeros(len(tile), np.int64)
        for row, neighbors in similar_pairs(
            sets, _candidate_pair_mask(tile), threshold, None if count_links else roots
        ):
            links[row] += copies[neighbors].sum()
            links[neighbors] += copies[row]
            roots[np.isin(roots, roots[neighbors], kind="table")] = roots[row]
        return pa.table(
            {"node": tile["node"], "root": tile["node"].take(roots), "links": links}
        ).filter(links > 0)

    node_type = dict(tiles.dtypes)["node"]
    return tiles.groupBy("leader", "low", "high").applyInArrow(
        compare_tile, f"node {node_type}, root {node_type}, links long"
    )


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the pairs to compare: across the tile's chunks, in different cores, sharing no earlier leader."""
    chunk = tile["chunk"].to_numpy()
    core = tile["core"].to_numpy()
    side = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else chunk
    mask = (side[:, None] < side) & (core[:, None] != core)
    rows_by_leader = defaultdict(list)
    for row, leaders in enumerate(tile["earlier"].to_pylist()):
        for leader in leaders:
            rows_by_leader[leader].append(row)
    for rows in rows_by_leader.values():
        mask[np.ix_(rows, rows)] = False
    return mask


def _count_links_to_other_sets(cores: DataFrame, matches: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("core_rows"))
    core_links = lookup_join(cores, core_sizes, ["core"]).selectExpr(
        "node", "core_rows - copies AS links"
    )
    return (
        core_links.union(matches.select("node", "links"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
