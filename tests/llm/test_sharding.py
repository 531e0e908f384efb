from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor

from quayside.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, collect_row_counts, create_corpus


def group_by_shard(sharded_df):
    rows_by_shard = defaultdict(list)
    for row in sorted(sharded_df.select("shard", "slot", "doc_id", "size").collect()):
        assert row.slot == len(rows_by_shard[row.shard])
        rows_by_shard[row.shard].append(row)
    return rows_by_shard


def test_shard_boundaries_are_within_tolerance_despite_skew(spark, configure):
    configure({"spark.sql.shuffle.partitions": 12})
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot é', repeat(id, int(id % 4))) AS text"
    )
    sharded_df = assign_shards(docs, 4, tolerance=0.002)
    shard_sizes = [
        sum(row.size for row in rows) for rows in group_by_shard(sharded_df).values()
    ]
    assert len(shard_sizes) == 4
    assert all(
        abs(sum(shard_sizes[:n]) - n * sum(shard_sizes) / 4)
        <= 0.002 * sum(shard_sizes) / 4
        for n in range(4)
    )
    assert (
        sharded_df.select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    resharded_df = assign_shards(docs.repartition(5), 4, tolerance=0.002)
    assert collect_row_counts(
        resharded_df, "doc_id", "shard", "slot"
    ) == collect_row_counts(sharded_df, "doc_id", "shard", "slot")


def test_shard_files_are_sorted_by_key_and_small_groups_are_not_split(spark, tmp_path):
    docs = create_corpus(spark, [(n, "x" * (n % 7)) for n in range(-600, 600)])
    sharded_df = assign_shards(docs, 3, key=floor(col("doc_id") / 5), tolerance=0.02)
    rows_by_shard = group_by_shard(write_shards(sharded_df, str(tmp_path / "out")))
    keys = [[row.doc_id // 5 for row in rows_by_shard[shard]] for shard in range(3)]
    assert sum(keys, []) == sorted(n // 5 for n in range(-600, 600))
    assert keys[0][-1] < keys[1][0] and keys[1][-1] < keys[2][0]
    (file,) = (tmp_path / "out" / "shard=1").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(len(keys[1])))


def test_sharding_handles_edge_case_and_empty_corpora(odd, empty, tmp_path):
    rows = [
        row for rows in group_by_shard(assign_shards(odd, 16)).values() for row in rows
    ]
    assert sorted(row.size for row in rows) == sorted(
        len((row[1] or "").encode()) + 1 for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.shard < 16 for row in rows)
    assert write_shards(assign_shards(empty, 16), str(tmp_path / "none")).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(odd, 0)
