"""Check that the hot-key code path distributes work across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quayside.operators import hot_keys
from quayside.operators.duplicates import compare_policies, number_copies, screen
from quayside.operators.hot_keys import GROUP_ROWS_SETTING, find_hot_keys
from quayside.operators.joins import salted_lookup
from quayside.operators.merge import classify_records
from quayside.retail import CATEGORY
from quayside.scratch import materialize
from tests.helpers import (
    create_df,
    get_physical_plan,
    records,
    collect_sorted_rows,
    table,
)

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def keys(spark):
    """Return a DataFrame in which a third of the keys are "hot", a third are null, and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END"
    return spark.range(0, 30_000, 1, 32).selectExpr("id", f"{key_expr} AS k")


@pytest.mark.parametrize("identity", [(), ["id"]])
def test_sampling_detects_exactly_the_hot_keys(keys, configure, identity):
    configure({GROUP_ROWS_SETTING: 2_000})
    hot_by_k, hot_by_id = find_hot_keys(keys, ["k"], ["id"], identity=identity)
    assert collect_sorted_rows(
        keys.filter(hot_by_k.condition).select("k").distinct()
    ) == [(None,), ("hot",)]
    assert not hot_by_id


def test_all_keys_are_treated_as_hot_when_max_hot_keys_is_exceeded(
    keys, configure, monkeypatch
):
    configure({GROUP_ROWS_SETTING: 2_000})
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    assert keys.filter(find_hot_keys(keys, ["k"])[0].condition).count() == 30_000


@pytest.mark.parametrize("identity", [(), ["id"]])
def test_salted_join_distributes_hot_key_without_broadcast_or_aqe(
    spark, keys, configure, identity
):
    configure({GROUP_ROWS_SETTING: 2_000, **NO_BROADCAST_OR_AQE_CONF})
    lookup_df = create_df(
        spark,
        "k string, name string",
        [("hot", "busy"), ("1", "quiet"), ("unused", "none")],
    )
    joined_df = salted_lookup(
        keys, lookup_df, ["k"], *find_hot_keys(keys, ["k"], identity=identity)
    )
    rows = joined_df.select("name", spark_partition_id().alias("task")).collect()
    assert Counter(row.name for row in rows) == {
        "busy": 10_000,
        "quiet": 1,
        None: 19_999,
    }
    assert max(Counter(row.task for row in rows if row.name == "busy").values()) < 3_000


def test_classification_distributes_hot_key_across_partitions(spark, keys, configure):
    configure(
        {
            GROUP_ROWS_SETTING: 2_000,
            "spark.sql.shuffle.partitions": 32,
            **NO_BROADCAST_OR_AQE_CONF,
        }
    )
    incoming_df = keys.selectExpr(
        "id AS record_id",
        "DATE '2026-01-01' AS batch_date",
        "'web.csv' AS file_name",
        "k AS cd_categorie",
        "string(id % 1000) AS lb_categorie",
    )
    classified_df = classify_records(
        incoming_df, CATEGORY, {}, table(spark, CATEGORY, [("hot", "old", -5, 1)])
    )
    task_counts_df = materialize(
        classified_df.groupBy(spark_partition_id().alias("task"), "outcome").count()
    )
    outcomes = dict(task_counts_df.groupBy("outcome").sum("count").collect())
    assert outcomes == {
        "NEW": 10_000,
        "NULL_VALUE": 10_000,
        "DUPLICATE": 9_000,
        "KEY_CONFLICT": 999,
        "CHANGED": 1,
    }
    assert (
        max(
            row_count
            for _, row_count in task_counts_df.groupBy("task").sum("count").collect()
        )
        < 3_000
    )


def test_unskewed_records_and_stored_rows_are_each_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    incoming_df = materialize(records(spark, CATEGORY, [(1, "K", "A"), (2, "K", "B")]))
    stored_df = materialize(table(spark, CATEGORY, [("K", "old", -5, 1)]))
    assert (
        get_physical_plan(
            classify_records(incoming_df, CATEGORY, {}, stored_df, size=2)
        ).count("Exchange")
        == 2
    )


def test_stored_key_type_mismatch_raises(spark):
    stored_df = table(spark, CATEGORY, [("1", "old", -5, 1)]).withColumn(
        "cd_categorie", lit(1)
    )
    with pytest.raises(TypeError, match="same types"):
        classify_records(
            records(spark, CATEGORY, [(1, "1", "A")]), CATEGORY, {}, stored_df, size=1
        )


@pytest.mark.parametrize("operator", [screen, compare_policies, number_copies])
def test_hot_key_and_default_paths_find_same_duplicates_and_key_conflicts(
    spark, configure, operator
):
    rows = [
        (1 + n % 2, key, ["A", "B", "A", None, "x" * 101][n % 5])
        for key in ("K", None)
        for n in range(20)
    ]
    incoming_df = records(spark, CATEGORY, [*rows, (1, "alone", "A")])
    expected = collect_sorted_rows(operator(incoming_df, CATEGORY))
    configure({GROUP_ROWS_SETTING: 4})
    assert collect_sorted_rows(operator(incoming_df, CATEGORY)) == expected
