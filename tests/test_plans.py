"""Check the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.operators import merge
from quayside.operators.joins import lookup_join
from quayside.queries.catalog import get_builtin_jobs
from quayside.spec import DIMENSION, FACT, FeedSpec, Field
from tests.helpers import get_physical_plan, records, collect_sorted_rows, table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_skew_join_applies_even_after_grouping_by_join_key(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS k", "md5(string(id)) AS v"
    )
    lookup_df = df.groupBy("k").agg(F.min("v").alias("first"))
    plain_join_df = df.join(lookup_df, "k", "left")
    skew_join_df = lookup_join(df, lookup_df, ["k"])
    assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_join_df)


@pytest.mark.parametrize("kind", [FACT, DIMENSION])
@pytest.mark.parametrize("most_keys", [1, 2])
def test_only_small_batches_are_broadcast_to_prefilter_stored_rows(
    spark, configure, monkeypatch, kind, most_keys
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", most_keys)
    spec = FeedSpec("VISIT", (Field("visit", "int"),), key=("visit",), kind=kind)
    stored_df = table(
        spark,
        spec,
        [
            (visit_id, 0, 1) if kind == DIMENSION else (visit_id, 0)
            for visit_id in range(100)
        ],
    )
    classified_df = merge.classify_records(
        records(spark, spec, [(1, "+07"), (1, "100")]), spec, {}, stored_df, size=2
    )
    assert ("BroadcastHashJoin" in get_physical_plan(classified_df)) == (most_keys == 2)
    assert collect_sorted_rows(classified_df, "visit", "outcome") == [
        (7, "UNCHANGED"),
        (100, "NEW"),
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    jobs = get_builtin_jobs()
    data_dir = str(data_root / "sf0.001")
    active_clients_plan = get_physical_plan(
        jobs["scan_active_clients"](spark, data_dir)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(bl_ligne_active,1\)", active_clients_plan
    )
    assert "nom_produit" not in get_physical_plan(
        jobs["scan_product_history"](spark, data_dir)
    )
    assert "dt_vente" not in get_physical_plan(
        jobs["audit_foreign_keys"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["preview_feed_files", "top_missing_parents", "sample_rejects_for_review"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, data_root, name):
    plan = get_physical_plan(
        get_builtin_jobs()[name](spark, str(data_root / "sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "changed_rows_by_mask",
        "ignored_sale_corrections",
        "near_duplicate_clients",
        "number_feed_rows",
        "plan_dimension_merge",
        "resolve_key_conflicts",
        "suggest_orphan_code_fixes",
    ],
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, data_root, configure, name
):
    configure(NO_BROADCAST_CONF)
    plan = get_physical_plan(
        get_builtin_jobs()[name](spark, str(data_root / "sf0.001"))
    )
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|Broadcast|SinglePartition", plan
    )
