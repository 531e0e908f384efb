import pytest
from pyspark.sql.functions import col

from quayside.operators import compare, key_filter
from quayside.spec import FACT, FeedSpec, Field
from tests.helpers import get_physical_plan, records, collect_sorted_rows, table

VISITS = FeedSpec(
    "VISIT", (Field("visit", "int"), Field("pages", "int")), key=("visit",), kind=FACT
)


def test_shared_key_filter_keeps_duplicates_and_avoids_shuffle(spark):
    left_df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS k")
    right_df = spark.range(990, 2000).selectExpr("nullif(id, 1999) AS k")
    filtered_df = key_filter.build_shared_key_filter(left_df, right_df, [col("k")])(
        left_df
    )
    assert collect_sorted_rows(filtered_df) == [
        (k,) for k in (None, *range(990, 1000)) for _ in range(2)
    ]
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("broadcast_limit", "joined_rows"), [("10m", [2, 2]), ("-1", [500, 502])]
)
def test_corrections_join_is_prefiltered_to_shared_keys(
    spark, configure, monkeypatch, broadcast_limit, joined_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    row_counts = []
    original_lookup = compare.salted_lookup
    monkeypatch.setattr(
        compare,
        "salted_lookup",
        lambda df, *args: row_counts.append(df.count()) or original_lookup(df, *args),
    )
    stored_df = table(spark, VISITS, [(visit, 1, 0) for visit in range(500)])
    incoming = [
        (1, "+07", "2"),
        (1, "8", "1"),
        *((1, str(visit), "2") for visit in range(500, 1000)),
    ]
    corrections_df = compare.find_ignored_corrections(
        records(spark, VISITS, incoming), VISITS, stored_df
    )
    assert collect_sorted_rows(corrections_df, "visit", "changed_columns") == [
        (7, "pages")
    ]
    assert row_counts == joined_rows


def test_saturated_key_filter_does_not_affect_corrections(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    stored_df = table(spark, VISITS, [(visit, 1, 0) for visit in range(200)])
    incoming_df = records(
        spark, VISITS, [(1, str(visit), "2") for visit in range(100, 300)]
    )
    assert collect_sorted_rows(
        compare.find_ignored_corrections(incoming_df, VISITS, stored_df), "visit"
    ) == [(n,) for n in range(100, 200)]
