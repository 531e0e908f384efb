import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from quayside.operators import as_of, ordering
from quayside.operators.history import build_validity_periods
from quayside.operators.hot_keys import GROUP_ROWS_SETTING
from quayside.operators.ordering import with_running_columns, last_per_group
from quayside.retail import CATEGORY
from quayside.scratch import materialize
from quayside.sources.records import number_records
from tests.helpers import day, create_df, midnight, collect_sorted_rows, table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half of its rows on one hot key, a large null-key group, and many small groups."""
    rng = random.Random(1)
    groups = (
        ["hot"] * 1500 + [None] * 500 + [f"g{rng.randrange(300)}" for _ in range(1000)]
    )
    rows = [(g, rng.choice([None, *range(9)]), n) for n, g in enumerate(groups)]
    return create_df(
        spark, "g string, major int, minor int", rng.sample(rows, len(rows))
    )


@pytest.mark.parametrize("slice_rows", [1, 200, 10_000])
def test_sliced_window_matches_native_window(skewed, configure, slice_rows):
    configure({GROUP_ROWS_SETTING: slice_rows})
    window = Window.partitionBy("g").orderBy("major", "minor")
    minor = col("minor")
    pairs = {
        "position": (ordering.position(), row_number()),
        "total": (ordering.running_total(minor), F.sum(minor)),
        "earliest": (ordering.earliest(minor), first(minor)),
        "previous": (ordering.previous(minor), lag(minor)),
        "following": (ordering.following(minor), lead(minor)),
    }
    sliced_df = with_running_columns(
        skewed,
        ["g"],
        ["major", "minor"],
        {name: pair[0] for name, pair in pairs.items()},
    )
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
        skewed.withColumns({name: pair[1].over(window) for name, pair in pairs.items()})
    )


def test_large_group_is_distributed_across_partitions(spark, configure):
    configure(
        {
            GROUP_ROWS_SETTING: 2_000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = with_running_columns(
        spark.range(60_000).selectExpr("id < 0 AS g", "id"),
        ["g"],
        ["id"],
        {"n": ordering.position()},
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_if(col("n") == col("id") + 1))
        .collect()
    )
    assert sum(row_count for _, row_count in partition_counts) == 60_000
    assert max(row_count for _, row_count in partition_counts) < 15_000


def test_last_per_group_orders_nulls_first(spark):
    df = create_df(
        spark,
        "g string, o int, v string",
        [("a", None, "z"), ("a", 1, "y"), ("b", None, "x")],
    )
    assert collect_sorted_rows(last_per_group(df, ["g"], ["o"])) == [
        ("a", 1, "y"),
        ("b", None, "x"),
    ]


@pytest.mark.parametrize(
    ("block", "group_rows"), [(2, 10_000), (3, 400), (128, 10_000)]
)
def test_as_of_join_matches_brute_force(
    spark, monkeypatch, configure, block, group_rows
):
    configure({GROUP_ROWS_SETTING: group_rows})
    monkeypatch.setattr(as_of, "BLOCK", block)
    rng = random.Random(2)
    versions = {
        (rng.choice("aaab"), rng.randrange(10, 90)): rng.choice([None, "x", "y"])
        for _ in range(25)
    }
    events = [(rng.choice("aaaabc"), rng.randrange(100)) for _ in range(800)]

    def lookup_as_of(key, event_day):
        valid_from = max(
            (
                start_day
                for k, start_day in versions
                if k == key and start_day <= event_day
            ),
            default=None,
        )
        return (
            key,
            midnight(event_day),
            valid_from and midnight(valid_from),
            versions.get((key, valid_from)),
        )

    stored_df = table(
        spark,
        CATEGORY,
        [(key, value, valid_from, 0) for (key, valid_from), value in versions.items()],
    )
    joined_df = as_of.as_of_join(
        create_df(
            spark,
            "cd_categorie string, at timestamp_ntz",
            [(key, midnight(event_day)) for key, event_day in events],
        ),
        materialize(build_validity_periods(stored_df, CATEGORY)),
        CATEGORY.key,
        at="at",
    )
    actual = collect_sorted_rows(
        joined_df, "cd_categorie", "at", "valid_from", "lb_categorie"
    )
    assert actual == [lookup_as_of(*event) for event in sorted(events)]


@pytest.mark.parametrize("slice_rows", [50, 10_000])
def test_records_are_numbered_consecutively_despite_id_gaps(
    spark, configure, slice_rows
):
    configure({GROUP_ROWS_SETTING: slice_rows})
    rng = random.Random(3)
    ids = {
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        *(rng.randrange(2**50) for _ in range(300)),
    }
    rows = sorted(
        (day(rng.choice([1, 2])), rng.choice("ab"), record_id) for record_id in ids
    )
    expected = [
        (*row, sum(other[:2] == row[:2] and other <= row for other in rows))
        for row in rows
    ]

    incoming_df = create_df(
        spark,
        "batch_date date, file_name string, record_id bigint",
        rng.sample(rows, len(rows)),
    )
    assert collect_sorted_rows(number_records(incoming_df)) == expected
    subset_df = number_records(
        incoming_df.filter("record_id BETWEEN 60 AND 70"), among=incoming_df
    )
    assert collect_sorted_rows(subset_df) == [
        row for row in expected if 60 <= row[2] <= 70
    ]
