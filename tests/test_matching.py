import itertools
import random

from quayside.operators import components, matching
from tests.helpers import create_df, get_physical_plan, collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def test_pairs_within_one_edit_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_SIZE", 4)
    rng = random.Random(5)
    names = [
        "".join(rng.choices("aé\U0001f600", k=rng.randrange(5))) for _ in range(200)
    ] + ["aa"] * 40
    people = [
        (person_id, rng.choice("xy"), name) for person_id, name in enumerate(names)
    ]
    expected = [
        (a[0], b[0], a[1], distance)
        for a, b in itertools.combinations(people, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= 1
    ]
    pairs_df = matching.find_pairs_within_one_edit(
        create_df(spark, "n int, town string, name string", people),
        "n",
        ["town"],
        "name",
    )
    assert collect_sorted_rows(pairs_df) == expected


def test_fuzzy_match_joins_are_not_broadcast_even_for_small_inputs(spark):
    people_df = create_df(
        spark,
        "n int, town string, name string",
        [(1, "x", "anna"), (2, "x", "anne"), (3, "y", "anna")],
    )
    pairs_df = matching.find_pairs_within_one_edit(people_df, "n", ["town"], "name")
    assert collect_sorted_rows(pairs_df) == [(1, 2, "x", 1)]
    joins = [
        line
        for line in get_physical_plan(pairs_df).splitlines()
        if "Join" in line and ("reading#" in line or "tile#" in line)
    ]
    assert joins and not any("Broadcast" in line for line in joins)


def test_long_chain_converges_to_one_component_in_few_iterations(spark, monkeypatch):
    iterations = []
    small_star = components._small_star
    monkeypatch.setattr(
        components,
        "_small_star",
        lambda edges_df: iterations.append(1) or small_star(edges_df),
    )
    chain = random.Random(6).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        (500, 501),
        (501, 500),
        (501, 502),
        (502, 500),
        (600, 600),
    ]

    components_df = components.connected_components(
        create_df(spark, "a int, b int", edges)
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 300)),
        (501, 500),
        (502, 500),
    ]
    assert len(iterations) <= 9


def test_clustering_is_transitive_and_ignores_null_match_keys(spark):
    rows = [
        ("c", "x"),
        ("c", "y"),
        ("b", "y"),
        ("b", "z"),
        ("d", "z"),
        ("d", "z"),
        ("a", None),
        ("e", None),
    ]
    clusters_df = matching.cluster_ids(
        create_df(spark, "id string, address string", rows), "id", ["address"]
    )
    assert collect_sorted_rows(clusters_df) == [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]
